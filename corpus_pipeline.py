"""Cleans a table of documents for training language models.

Each stage takes the documents that the one before kept, is written as Parquet
and read again, so a lost executor never repeats an earlier stage. All stages
but the last return the columns of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlog.llm.decontamination import drop_contaminated
from fieldlog.llm.jaccard_join import keep_first_of_each_group
from fieldlog.llm.language_id import keep_known_languages
from fieldlog.llm.repeated_passages import drop_repeated_passages
from fieldlog.llm.source_mix import mixed_text
from fieldlog.session import write_scratch
from fieldlog.sources.tables import read_table

STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_first_of_each_group),
    ("repeated passage removal", drop_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mixed_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; returns the mix."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
