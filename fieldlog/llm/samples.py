"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def sample_by_class(rows: DataFrame, key: str, label: str, bound: int) -> DataFrame:
    """About ``bound`` rows of each value of ``label``, or all if there are fewer.

    A row is in the sample if the hash of its ``key`` is low enough, so reruns
    agree and nothing is sorted or gathered. ``label`` must not be null.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    limits = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, min(_STEPS, bound * _STEPS // n))])
    place = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(_STEPS))
    return rows.where(place < F.element_at(limits, F.col(label)))
