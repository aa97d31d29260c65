"""Grades and approvals against looking at every annotation for each observation."""

from __future__ import annotations

import datetime as dt
import random
import xml.etree.ElementTree as ET
from collections import Counter

import pytest

from fieldlog.operators.grading import grade_observations
from fieldlog.operators.metadata import expand_metadata_attributes
from fieldlog.sources.tables import read_table
from tests.test_metadata import META_SCHEMA


def brute_force(observations, annotations):
    """The marks of each (series, wall time), found one annotation at a time."""
    marks = {}
    for row in annotations:
        try:
            attrs = ET.fromstring(row.xml_blob).attrib
        except (ET.ParseError, TypeError):
            continue
        name, empty = {"DATAGRADE": ("value", "-1.000"), "APPROVALCODE": ("code", "-1")}.get(row.type_name, (None, None))
        if name in attrs and not (attrs[name] == empty and attrs.get("comment") == ""):
            marks.setdefault(row.archive_series_id, []).append((row, attrs[name]))
    out = Counter()
    for series, at, *rest in observations:
        best = {}
        for row, mark in marks.get(series, []):
            if (row.start_time is None or row.start_time <= at) and (row.end_time is None or at <= row.end_time):
                order = (row.date_applied or dt.datetime.min, row.meta_id)
                best[row.type_name] = max(best.get(row.type_name, (order, mark)), (order, mark))
        grade, approval = (best[kind][1] if kind in best else None for kind in ("DATAGRADE", "APPROVALCODE"))
        out[(series, at, *rest, grade, approval)] += 1
    return out


def test_overlapping_and_open_ranges(spark):
    rng = random.Random(6)
    begin = dt.datetime(2024, 1, 25)

    def some_time(null=0.2):
        return None if rng.random() < null else begin + dt.timedelta(hours=rng.randrange(24 * 40), microseconds=rng.randrange(2))

    meta = []
    for i in range(120):
        kind, name = rng.choice([("DATAGRADE", "value"), ("APPROVALCODE", "code"), ("NOTE", "comment")])
        text = rng.choice([f'<M {name}="{i}"/>', f'<M {name}="{i}"/>', "<M/>", f'<M {name}="{i}"', f'<M {name}="-1" comment=""/>'])
        applied = rng.choice([None, *[dt.datetime(2024, 5, d) for d in range(1, 5)]])
        meta.append((f"m{rng.randrange(10**6)}", rng.randrange(3), kind, some_time(), some_time(), applied, None, text))
    annotations = spark.createDataFrame(meta, META_SCHEMA)
    seen = [(rng.randrange(4), some_time(0)) for _ in range(500)]
    seen += seen[:20] + [(m[1], t) for m in meta for t in m[3:5] if t]
    localized = spark.createDataFrame(seen, "archive_series_id long, local_ts timestamp_ntz")
    graded = grade_observations(localized, expand_metadata_attributes(annotations))
    assert Counter(tuple(r) for r in graded.collect()) == brute_force(seen, annotations.collect())
    assert grade_observations(localized.where("false"), expand_metadata_attributes(annotations)).count() == 0
    assert grade_observations(localized, expand_metadata_attributes(annotations.where("false"))).count() == len(seen)
