"""Metadata compaction: hand-worked cases and a brute-force check in pandas."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from fieldlog.functions.xml_attrs import root_attributes
from fieldlog.operators import metadata as md
from fieldlog.plans import compaction, compaction_sql
from fieldlog.sources.tables import read_table
from tests.compare import assert_same

META_SCHEMA = (
    "meta_id string, archive_series_id long, type_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
    "date_applied timestamp_ntz, date_modified timestamp_ntz, xml_blob string"
)


def _blob(start, end, **attrs):
    parts = []
    if start:
        parts.append(f'startTime="{start}"')
    if end:
        parts.append(f'endTime="{end}"')
    parts += [f'{k}="{v}"' for k, v in attrs.items()]
    return "<Metadata " + " ".join(parts) + " />"


def _meta(spark, rows):
    return spark.createDataFrame(rows, META_SCHEMA)


def _catalog(spark):
    archive = spark.createDataFrame([(1, "lab", 10, "p")], "archive_series_id long, label string, location_id long, parameter_id string")
    locations = spark.createDataFrame([(10, "LOC", -5.0)], "location_id long, location_code string, utc_offset_hours double")
    parameters = spark.createDataFrame([("p", "Depth")], "parameter_id string, parameter string")
    return archive, locations, parameters


def test_root_attributes_decode_entities_and_reject_truncated_blobs():
    assert root_attributes('<M a="x &amp; &quot;y&quot;" b=" -1.000 " />') == {"a": 'x & "y"', "b": " -1.000 "}
    assert root_attributes('<M a="1" b="2"') is None
    assert root_attributes('<M a="é"><child c="1"/></M>') == {"a": "é"}


def test_split_pieces_merge_into_the_last_one(spark):
    applied = dt.datetime(2024, 1, 1)
    rows = [
        ("a", 1, "NOTE", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), applied, dt.datetime(2024, 2, 1),
         _blob("2024-01-01 00:00:00.000", "2024-01-02 00:00:00.000", dateApplied="5", comment="x")),
        ("b", 1, "NOTE", dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 11), applied, dt.datetime(2024, 2, 1),
         _blob("2024-01-10 00:00:00.000", "2024-01-11 00:00:00.000", dateApplied="5.0", comment="x")),
    ]
    job = compaction.compact_metadata(_meta(spark, rows), *_catalog(spark))
    survivors = {r["meta_id"]: r["survivor"] for r in job.classified.collect()}
    assert survivors == {"a": False, "b": True}
    (upd,) = job.rewrites.collect()
    assert upd["meta_id"] == "b" and upd["new_start"] == dt.datetime(2024, 1, 1) and upd["new_end"] == dt.datetime(2024, 1, 11)
    assert 'startTime="2024-01-01 00:00:00.000"' in upd["new_blob"]
    (kept,) = job.cleaned.collect()
    assert kept["meta_id"] == "b" and kept["start_time"] == dt.datetime(2024, 1, 1)


def test_rewrite_keeps_milliseconds_and_absent_attributes(spark):
    df = spark.createDataFrame(
        [('<Metadata startTime="2024-03-01 00:00:00.000" comment="startTime=x" />', dt.datetime(2024, 1, 1, 0, 0, 0, 5000), dt.datetime(2024, 2, 1))],
        "blob string, s timestamp_ntz, e timestamp_ntz",
    )
    (row,) = df.select(md.rewrite_blob_range(F.col("blob"), F.col("s"), F.col("e")).alias("b")).collect()
    assert row["b"] == '<Metadata startTime="2024-01-01 00:00:00.005" comment="startTime=x" />'


def test_empty_rules_compare_text_exactly(spark):
    applied = dt.datetime(2024, 1, 1)
    t = dt.datetime(2024, 1, 1)
    rows = [
        ("g1", 1, "DATAGRADE", t, t, applied, t, _blob(None, None, value="-1.000", comment="")),
        ("g2", 1, "DATAGRADE", t, t, applied, t, _blob(None, None, value="-1.0", comment="")),
        ("i1", 1, "INTERPOLATIONCODE", t, t, applied, t, _blob(None, None, comment="")),
        ("i2", 1, "INTERPOLATIONCODE", t, t, applied, t, _blob(None, None)),
        ("i3", 1, "INTERPOLATIONCODE", t, t, applied, t, _blob(None, None, comment="", value="-9999")),
        ("a1", 1, "APPROVALCODE", t, t, applied, t, _blob(None, None, code="-1", comment="")),
        ("n1", 1, "NOTE", t, t, applied, t, _blob(None, None, comment="Correction was edited ")),
    ]
    clean = md.cleanable(md.expand_metadata_attributes(_meta(spark, rows)), _catalog(spark)[0])
    assert [r["meta_id"] for r in md.empty_grades(clean).collect()] == ["g1"]
    assert [r["meta_id"] for r in md.empty_interpolations(clean).collect()] == ["i1"]
    assert [r["meta_id"] for r in md.empty_approvals(clean).collect()] == ["a1"]
    assert md.junk_notes(clean).count() == 0


def _number(text):
    if text is None:
        return ("absent",)
    try:
        return ("num", Decimal(text).normalize())
    except InvalidOperation:
        return ("text", text)


def _brute_force(meta_pdf, known_ids):
    """Survivors and delete reasons computed row by row in pandas."""
    groups, info = {}, {}
    for row in meta_pdf.itertuples():
        if row.archive_series_id not in known_ids:
            continue
        try:
            attrs = dict(ET.fromstring(row.xml_blob).attrib)
        except ET.ParseError:
            continue
        text = tuple(sorted((k, v) for k, v in attrs.items() if k not in md.NON_KEY_ATTRIBUTES + md.NUMERIC_KEY_ATTRIBUTES))
        nums = tuple(_number(attrs.get(k)) for k in md.NUMERIC_KEY_ATTRIBUTES)
        key = (row.archive_series_id, row.type_name, row.date_applied, text, nums)
        groups.setdefault(key, []).append(row)
        info[row.meta_id] = (row, attrs)

    def rank(r):
        s_null = r.start_time is None or r.start_time != r.start_time
        m_null = r.date_modified is None or r.date_modified != r.date_modified
        return (s_null, r.start_time if not s_null else 0, m_null, r.date_modified if not m_null else 0, r.meta_id)

    reasons = {}
    for rows in groups.values():
        best = max(rows, key=rank).meta_id
        for r in rows:
            _, attrs = info[r.meta_id]
            comment = attrs.get("comment")
            if r.meta_id != best:
                reasons[r.meta_id] = "duplicate"
            elif r.type_name == "NOTE" and comment in md.JUNK_NOTE_PHRASES:
                reasons[r.meta_id] = "junk"
            elif r.type_name == "APPROVALCODE" and attrs.get("code") == "-1" and comment == "":
                reasons[r.meta_id] = "empty_approval"
            elif r.type_name == "DATAGRADE" and attrs.get("value") == "-1.000" and comment == "":
                reasons[r.meta_id] = "empty_grade"
            elif r.type_name == "INTERPOLATIONCODE" and comment == "" and "value" not in attrs:
                reasons[r.meta_id] = "empty_interpolation"
    return reasons


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_delete_set_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    meta = read_table(spark, tables, "metadata")
    archive = read_table(spark, tables, "archive_series")
    known = {r[0] for r in archive.select("archive_series_id").collect()}
    pdf = meta.toPandas()
    pdf = pdf.astype(object).where(pdf.notna(), None)
    want = _brute_force(pdf, known)
    got = {r["meta_id"]: r["reason"] for r in compaction.run_metadata_delete_set(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_second_run_changes_nothing(spark, request, which):
    tables = request.getfixturevalue(which)
    meta = read_table(spark, tables, "metadata")
    catalog = [read_table(spark, tables, n) for n in ("archive_series", "locations", "parameters")]
    first = compaction.compact_metadata(meta, *catalog)
    cleaned = first.cleaned.cache()
    assert cleaned.count() + first.delete_set.count() == meta.count()
    second = compaction.compact_metadata(cleaned, *catalog)
    assert second.delete_set.count() == 0
    assert second.updates.count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_describe_archive_series_matches_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(compaction.run_describe_archive_series(spark, tables), compaction_sql.DESCRIBE_ARCHIVE_SERIES, tables)
