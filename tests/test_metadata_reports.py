"""Reports on annotations against grouping them one by one."""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest

from fieldlog.operators import metadata as md
from fieldlog.plans import compaction
from fieldlog.sources.tables import read_table
from tests.test_metadata import _blob, _catalog, _meta, _number

LAST = dt.datetime.max


def parse(blob):
    try:
        return dict(ET.fromstring(blob).attrib)
    except (ET.ParseError, TypeError):
        return None


@pytest.fixture(params=["small_dir", "odd_dir"])
def case(spark, request):
    folder = request.getfixturevalue(request.param)
    meta = [(row, parse(row.xml_blob)) for row in read_table(spark, folder, "metadata").collect()]
    return folder, meta, {r.archive_series_id: r.text_id for r in compaction.run_describe_archive_series(spark, folder).collect()}


def groups_of(meta, labels):
    groups = defaultdict(list)
    for row, attrs in meta:
        if attrs is not None and row.archive_series_id in labels:
            text = tuple(sorted((k, v) for k, v in attrs.items() if k not in md.NON_KEY_ATTRIBUTES + md.NUMERIC_KEY_ATTRIBUTES))
            numbers = tuple(_number(attrs.get(k)) for k in md.NUMERIC_KEY_ATTRIBUTES)
            groups[row.archive_series_id, row.type_name, row.date_applied, text, numbers].append((row, attrs))
    return list(groups.values())


def survivor(group):
    return max((r for r, _ in group), key=lambda r: (r.start_time or LAST, r.date_modified or LAST, r.meta_id))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_series_labels_and_orphans(spark, case):
    folder, meta, labels = case
    want = Counter((r.meta_id, r.archive_series_id, r.type_name, labels.get(r.archive_series_id), r.archive_series_id not in labels) for r, _ in meta)
    assert rows(compaction.run_metadata_with_series(spark, folder)) == want
    left_out = defaultdict(list)
    for row, attrs in meta:
        if row.archive_series_id not in labels or attrs is None:
            left_out[row.archive_series_id, "malformed" if row.archive_series_id in labels else "orphan"].append(row.date_modified)
    want = Counter((*key, len(t), min(filter(None, t), default=None), max(filter(None, t), default=None)) for key, t in left_out.items())
    assert rows(compaction.run_orphan_metadata(spark, folder)) == want


def test_typed_attributes(spark, case):
    folder, meta, _ = case

    def time(text, absent):
        if text is None:
            return absent
        return dt.datetime.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}", text) else None

    want = Counter()
    for row, attrs in meta:
        if attrs is not None:
            numbers = [float(attrs[k]) if k in attrs else None for k in ("dateApplied", "dateAppliedTZBias", "modifiedPoints")]
            bounds = time(attrs.get("startTime"), dt.datetime(1899, 12, 30)), time(attrs.get("endTime"), dt.datetime(4637, 11, 26))
            want[row.meta_id, *bounds, *numbers] += 1
    assert rows(compaction.run_type_metadata(spark, folder)) == want


def test_envelopes_profile_and_summary(spark, case):
    folder, meta, labels = case
    envelopes, profile, counts = Counter(), defaultdict(lambda: [0, 0, 0, 0]), defaultdict(Counter)
    for group in groups_of(meta, labels):
        kept, size = survivor(group), len(group)
        start = min((r.start_time for r, _ in group if r.start_time), default=None)
        end = max((r.end_time for r, _ in group if r.end_time), default=None)
        envelopes[kept.meta_id, kept.archive_series_id, kept.type_name, size, start, end] += 1
        line = profile[kept.archive_series_id, kept.type_name]
        opened = sum(r.start_time is None or r.end_time is None for r, _ in group)
        line[:] = line[0] + size, line[1] + 1, max(line[2], size), line[3] + opened
        count = counts[kept.archive_series_id]
        count.update(total=size, groups=1, duplicates=size - 1, updated=(kept.start_time, kept.end_time) != (start, end))
        for row, attrs in group:
            note, empty = attrs.get("comment"), attrs.get("comment") == ""
            count["junk"] += row.type_name == "NOTE" and note in md.JUNK_NOTE_PHRASES
            count["approvals"] += row.type_name == "APPROVALCODE" and empty and attrs.get("code") == "-1"
            count["grades"] += row.type_name == "DATAGRADE" and empty and attrs.get("value") == "-1.000"
            count["interpolations"] += row.type_name == "INTERPOLATIONCODE" and empty and "value" not in attrs
    assert rows(compaction.run_metadata_envelopes(spark, folder)) == envelopes
    assert rows(compaction.run_metadata_type_profile(spark, folder)) == Counter((*key, *line) for key, line in profile.items())
    names = ["total", "groups", "duplicates", "junk", "approvals", "grades", "interpolations", "updated"]
    want = Counter((s, labels[s], *(c[n] for n in names)) for s, c in counts.items() if sum(c[n] for n in names[2:]) >= 2)
    assert rows(compaction.run_metadata_cleanup_summary(spark, folder)) == want


def test_no_annotation_is_deleted_and_updated(spark, case):
    folder, _, _ = case
    changes = compaction._job(spark, folder).changes
    assert changes.count() == changes.select("meta_id").distinct().count() > 0


def test_dates_applied_compare_to_the_microsecond(spark):
    day = dt.datetime(2024, 1, 1)
    meta = [(f"m{us}", 1, "NOTE", day, day, day.replace(microsecond=us), day, _blob(None, None, comment="x")) for us in (100, 900)]
    clean = md.cleanable(md.expand_metadata_attributes(_meta(spark, meta)), _catalog(spark)[0])
    assert md.dedupe_metadata(clean).where("survivor").count() == 2
