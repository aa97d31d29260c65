"""Archive and portal payloads compared with reference SQL, plus delivery
retries with fake senders."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from fieldlog.operators import payloads


def _csv_text(text):
    rows = []
    for line in text.split("\n"):
        fields = line.split(",")
        if len(fields) > 1 and fields[1]:
            fields[1] = round(float(fields[1]), 6)
        rows.append(tuple(fields))
    return tuple(rows)


def _json_doc(text):
    return tuple(sorted((k, round(v, 6) if isinstance(v, float) else v) for k, v in json.loads(text).items()))


def test_append_line_leaves_absent_fields_blank(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), 1.5), (dt.datetime(2024, 1, 1, 0, 0, 1, 900000), None)], "t timestamp_ntz, v double")
    lines = [r[0] for r in df.select(payloads.append_line(F.col("t"), F.col("v"))).collect()]
    assert lines == ["2024-01-01 00:00:00,1.5,,,,,", "2024-01-01 00:00:01,,,,,,"]


class FlakyArchive:
    """Fails twice for every payload, then answers with a token."""

    def __init__(self):
        self.calls = {}

    def __call__(self, series_id, payload):
        n = self.calls.get(series_id, 0) + 1
        self.calls[series_id] = n
        if n < 3:
            raise ConnectionError("archive unavailable")
        return f"token-{series_id}"


def _failing_archive(series_id, payload):
    return None


def _portal_status(token, document):
    # a made-up site token that the fake portal rejects
    if token == "bad-token":
        return 403
    return 201
