"""Clock, zone and matching edge cases worked by hand, plus properties."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldlog.functions import clocks
from fieldlog.operators import catalog, readings
from fieldlog.plans import extraction

UTC = dt.timezone.utc


def test_rtc_decodes_at_series_offset_and_back(spark):
    df = spark.createDataFrame([(757382400, -5.0), (757382400, 6.0)], "rtc long, h double")
    out = df.select(clocks.decode_logger_clock(F.col("rtc"), F.col("h")).alias("ts"), "h").select(
        F.unix_seconds("ts").alias("u"), clocks.encode_logger_clock(F.col("ts"), F.col("h")).alias("back")
    ).collect()
    assert out[0]["u"] == int(dt.datetime(2024, 1, 1, 5, tzinfo=UTC).timestamp())
    assert out[1]["u"] == int(dt.datetime(2023, 12, 31, 18, tzinfo=UTC).timestamp())
    assert [r["back"] for r in out] == [757382400, 757382400]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2_000_000_000), st.sampled_from([-12.0, -5.0, -3.0, 0.0, 5.0, 14.0])), min_size=1, max_size=20))
def test_encode_inverts_decode(spark, pairs):
    df = spark.createDataFrame(pairs, "rtc long, h double")
    back = df.select("rtc", clocks.encode_logger_clock(clocks.decode_logger_clock(F.col("rtc"), F.col("h")), F.col("h")).alias("b"))
    assert all(r["rtc"] == r["b"] for r in back.collect())


def test_drift_correction_floors_toward_minus_infinity(spark):
    offsets = [-601, -600, -301, -300, 0, 300, 301, 599, 600, 31536007]
    want = [-900, -600, -600, 0, 0, 0, 300, 300, 600, 31536000]
    df = spark.createDataFrame([(o,) for o in offsets], "o long")
    got = [r[0] for r in df.select(clocks.drift_correction(F.col("o"))).collect()]
    assert got == want


def test_zone_names_offsets_and_bad_dates(spark):
    rows = [(1, None, "0000-00-00 00:00:00"), (2, 5.5, "2024-01-01 00:00:00"), (3, 4.5, "2024-02-30 00:00:00"), (4, -4.5, ""), (5, 0.0, None)]
    series = spark.createDataFrame(rows, "series_id long, utc_offset_hours double, valid_from string").withColumn("valid_to", F.lit(None).cast("string"))
    got = {r["series_id"]: r for r in catalog.localize_series(series).collect()}
    assert [got[i]["zone"] for i in range(1, 6)] == ["Etc/GMT+5", "Etc/GMT-6", "Etc/GMT-4", "Etc/GMT+4", "Etc/GMT+0"]
    assert got[1]["valid_from"] is None and got[3]["valid_from"] is None and got[4]["valid_from"] is None
    inst = catalog.localize_series(series).where("series_id = 2").select(F.unix_seconds("valid_from")).collect()[0][0]
    assert inst == int(dt.datetime(2023, 12, 31, 18, tzinfo=UTC).timestamp())


def test_pacific_arrival_takes_daylight_time_and_skips_the_gap(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 11, 5, 1, 30),), (dt.datetime(2024, 3, 10, 2, 30),)], "w timestamp_ntz")
    got = [r[0] for r in df.select(F.unix_seconds(clocks.zone_wall_to_instant(F.col("w"), clocks.PACIFIC_ZONE))).collect()]
    assert got == [int(dt.datetime(2023, 11, 5, 8, 30, tzinfo=UTC).timestamp()), int(dt.datetime(2024, 3, 10, 10, 30, tzinfo=UTC).timestamp())]


def _tables(spark, uploads, series_rows):
    wide = spark.createDataFrame(
        [(t, lt, st_, v) for t, lt, st_, v in uploads], "table_name string, logger_time long, server_time timestamp_ntz, battery double"
    )
    for col in readings.LOGGER.sensors:
        if col not in wide.columns:
            wide = wide.withColumn(col, F.lit(None).cast("double"))
    series = spark.createDataFrame(
        series_rows,
        "series_id long, site_id long, variable_id int, table_name string, column_name string, utc_offset_hours double, "
        "valid_from string, valid_to string, archive_series_id long, series_guid string",
    )
    sites = spark.createDataFrame(
        [(1, "S1", "site", 0.0, 0.0, 0.0, "WGS84", 7, None, None)],
        "site_id long, site_code string, site_name string, latitude double, longitude double, elevation_m double, datum string, location_id long, portal_token string, feature_guid string",
    )
    return wide, series, sites


def _rtc(wall: dt.datetime) -> int:
    return int((wall - dt.datetime(2000, 1, 1)).total_seconds())


def test_window_edges_repeats_and_overlapping_deployments(spark):
    noon = dt.datetime(2024, 1, 10, 12, 0)
    uploads = [
        # arrives inside the window, device time before it: kept by the scan, dropped by the trim
        ("L1", _rtc(noon - dt.timedelta(minutes=2)), noon + dt.timedelta(minutes=1), 1.0),
        # arrives after the window ends: dropped by the scan
        ("L1", _rtc(noon + dt.timedelta(minutes=59)), noon + dt.timedelta(hours=1, minutes=1), 2.0),
        # two identical uploads and a retransmission 10 s later
        ("L1", _rtc(noon + dt.timedelta(minutes=30)), noon + dt.timedelta(minutes=30), 3.0),
        ("L1", _rtc(noon + dt.timedelta(minutes=30)), noon + dt.timedelta(minutes=30), 3.0),
        ("L1", _rtc(noon + dt.timedelta(minutes=30)), noon + dt.timedelta(minutes=30, seconds=10), 3.0),
        # three null values of an all-null series
        ("L2", _rtc(noon + dt.timedelta(minutes=5)), noon + dt.timedelta(minutes=5), None),
        ("L2", _rtc(noon + dt.timedelta(minutes=6)), noon + dt.timedelta(minutes=6), None),
        ("L2", _rtc(noon + dt.timedelta(minutes=7)), noon + dt.timedelta(minutes=7), None),
        # falls exactly on the hand-over between two deployments
        ("L3", _rtc(noon + dt.timedelta(minutes=20)), noon + dt.timedelta(minutes=20), 4.0),
    ]
    series_rows = [
        (1, 1, 16, "L1", "battery", -5.0, "2024-01-10 12:00:00", "2024-01-10 13:00:00", 11, None),
        (2, 1, 16, "L2", "battery", -5.0, "2024-01-10 12:00:00", "2024-01-10 13:00:00", 12, None),
        (3, 1, 16, "L3", "battery", -5.0, "2024-01-10 12:00:00", "2024-01-10 12:20:00", 13, None),
        (4, 1, 16, "L3", "battery", None, "2024-01-10 12:20:00", None, 14, None),
    ]
    wide, series, sites = _tables(spark, uploads, series_rows)
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    end = dt.datetime(2024, 2, 1, tzinfo=UTC)
    ex = extraction.extract_observations(wide, series, sites, start=start, end=end)
    obs = ex.observations.select("series_id", "value", "time_correction_s").collect()
    by_series = {}
    for r in obs:
        by_series.setdefault(r["series_id"], []).append(r["value"])
    assert sorted(by_series[1]) == [3.0, 3.0]
    assert 2 not in by_series
    assert by_series[3] == [4.0] and by_series[4] == [4.0]
    counts = {r["series_id"]: (r["n_rows"], r["n_values"]) for r in ex.series.collect()}
    assert counts[2] == (3, 0) and counts[1] == (2, 2)
