"""Retention queries compared with reference SQL, plus the job's laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldlog.operators import retention as rules
from fieldlog.plans import retention, retention_sql
from fieldlog.sources.tables import read_table
from tests.compare import assert_same

CASES = [
    (retention.run_apply_retention, retention_sql.APPLY_RETENTION),
    (retention.run_retained_event_log, retention_sql.RETAINED_EVENT_LOG),
    (retention.run_retention_summary, retention_sql.RETENTION_SUMMARY),
    (retention.run_event_log_daily_rules, retention_sql.EVENT_LOG_DAILY_RULES),
    (retention.run_expire_by_user, retention_sql.EXPIRE_BY_USER),
    (retention.run_expire_streamed_series_events, retention_sql.EXPIRE_STREAMED_SERIES_EVENTS),
    (retention.run_expire_task_events, retention_sql.EXPIRE_TASK_EVENTS),
    (retention.run_expire_notifications, retention_sql.EXPIRE_NOTIFICATIONS),
    (retention.run_expire_empty_appends, retention_sql.EXPIRE_EMPTY_APPENDS),
    (retention.run_expire_processing_events, retention_sql.EXPIRE_PROCESSING_EVENTS),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, run, sql):
    tables = request.getfixturevalue(which)
    assert_same(run(spark, tables), sql, tables)


def test_first_rule_wins_and_edges_are_kept(spark):
    now = dt.datetime(2025, 4, 1)
    log = spark.createDataFrame(
        [
            # an old empty-append message by the API user counts under rule 1 only
            (1, dt.datetime(2024, 1, 1), "svc_api_loader", "Append", "", None, "0 data points were appended."),
            # exactly at the 72-hour cutoff: kept
            (2, dt.datetime(2025, 3, 29), "ops", "Notification Event", "", None, None),
            # every text field null: kept
            (3, dt.datetime(2020, 1, 1), None, None, None, None, None),
            # case variant of the system user: not processing
            (4, dt.datetime(2020, 1, 1), "system@archive", "Automated Processing", "0", None, None),
            (5, dt.datetime(2020, 1, 1), "SYSTEM@ARCHIVE", "Automated Processing", "42", None, None),
            (6, dt.datetime(2025, 3, 31, 23), "SYSTEM@ARCHIVE", "Automated Processing", "42", None, None),
        ],
        "event_id long, event_time timestamp_ntz, user_name string, event_type string, origin string, task_name string, message string",
    )
    series = spark.createDataFrame([(1, 42), (2, 42), (3, 0), (4, None)], "series_id long, archive_series_id long")
    run = retention.apply_retention(log, series, now)
    tags = {r["event_id"]: r["rule"] for r in run.tagged.collect()}
    assert tags == {1: 1, 2: None, 3: None, 4: None, 5: 2, 6: 2}
    summary = {r["line"]: r["n"] for r in run.summary.collect()}
    assert summary["before"] == 6 and summary["after"] == 3
    assert summary["rule_1"] == 1 and summary["rule_2"] == 2 and summary["rule_2:42"] == 2
    assert sum(summary[f"rule_{i}"] for i in range(1, 13)) + summary["after"] == summary["before"]


def test_second_run_deletes_nothing(spark, small_dir):
    log, series = read_table(spark, small_dir, "event_log"), read_table(spark, small_dir, "series")
    first = retention.apply_retention(log, series)
    again = retention.apply_retention(first.retained, series)
    assert again.tagged.where(F.col("rule").isNotNull()).count() == 0
    kept, deleted = first.retained.count(), first.tagged.where(F.col("rule").isNotNull()).count()
    assert kept + deleted == log.count()


def test_rule_constants_are_in_order():
    assert len(rules.rule_conditions()) == rules.RULE_COUNT
    assert [n for n, _ in rules.rule_conditions()] == list(range(1, 13))
