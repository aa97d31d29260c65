"""Retention job: tag the event log with the first matching rule, keep the
rest, and report the counts."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlog.operators import retention
from fieldlog.session import write_scratch
from fieldlog.sources.snapshots import write_snapshot
from fieldlog.sources.tables import read_table


@dataclass
class RetentionRun:
    tagged: DataFrame
    retained: DataFrame
    summary: DataFrame


def apply_retention(log: DataFrame, series: DataFrame, now: dt.datetime = retention.DEFAULT_NOW, api_user: str = retention.API_USER, system_user: str = retention.SYSTEM_USER) -> RetentionRun:
    """Tag every event with its first retention rule (null = kept) and derive
    the surviving log and the run's counts from the same tagged plan."""
    tagged = retention.tag_events(log, series, now, api_user, system_user)
    retained = tagged.where(F.col("rule").isNull()).select(*log.columns)
    return RetentionRun(tagged=tagged, retained=retained, summary=retention.retention_summary(tagged))


def run_and_write(log: DataFrame, series: DataFrame, out_root: str, now: dt.datetime = retention.DEFAULT_NOW) -> dict:
    """Apply retention and write the surviving log and the summary as new
    snapshots. The tagged log is written once under the shared checkpoint
    folder so both writes read the same tags."""
    run = apply_retention(log, series, now)
    tagged = write_scratch(run.tagged, "tagged-events")
    retained = tagged.where(F.col("rule").isNull()).select(*log.columns)
    log_path = write_snapshot(retained, out_root, "event_log", partition_by=None)
    summary_path = write_snapshot(retention.retention_summary(tagged).coalesce(1), out_root, "retention_summary")
    return {"event_log": log_path, "retention_summary": summary_path}


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "event_log"), read_table(spark, root, "series")


def run_apply_retention(spark: SparkSession, root: str) -> DataFrame:
    log, series = _inputs(spark, root)
    return apply_retention(log, series).tagged.select("event_id", "event_time", "rule")


def run_retained_event_log(spark: SparkSession, root: str) -> DataFrame:
    log, series = _inputs(spark, root)
    return apply_retention(log, series).retained


def run_retention_summary(spark: SparkSession, root: str) -> DataFrame:
    log, series = _inputs(spark, root)
    return apply_retention(log, series).summary


def run_event_log_daily_rules(spark: SparkSession, root: str) -> DataFrame:
    log, series = _inputs(spark, root)
    return retention.daily_rule_counts(apply_retention(log, series).tagged)


def run_expire_by_user(spark: SparkSession, root: str) -> DataFrame:
    return retention.expire_by_user(read_table(spark, root, "event_log"))


def run_expire_streamed_series_events(spark: SparkSession, root: str) -> DataFrame:
    log, series = _inputs(spark, root)
    return retention.expire_streamed_series_events(log, series)


def run_expire_task_events(spark: SparkSession, root: str) -> DataFrame:
    return retention.expire_task_events(read_table(spark, root, "event_log"))


def run_expire_notifications(spark: SparkSession, root: str) -> DataFrame:
    return retention.expire_notifications(read_table(spark, root, "event_log"))


def run_expire_empty_appends(spark: SparkSession, root: str) -> DataFrame:
    return retention.expire_empty_appends(read_table(spark, root, "event_log"))


def run_expire_processing_events(spark: SparkSession, root: str) -> DataFrame:
    return retention.expire_processing_events(read_table(spark, root, "event_log"))
