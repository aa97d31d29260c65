"""Event-log retention rules.

Twelve ordered rules decide which archive events are deleted. Each event is
tagged with the first rule it matches in a single pass (one ``when`` chain),
so the log is scanned once no matter how many rules there are. The only join
is with the distinct destination ids of the series catalog (rule 2).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlog.functions import clocks
from fieldlog.session import bounded_broadcast

# The archive's API loader account and its system account.
API_USER = "svc_api_loader"
SYSTEM_USER = "SYSTEM@ARCHIVE"
# Event type of system processing events.
PROCESSING_TYPE = "Automated Processing"

# Rules 3-7: sync and cleanup tasks whose events expire after 14 days.
EXPIRING_TASKS = (
    "Default.RESTFul_SyncJob",
    "Default.USGSOGC_SyncJob",
    "Default.USGSWaterServices_SyncJob",
    "Default.EventLogCleanup",
    "Default.OutgoingNotificationCleanup",
)
TASK_AGE = dt.timedelta(days=14)
# Rule 8: ruleset information events, kept 6 hours.
RULESET_TYPE = "INFO"
RULESET_TASK_PATTERN = "Notification.%.Ruleset.%"
RULESET_AGE = dt.timedelta(hours=6)
# Rule 9: notification events, kept 72 hours.
NOTIFICATION_TYPE = "Notification Event"
NOTIFICATION_AGE = dt.timedelta(hours=72)
# Rules 10-11: messages saying nothing was appended, kept 72 hours.
EMPTY_APPEND_MESSAGES = ("0 data points were appended.", "No data points have been appended.")
EMPTY_APPEND_AGE = dt.timedelta(hours=72)
# Rule 12: system processing events, kept 90 days.
PROCESSING_AGE = dt.timedelta(days=90)

# Default run time, US/Eastern wall time.
DEFAULT_NOW = dt.datetime(2025, 4, 1, 0, 0)

RULE_COUNT = 12


def _older_than(now: dt.datetime, age: dt.timedelta) -> Column:
    """Strictly older than ``age`` at wall time ``now``."""
    return F.col("event_time") < clocks.wall_lit(now - age)


def _processing(system_user: str) -> Column:
    return (F.col("event_type") == PROCESSING_TYPE) & (F.col("user_name") == system_user)


def streamed_series_origins(series: DataFrame) -> DataFrame:
    """Decimal text of every non-zero destination id in the catalog, once."""
    ids = series.where(F.col("archive_series_id").isNotNull() & (F.col("archive_series_id") != 0))
    return ids.select(F.col("archive_series_id").cast("string").alias("streamed_origin")).distinct()


def with_streamed_flag(log: DataFrame, series: DataFrame) -> DataFrame:
    """Add ``streamed``: the origin names a destination id of the catalog.

    The id list has one row per catalog destination; it is broadcast when
    its row count is within bounds, so the log (whose origins are mostly
    '0' or empty, a hot key) is never shuffled for this match.
    """
    origins = bounded_broadcast(streamed_series_origins(series))
    joined = log.join(origins, log["origin"] == origins["streamed_origin"], "left")
    return joined.withColumn("streamed", F.col("streamed_origin").isNotNull()).drop("streamed_origin")


def rule_conditions(now: dt.datetime = DEFAULT_NOW, api_user: str = API_USER, system_user: str = SYSTEM_USER) -> list[tuple[int, Column]]:
    """The twelve rules in order as (number, condition); needs ``streamed``.

    A null field fails its test, so an event with all text null matches none.
    """
    rules = [
        (1, F.col("user_name") == api_user),
        (2, _processing(system_user) & F.col("streamed")),
    ]
    for number, task in enumerate(EXPIRING_TASKS, start=3):
        rules.append((number, (F.col("task_name") == task) & _older_than(now, TASK_AGE)))
    rules.append((8, (F.col("event_type") == RULESET_TYPE) & F.col("task_name").like(RULESET_TASK_PATTERN) & _older_than(now, RULESET_AGE)))
    rules.append((9, (F.col("event_type") == NOTIFICATION_TYPE) & _older_than(now, NOTIFICATION_AGE)))
    rules.append((10, (F.col("message") == EMPTY_APPEND_MESSAGES[0]) & _older_than(now, EMPTY_APPEND_AGE)))
    rules.append((11, (F.col("message") == EMPTY_APPEND_MESSAGES[1]) & _older_than(now, EMPTY_APPEND_AGE)))
    rules.append((12, _processing(system_user) & _older_than(now, PROCESSING_AGE)))
    return rules


def first_rule(rules: list[tuple[int, Column]]) -> Column:
    """Number of the first matching rule, null when none matches."""
    expr = None
    for number, cond in rules:
        test = F.coalesce(cond, F.lit(False))
        expr = F.when(test, F.lit(number)) if expr is None else expr.when(test, F.lit(number))
    return expr.otherwise(F.lit(None).cast("int")).cast("int")


def tag_events(log: DataFrame, series: DataFrame, now: dt.datetime = DEFAULT_NOW, api_user: str = API_USER, system_user: str = SYSTEM_USER) -> DataFrame:
    """Every event with ``rule``, the first retention rule it matches."""
    flagged = with_streamed_flag(log, series)
    return flagged.withColumn("rule", first_rule(rule_conditions(now, api_user, system_user))).drop("streamed")


def expire_by_user(log: DataFrame, api_user: str = API_USER) -> DataFrame:
    """Events by the API user, deleted at any age (rule 1)."""
    return log.where(F.col("user_name") == api_user).select("event_id", "event_time", "user_name")


def expire_streamed_series_events(log: DataFrame, series: DataFrame, system_user: str = SYSTEM_USER) -> DataFrame:
    """System processing events on catalogued destination series (rule 2)."""
    origins = bounded_broadcast(streamed_series_origins(series))
    processing = log.where(_processing(system_user))
    return processing.join(origins, processing["origin"] == origins["streamed_origin"], "left_semi").select("event_id", "event_time", "origin")


def expire_task_events(log: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Events of the five expiring tasks older than 14 days (rules 3-7)."""
    rules = [(n, (F.col("task_name") == t)) for n, t in enumerate(EXPIRING_TASKS, start=3)]
    return (
        log.where(F.col("task_name").isin(*EXPIRING_TASKS) & _older_than(now, TASK_AGE))
        .withColumn("rule", first_rule(rules))
        .select("event_id", "event_time", "task_name", "rule")
    )


def expire_notifications(log: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Ruleset information events older than 6 hours (rule 8) and notification
    events older than 72 hours (rule 9)."""
    rules = rule_conditions(now)
    chosen = [r for r in rules if r[0] in (8, 9)]
    return log.withColumn("rule", first_rule(chosen)).where(F.col("rule").isNotNull()).select("event_id", "event_time", "rule")


def expire_empty_appends(log: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """'Nothing appended' messages older than 72 hours (rules 10-11)."""
    rules = rule_conditions(now)
    chosen = [r for r in rules if r[0] in (10, 11)]
    return log.withColumn("rule", first_rule(chosen)).where(F.col("rule").isNotNull()).select("event_id", "event_time", "rule")


def expire_processing_events(log: DataFrame, now: dt.datetime = DEFAULT_NOW, system_user: str = SYSTEM_USER) -> DataFrame:
    """System processing events older than 90 days (rule 12)."""
    return log.where(_processing(system_user) & _older_than(now, PROCESSING_AGE)).select("event_id", "event_time", "origin")


def retention_summary(tagged: DataFrame) -> DataFrame:
    """Rows before, rows deleted by each rule (zeros included; rule 2 also per
    origin) and rows after, as (line, n). Every count is a partial
    aggregation over the tagged log; only the tiny results are combined."""
    spark = tagged.sparkSession
    per_rule = tagged.groupBy("rule").agg(F.count(F.lit(1)).alias("n"))
    rules = spark.range(1, RULE_COUNT + 1).select(F.col("id").cast("int").alias("rule"))
    rule_lines = rules.join(per_rule, "rule", "left").select(
        F.concat(F.lit("rule_"), F.col("rule").cast("string")).alias("line"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )
    origin_lines = (
        tagged.where(F.col("rule") == 2)
        .groupBy("origin")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.concat(F.lit("rule_2:"), F.col("origin")).alias("line"), F.col("n").cast("long"))
    )
    totals = per_rule.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("before"),
        F.coalesce(F.sum(F.when(F.col("rule").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("after"),
    )
    total_lines = totals.select(F.explode(F.array(
        F.struct(F.lit("before").alias("line"), F.col("before").alias("n")),
        F.struct(F.lit("after").alias("line"), F.col("after").alias("n")),
    )).alias("x")).select("x.line", "x.n")
    return total_lines.unionByName(rule_lines).unionByName(origin_lines)


def daily_rule_counts(tagged: DataFrame) -> DataFrame:
    """Events per day of ``event_time`` and rule (null rule = kept)."""
    return tagged.groupBy(F.to_date("event_time").alias("day"), "rule").agg(F.count(F.lit(1)).alias("n"))
