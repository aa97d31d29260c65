"""What stored receipts of earlier deliveries say: which archive series and
portal documents arrived, and what is still to be sent.

Receipts may be repeated; no result depends on how often or in which order a
receipt is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlog.functions import clocks
from fieldlog.operators.payloads import PORTAL_OFFSET_HOURS, portal_observations, site_json_payloads
from fieldlog.session import spread

# The portal answers a stored document with a status up to this one.
HIGHEST_ACCEPTED_STATUS = 205
# The loggers' mark for a missing value.
MISSING_VALUE = -9999.0
DOCUMENT_KEY = ["feature_guid", "ts"]


def archive_receipt_history(receipts: DataFrame) -> DataFrame:
    """Per archive series and run: points sent and appended, whether the
    archive accepted any append, and the series' last accepted run of all."""
    accepted = F.coalesce(F.col("append_token") != 0, F.lit(False))
    runs = receipts.distinct().groupBy("archive_series_id", "run_id").agg(
        F.min("run_at").alias("run_at"),
        F.coalesce(F.sum("points_sent"), F.lit(0)).alias("points_sent"),
        F.coalesce(F.sum("points_appended"), F.lit(0)).alias("points_appended"),
        F.max(accepted).alias("succeeded"),
    )
    last = sent_until(receipts).withColumnRenamed("sent_until", "last_success_at")
    return runs.join(last, "archive_series_id", "left")


def sent_until(receipts: DataFrame) -> DataFrame:
    """Per archive series, the latest run whose append the archive accepted."""
    return receipts.where("append_token <> 0").groupBy("archive_series_id").agg(F.max("run_at").alias("sent_until"))


def unsent_observations(localized: DataFrame, receipts: DataFrame) -> DataFrame:
    """Archive-bound observations that arrived after the last accepted append
    of their archive series, or whose series never had one."""
    pending = F.col("sent_until").isNull() | (F.col("server_time") > F.col("sent_until"))
    return localized.join(sent_until(receipts), "archive_series_id", "left").where(pending)


def document_outcomes(receipts: DataFrame) -> DataFrame:
    """Per portal document with receipts: the last request that the portal
    accepted, null if it refused all."""
    accepted = F.when(F.col("status") <= HIGHEST_ACCEPTED_STATUS, F.col("sent_at"))
    ts = clocks.wall_to_instant(F.col("document_time"), PORTAL_OFFSET_HOURS)
    return receipts.groupBy("feature_guid", ts.alias("ts")).agg(F.max(accepted).alias("accepted_at"), F.lit(True).alias("requested"))


def portal_status_replay(observations: DataFrame, receipts: DataFrame) -> DataFrame:
    """One line per site feature: values delivered, failed and, of these, never
    sent, with the first site code and table and the largest clock figures."""
    marked = portal_observations(observations).join(document_outcomes(receipts), DOCUMENT_KEY, "left")
    first = F.min(F.struct("table_name", "ts", "series_id", "site_code"))
    return marked.groupBy("feature_guid").agg(
        first.getField("site_code").alias("site_code"),
        first.getField("table_name").alias("table_name"),
        F.count("accepted_at").alias("delivered"),
        F.count_if(F.col("accepted_at").isNull()).alias("failed"),
        F.count_if(F.col("requested").isNull()).alias("unsent"),
        F.max("server_offset_s").alias("max_offset_s"),
        F.max("time_correction_s").alias("max_correction_s"),
    )


def due_documents(observations: DataFrame, receipts: DataFrame) -> DataFrame:
    """Portal documents to post: those never sent, always refused, or accepted
    only before their latest value arrived. Only these are built."""
    key = ["portal_token", *DOCUMENT_KEY]
    observations = spread(portal_observations(observations), *key)
    arrivals = observations.groupBy(*key).agg(F.max("server_time").alias("latest_arrival"))
    reason = (
        F.when(F.col("requested").isNull(), "never_sent")
        .when(F.col("accepted_at").isNull(), "refused")
        .when(F.col("accepted_at") < F.col("latest_arrival"), "outdated")
    )
    due = arrivals.join(document_outcomes(receipts), DOCUMENT_KEY, "left").withColumn("reason", reason)
    due = due.where("reason is not null").select(*key, "reason", "latest_arrival")
    documents = site_json_payloads(observations.join(due, key, "left_semi"))
    return due.join(documents, key)


def archive_daily_statistics(localized: DataFrame) -> DataFrame:
    """Per archive series and local day: number of instants with a value, and
    their minimum, mean and maximum. Of several values at one instant the
    latest arrival counts, then the largest."""
    value = F.col("value")
    present = localized.where(value.isNotNull() & ~F.isnan(value) & (value != MISSING_VALUE))
    latest = F.max(F.struct("server_time", "value")).getField("value")
    instants = present.groupBy("archive_series_id", "ts", F.to_date("local_ts").alias("day")).agg(latest.alias("value"))
    return instants.groupBy("archive_series_id", "day").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min("value").alias("min_value"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )
