"""Grade and approval in force at each observation.

Annotations of one series can overlap, and the latest applied one counts. They
are first cut into stretches of time with one winner each, month by month, so
that an observation meets one stretch at most and a series with very many
annotations is spread over many tasks. Stretches and observations are then
joined by series and day.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlog.functions.clocks import wall_micros
from fieldlog.operators.metadata import attr, is_empty_approval, is_empty_grade

_DAY = 86_400_000_000
STRETCHES = "archive_series_id long, begins long, ends long, grade string, approval string"


def _month_start(month: Column) -> Column:
    """Microseconds at which a month, counted from January 1970, begins."""
    return F.unix_date(F.add_months(F.lit("1970-01-01").cast("date"), month)).cast("long") * _DAY


def _month(micros: Column) -> Column:
    date = F.date_from_unix_date(F.floor(micros / _DAY).cast("int"))
    return (F.year(date) - 1970) * 12 + F.month(date) - 1


def quality_marks(expanded: DataFrame) -> DataFrame:
    """Annotations that grade or approve: ``kind`` and ``mark``, the text given."""
    empty = F.coalesce(is_empty_grade() | is_empty_approval(), F.lit(False))
    mark = F.when(F.col("type_name") == "DATAGRADE", attr("value")).when(F.col("type_name") == "APPROVALCODE", attr("code"))
    marks = expanded.where(F.col("parsed") & ~empty).withColumn("mark", mark).where(F.col("mark").isNotNull())
    return marks.select(
        "archive_series_id", "meta_id", "mark", "start_time", "end_time", "date_applied", F.col("type_name").alias("kind")
    )


def _sweep(group: pd.DataFrame) -> pd.DataFrame:
    """Cut one series' annotations of a month at every start and end."""
    group = group.sort_values(["applied", "meta_id"]).reset_index(drop=True)  # the last one wins
    starts = sorted(zip(group["begins"], group.index))
    times = sorted({*group["begins"], *group["ends"]})
    in_force: dict[str, list] = {"DATAGRADE": [], "APPROVALCODE": []}
    out, at = [], 0
    for begins, ends in zip(times, times[1:]):
        while at < len(starts) and starts[at][0] <= begins:
            row = starts[at][1]
            heapq.heappush(in_force[group["kind"][row]], (-row, group["ends"][row], group["mark"][row]))
            at += 1
        marks = []
        for waiting in in_force.values():
            while waiting and waiting[0][1] <= begins:
                heapq.heappop(waiting)
            marks.append(waiting[0][2] if waiting else None)
        if out and out[-1][1] == begins and out[-1][2:] == marks:
            out[-1][1] = ends
        elif marks != [None, None]:
            out.append([begins, ends, *marks])
    stretches = pd.DataFrame(out, columns=["begins", "ends", "grade", "approval"])
    stretches.insert(0, "archive_series_id", group["archive_series_id"][0])
    return stretches


def quality_stretches(marks: DataFrame, first: int, last: int) -> DataFrame:
    """Disjoint stretches of each series with the grade and approval in force.

    Times are microseconds of wall time, ends exclusive; only the time from
    ``first`` to ``last`` is covered."""
    begins = F.greatest(F.coalesce(wall_micros(F.col("start_time")), F.lit(first)), F.lit(first))
    ends = F.least(F.coalesce(wall_micros(F.col("end_time")), F.lit(last)), F.lit(last)) + 1
    pieces = marks.withColumns({"begins": begins, "ends": ends}).where("begins < ends")
    pieces = pieces.withColumn("month", F.explode(F.sequence(_month(F.col("begins")), _month(F.col("ends") - 1))))
    pieces = pieces.select(
        "archive_series_id", "month", "kind", "mark", "meta_id",
        F.coalesce(wall_micros(F.col("date_applied")), F.lit(-(1 << 62))).alias("applied"),
        F.greatest("begins", _month_start(F.col("month"))).alias("begins"),
        F.least("ends", _month_start(F.col("month") + 1)).alias("ends"),
    )
    return pieces.groupBy("archive_series_id", "month").applyInPandas(_sweep, STRETCHES)


def grade_observations(localized: DataFrame, expanded: DataFrame) -> DataFrame:
    """Each localized observation with the ``grade`` and ``approval`` in force.

    An annotation covers an observation of its series from start to end, both
    included and compared as wall times; an open end has no limit. Of several,
    the latest applied wins, then the largest id. Annotations that cannot be
    parsed, that are empty or lack the attribute don't count. Observations keep
    their number, repeats and null values included."""
    time = wall_micros(F.col("local_ts"))
    first, last = localized.agg(F.min(time), F.max(time)).first()
    stretches = quality_stretches(quality_marks(expanded), first or 0, last or 0)
    days = F.sequence(F.floor(F.col("begins") / _DAY), F.floor((F.col("ends") - 1) / _DAY))
    stretches = stretches.withColumn("day", F.explode(days)).withColumnRenamed("archive_series_id", "marked_series")
    rows = localized.withColumns({"at": time, "at_day": F.floor(time / _DAY)})
    covers = (
        (F.col("archive_series_id") == F.col("marked_series"))
        & (F.col("at_day") == F.col("day"))
        & (F.col("begins") <= F.col("at"))
        & (F.col("at") < F.col("ends"))
    )
    return rows.join(stretches, covers, "left").drop("at", "at_day", "marked_series", "day", "begins", "ends")
