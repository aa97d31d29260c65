"""Helpers that compare a Spark result with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = dt.datetime(1970, 1, 1)


def _spark_normalized(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(field.dataType, T.TimestampNTZType):
            c = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), c)
        elif isinstance(field.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (v - _EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if hasattr(v, "is_integer") and not isinstance(v, int):
        return round(float(v), 6)
    return v


def _shape(row, columns, reshape):
    values = [_norm(v) for v in row]
    if reshape:
        values = [reshape[c](v) if c in reshape and v is not None else v for c, v in zip(columns, values)]
    return tuple(values)


def spark_rows(df: DataFrame, reshape=None) -> Counter:
    norm = _spark_normalized(df)
    return Counter(_shape(row, norm.columns, reshape) for row in norm.collect())


def duck_rows(sql: str, tables_dir: str, names: list[str], reshape=None) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in names:
        path = Path(tables_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Counter(_shape(row, columns, reshape) for row in cur.fetchall())


TABLES = [
    "logger_rows", "weather_rows", "series", "sites", "locations", "archive_series", "parameters",
    "metadata", "event_log", "deployment_sheet", "id_map", "archive_receipts", "portal_receipts",
]


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2e-6)
    return a == b


def _without_close(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Drop pairs whose numbers differ by rounding alone."""
    left = Counter(extra)
    unmatched = Counter()
    for row in missing.elements():
        twin = next((other for other in left if _close(row, other)), None)
        if twin is None:
            unmatched[row] += 1
        else:
            left -= Counter([twin])
    return unmatched, left


def assert_same(df: DataFrame, sql: str, tables_dir: str, reshape=None) -> None:
    """Equal as multisets of rows; ``reshape`` maps a column name to a function
    that turns its text into a comparable value (for CSV or JSON bodies)."""
    got = spark_rows(df, reshape)
    want = duck_rows(sql, tables_dir, TABLES, reshape)
    missing, extra = want - got, got - want
    if sum(missing.values()) == sum(extra.values()) <= 100:
        missing, extra = _without_close(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
