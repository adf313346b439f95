"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import Row

from annalist.sources.tables import table_path

TABLES = [
    "period_facts",
    "customer_snapshots",
    "scd_vintages",
    "scd_archive",
    "activity_records",
    "performance_bands",
    "orders",
    "customer",
    "nation",
]


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, Decimal):
        return ("D", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("F", round(v, 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("T", v.isoformat())
    return v


def duck(source_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(source_dir, t)}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    return cols, rows


def multiset(rows):
    return Counter(norm(tuple(r)) for r in rows)


def assert_same_rows(spark_df, cols, rows, name=""):
    assert spark_df.columns == cols, f"{name}: columns {spark_df.columns} != {cols}"
    got = multiset(spark_df.collect())
    want = multiset(rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{name}: {sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
