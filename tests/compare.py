"""Helpers to compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

import datetime as dt
import math

import duckdb

from hirelens.schemas import TABLES


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def rows_of_spark(df):
    return sorted((normalize(tuple(r)) for r in df.collect()), key=repr)


def rows_of_sql(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{tables_dir}/{name}.parquet"
        try:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        except duckdb.IOException:
            continue
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted((normalize(tuple(r)) for r in rows), key=repr)
