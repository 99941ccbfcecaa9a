"""Schema evolution: create missing tables and add missing nullable columns, repeatably."""

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hirelens.schemas import DEMAND_SNAPSHOTS, SILVER_POSTINGS
from hirelens.store import TableStore

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("position", T.IntegerType()),
])


def evolve_table(store: TableStore, name: str, target: T.StructType) -> None:
    """Create ``name`` with ``target`` if missing, else append the columns it lacks, in target order.

    Nothing is dropped, renamed or retyped; rows written before a column
    existed read it as NULL.
    """
    if not store.exists(name):
        store.create(name, target)
        return
    have = set(store.logical_schema(name).fieldNames())
    missing = [f for f in target.fields if f.name not in have]
    if missing:
        store.add_columns(name, missing)


def evolve_tables(store: TableStore, targets: dict) -> DataFrame:
    """Evolve every table in ``targets``; returns each table's columns afterwards."""
    rows = []
    for name, target in targets.items():
        evolve_table(store, name, target)
        for i, f in enumerate(store.logical_schema(name).fields, start=1):
            rows.append((name, f.name, f.dataType.simpleString(), i))
    return store.spark.createDataFrame(rows, REPORT_SCHEMA)


def _schema_rows_sql(table: str, schema: T.StructType) -> str:
    rows = [f"('{table}', '{f.name}', '{f.dataType.simpleString()}', {i})" for i, f in enumerate(schema.fields, 1)]
    return ", ".join(rows)


# Reference SQL (DuckDB dialect): tables already holding every target column keep exactly the target list.
EVOLVED_COLUMNS_SQL = (
    "SELECT table_name, column_name, data_type, CAST(position AS INTEGER) AS position "
    "FROM (VALUES " + _schema_rows_sql("silver_postings", SILVER_POSTINGS) + ", "
    + _schema_rows_sql("demand_snapshots", DEMAND_SNAPSHOTS) + ") AS t(table_name, column_name, data_type, position)"
)
