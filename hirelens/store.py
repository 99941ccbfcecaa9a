"""Parquet tables in the session's catalog that the writing jobs grow and repair.

A store is one catalog database whose tables live under one root folder. A
table may start from data kept elsewhere: that base is read in place and never
copied or changed, and the store holds only what jobs add.

Tables are partitioned by UTC day (arrival day, transform day or snapshot
date) and by ``run``. Appended rows join their day's current run. A job that
replaces days writes them as a new run, which nobody reads yet, and then
names that run as current for these days in ``published_days``. That list gains
all its rows in one file, so replaced days of several tables appear together or
not at all, readers never lose a table during a write, and a run that was stopped
leaves everything as it was.

New values of a few rows can also be kept beside their days. Reads apply such
amendments until the day is replaced.
"""

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.dates import utc_date
from hirelens.schemas import SNAPSHOT_TABLES, TABLES
from hirelens.session import checkpoint_root, work_path
from hirelens.sources.tables import read_table, table_path

# Derived day column per table; snapshot tables use their own date column.
DERIVED_DAYS = {
    "bronze_postings": ("ingest_date", "ingested_at"),
    "silver_postings": ("transform_date", "transformed_at"),
}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _time_number() -> int:
    return int(_dt.datetime.now(_dt.timezone.utc).timestamp() * 1_000_000)


class TableStore:
    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}'")
        self._schemas = dict(TABLES)
        self._bases = {}
        self.create("published_days")
        self._current = {}
        latest = self.read("published_days").groupBy("table_name", "day").agg(F.max("run").alias("run"))
        for row in latest.collect():
            self._current.setdefault(row.table_name, {})[row.day] = row.run

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str = "store") -> "TableStore":
        """A new, empty store in the session's shared checkpoint folder."""
        return cls(spark, work_path(spark, purpose), f"hirelens_{purpose}_{uuid.uuid4().hex[:10]}")

    # -- naming and layout ----------------------------------------------------------------------

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def day_column(self, name: str):
        if name in DERIVED_DAYS:
            return DERIVED_DAYS[name][0]
        return "snapshot_date" if name in SNAPSHOT_TABLES else None

    def day(self, name: str) -> Column:
        """The day of a row, from the columns that users see."""
        return utc_date(DERIVED_DAYS[name][1]) if name in DERIVED_DAYS else F.col("snapshot_date")

    def _stored(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def exists(self, name: str) -> bool:
        return name in self._bases or self._stored(name)

    def attach(self, name: str, df: DataFrame) -> "TableStore":
        """Let ``name`` start from ``df``, read in place; the store keeps only what is written later."""
        self._bases[name] = df
        return self

    def attach_folder(self, tables_dir: str, names) -> "TableStore":
        for name in names:
            self.attach(name, read_table(self.spark, tables_dir, name))
        return self

    def attach_as_stored(self, tables_dir: str, names) -> "TableStore":
        """As :meth:`attach_folder`, but with the columns that the files have, declared or not."""
        for name in names:
            self.attach(name, self.spark.read.parquet(table_path(tables_dir, name)))
        return self

    def logical_schema(self, name: str) -> T.StructType:
        """Columns as users see them, without derived days and runs."""
        if not self._stored(name):
            return self._bases[name].schema if name in self._bases else self._schemas[name]
        hidden = {"run" if self.day_column(name) else None, DERIVED_DAYS.get(name, (None,))[0]}
        fields = [f for f in self.spark.table(self.qualified(name)).schema.fields if f.name not in hidden]
        if name in SNAPSHOT_TABLES:
            # stored last as a partition column; show it first again
            fields.sort(key=lambda f: f.name != "snapshot_date")
        return T.StructType(fields)

    # -- creation --------------------------------------------------------------------------------

    def create(self, name: str, schema: T.StructType = None) -> None:
        """Create the stored table if it does not exist (repeatable)."""
        schema = schema or self.logical_schema(name)
        day = self.day_column(name)
        cols = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != day]
        if day:
            cols += [f"`{day}` date", "`run` bigint"]
        partitioned = f"PARTITIONED BY (`{day}`, `run`)" if day else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({', '.join(cols)}) USING parquet "
            f"{partitioned} LOCATION '{self.location(name)}'")

    # -- reads -----------------------------------------------------------------------------------

    def _current_run(self, name: str, day: Column) -> Column:
        """The run that counts for each day: 0 until the day is replaced."""
        replaced = self._current.get(name)
        if not replaced:
            return F.lit(0).cast("long")
        runs = F.create_map(*[F.lit(value) for item in replaced.items() for value in item])
        return F.coalesce(F.try_element_at(runs, day), F.lit(0)).cast("long")

    def _with_day(self, name: str) -> DataFrame:
        """Current rows with their day as ``_day``; filters on it prune stored partitions."""
        columns = self.logical_schema(name).fieldNames()
        parts = []
        if name in self._bases:
            base = self._bases[name]
            if name in self._current:
                base = base.filter(self._current_run(name, self.day(name)) == 0)
            parts.append(base.withColumn("_day", self.day(name)))
        if self._stored(name):
            day = F.col(self.day_column(name))
            rows = self.spark.table(self.qualified(name)).filter(F.col("run") == self._current_run(name, day))
            parts.append(rows.select(*columns, day.alias("_day")))
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
        return self._amended(name, rows.select(*columns, "_day"))

    def _amendments(self, name: str) -> str:
        return f"{self.root}/_amendments/{name}"

    def _amended(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` with the newest values that amendments of their day's current run give them."""
        files = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self._amendments(name)}/*/*.parquet")
        if not files.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(files):
            return rows
        changes = self.spark.read.parquet(f"{self._amendments(name)}/*")
        key, changed = changes.columns[0], changes.schema["_new"].dataType.fieldNames()
        newest = (changes.filter(F.col("_run") == self._current_run(name, F.col("_day")))
                  .groupBy(key).agg(F.max_by("_new", "_number").alias("_new")))
        return rows.join(newest, key, "left").select(*[
            F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c)
            for c in rows.columns])

    def read(self, name: str) -> DataFrame:
        if self.day_column(name):
            return self._with_day(name).drop("_day")
        if name in self._bases and self._stored(name):
            return self._bases[name].unionByName(self.spark.table(self.qualified(name)), allowMissingColumns=True)
        return self._bases[name] if name in self._bases else self.spark.table(self.qualified(name))

    def read_days(self, name: str, days) -> DataFrame:
        """Rows of the given days only."""
        return self._with_day(name).filter(F.col("_day").isin(list(days))).drop("_day")

    # -- writes ----------------------------------------------------------------------------------

    def _insert(self, name: str, df: DataFrame, run: Column = None) -> None:
        self.create(name)
        day = self.day_column(name)
        if day:
            df = df.withColumn(day, self.day(name))
            df = df.withColumn("run", self._current_run(name, F.col(day)) if run is None else run)
        if name in SNAPSHOT_TABLES:
            # a date holds at most (skills x segments) rows: one file per date, no small files
            df = df.repartition(day)
        present = set(df.columns)
        stored = self.spark.table(self.qualified(name)).schema.fields
        df.select(*[F.col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name) for f in stored]
                  ).write.insertInto(self.qualified(name))
        # drop cached file listings, so that later reads in this session see the new files
        self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def append(self, name: str, df: DataFrame) -> None:
        self._insert(name, df)

    def load(self, tables_dir: str, names) -> "TableStore":
        """Fill tables with copies of the tables of ``tables_dir``."""
        for name in names:
            self.append(name, read_table(self.spark, tables_dir, name))
        return self

    def stage(self, name: str, df: DataFrame) -> int:
        """Write whole days as a run that nobody reads yet; returns its number for :meth:`publish`."""
        number = _time_number()
        self._insert(name, df, F.lit(number).cast("long"))
        return number

    def staged(self, name: str, run: int) -> DataFrame:
        return self.spark.table(self.qualified(name)).filter(F.col("run") == run)

    def publish(self, runs: dict) -> None:
        """Make staged days current, all at once: ``{table: (run, days)}``. A day without staged rows becomes empty."""
        rows = [(name, day, run) for name, (run, days) in runs.items() for day in days]
        if not rows:
            return
        self._insert("published_days", self.spark.createDataFrame(rows, self._schemas["published_days"]).coalesce(1))
        for name, day, run in rows:
            self._current.setdefault(name, {})[day] = run

    def replace_days(self, name: str, df: DataFrame, days) -> None:
        """Replace the given days of one table with ``df``, which may read the table itself."""
        self.publish({name: (self.stage(name, df), days)})

    def amend(self, name: str, changes: DataFrame, columns, key: str) -> int:
        """Give the rows listed in ``changes`` new values of ``columns`` without writing their days; returns how many are listed.

        ``changes`` also has what the row's day comes from. Every amendment of a table has the same columns.
        Each is a file in a folder of its own, so several can be written at once.
        """
        day = self.day(name)
        path = f"{self._amendments(name)}/{uuid.uuid4().hex}"
        changes.select(key, F.struct(*columns).alias("_new"), day.alias("_day"), self._current_run(name, day).alias("_run"),
                       F.lit(_time_number()).alias("_number")).coalesce(1).write.parquet(path)
        return self.spark.read.parquet(path).count()

    def add_columns(self, name: str, fields) -> None:
        self.create(name)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({cols})")
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
