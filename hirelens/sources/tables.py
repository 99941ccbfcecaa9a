"""Read the stored tables of a folder with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from hirelens.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the Parquet reader."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


class FolderTables:
    """Named access to the tables of one folder, as ``tables.bronze_postings``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
