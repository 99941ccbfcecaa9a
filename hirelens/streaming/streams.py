"""Restartable streams over landed files.

Every stream keeps its progress (and aggregation state) in a checkpoint
folder, so a restart after a stop resumes without loss or double counting.
Counting streams carry no watermark: a day's count stays open to rows that
arrive arbitrarily late. Appending streams write each micro-batch through
``foreachBatch`` after an anti-join with the target table, so a replayed
micro-batch appends nothing twice.
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.dates import utc_date
from hirelens.operators import silver as S
from hirelens.plans.ingest import new_bronze_rows, new_quarantine_rows
from hirelens.schemas import TABLES
from hirelens.store import TableStore, materialize

DAILY_COUNTS = T.StructType([
    T.StructField("ingest_date", T.DateType()), T.StructField("category", T.StringType()),
    T.StructField("country", T.StringType()), T.StructField("new_postings", T.LongType()),
])

SKILL_COUNTS = T.StructType([
    T.StructField("skill", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("skill_posting_count", T.LongType()),
    T.StructField("total_postings", T.LongType()), T.StructField("pct_of_postings", T.DoubleType()),
])


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_trigger: int = None,
                file_glob: str = None) -> DataFrame:
    """Stream the Parquet files of ``source_dir`` (optionally only those matching ``file_glob``)."""
    reader = spark.readStream.schema(TABLES[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _publish_result(path: str, result=lambda batch: batch):
    """Write each micro-batch's whole result to a folder of its own, then name it as complete.

    Readers keep the last complete result during a write and after a stop. A replayed
    micro-batch writes its own folder again. ``path`` belongs to the stream's checkpoint: a stream
    that starts anew needs a new one.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        result(batch).write.mode("overwrite").parquet(f"{path}/results/{batch_id}")
        done = batch.sparkSession.range(batch_id, batch_id + 1, numPartitions=1).withColumnRenamed("id", "batch")
        done.write.mode("append").parquet(f"{path}/complete")
    return write


def read_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest complete result of a counting stream."""
    newest = spark.read.schema("batch long").parquet(f"{path}/complete").agg(F.max("batch")).first()[0]
    return spark.read.schema(schema).parquet(f"{path}/results/{newest}")


def daily_new_postings_stream(stream: DataFrame) -> DataFrame:
    """Running arrival counts per UTC day, category and country; no watermark, so nothing is late."""
    return stream.groupBy(utc_date("ingested_at").alias("ingest_date"), "category", "country").agg(
        F.count(F.lit(1)).alias("new_postings"))


def run_daily_new_postings(stream: DataFrame, result_path: str, checkpoint: str) -> None:
    """Publish the full set of daily counts after every micro-batch; see :func:`read_result`."""
    counts = daily_new_postings_stream(stream)
    _run(counts.writeStream.outputMode("complete").foreachBatch(_publish_result(result_path)), checkpoint)


def skill_count_state(stream: DataFrame) -> DataFrame:
    """One streaming aggregation holding both skill element counts and segment totals.

    Each silver row contributes one 'total' row for its segment and one
    'skill' row per non-NULL element, so a single state store keeps both.
    """
    rows = stream.filter(F.col("category").isNotNull())
    items = F.concat(
        F.array(F.struct(F.lit("total").alias("kind"), F.lit(None).cast("string").alias("skill"))),
        F.transform(F.filter(F.coalesce(F.col("skills"), F.array().cast("array<string>")), lambda s: s.isNotNull()),
                    lambda s: F.struct(F.lit("skill").alias("kind"), s.alias("skill"))))
    return (rows.select("country", "category", F.explode(items).alias("i"))
            .groupBy("country", "category", "i.kind", "i.skill").agg(F.count(F.lit(1)).alias("n")))


def skill_counts_from_state(state: DataFrame) -> DataFrame:
    totals = state.filter(F.col("kind") == "total").select("country", "category", F.col("n").alias("total_postings"))
    skills = state.filter(F.col("kind") == "skill").select("skill", "country", "category",
                                                           F.col("n").alias("skill_posting_count"))
    return skills.join(totals, ["country", "category"]).select(
        "skill", "country", "category", "skill_posting_count", "total_postings",
        (F.col("skill_posting_count") / F.col("total_postings") * F.lit(100.0)).alias("pct_of_postings"))


def run_skill_counts(stream: DataFrame, result_path: str, checkpoint: str) -> None:
    """Publish all skill counts and shares after every micro-batch; see :func:`read_result`."""
    publish = _publish_result(result_path, skill_counts_from_state)
    _run(skill_count_state(stream).writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def run_enrich_silver(stream: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Type, classify and tag each bronze micro-batch into silver, skipping postings silver holds."""
    store.create("silver_postings")

    def write(batch: DataFrame, _batch_id: int) -> None:
        stamp = _dt.datetime.now(_dt.timezone.utc)
        todo = S.unprocessed_postings(batch, store.read("silver_postings"))
        store.append("silver_postings", materialize(S.silver_rows(todo, stamp)))

    _run(stream.writeStream.foreachBatch(write), checkpoint)


def run_ingest_pages(stream: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Validate each micro-batch of landed pages, quarantine rejects, append unseen postings to bronze."""
    for name in ("bronze_postings", "ingest_quarantine"):
        store.create(name)

    def write(batch: DataFrame, _batch_id: int) -> None:
        pages = materialize(batch)
        store.append("ingest_quarantine", materialize(new_quarantine_rows(pages, store.read("ingest_quarantine"))))
        store.append("bronze_postings", materialize(new_bronze_rows(pages, store.read("bronze_postings"))))

    _run(stream.writeStream.foreachBatch(write), checkpoint)
