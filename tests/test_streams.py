"""Streams resume after a stop without loss or double counting and end equal to the batch jobs."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hirelens import commands
from hirelens.operators import gold, silver
from hirelens.schemas import BRONZE_POSTINGS, SILVER_POSTINGS
from hirelens.session import work_path
from hirelens.store import TableStore
from hirelens.streaming import streams


def split_into_files(src: str, dst_dir: str, parts: int):
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{dst_dir}/part-{i:03d}.parquet")


def test_daily_counts_survive_restart(spark, data_root, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    src = f"{data_root}/sf0.01/bronze_postings.parquet"
    table = pq.read_table(src)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), str(land / "a.parquet"))
    out = work_path(spark, "test-stream")
    streams.run_daily_new_postings(streams.read_stream(spark, str(land), "bronze_postings"), f"{out}/r", f"{out}/c")
    pq.write_table(table.slice(half), str(land / "b.parquet"))
    streams.run_daily_new_postings(streams.read_stream(spark, str(land), "bronze_postings"), f"{out}/r", f"{out}/c")
    got = streams.read_result(spark, f"{out}/r", streams.DAILY_COUNTS)
    want = gold.daily_new_postings(spark.read.schema(BRONZE_POSTINGS).parquet(src))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_readers_keep_the_last_complete_result(spark, data_root, tmp_path):
    bronze = streams.read_stream(spark, f"{data_root}/sf0.001", "bronze_postings", file_glob="bronze_postings.parquet")
    streams.run_daily_new_postings(bronze, f"{tmp_path}/r", f"{tmp_path}/c")
    before = streams.read_result(spark, f"{tmp_path}/r", streams.DAILY_COUNTS).count()
    # what a stream leaves that is stopped while it writes its next result
    spark.createDataFrame([], streams.DAILY_COUNTS).write.parquet(f"{tmp_path}/r/results/7")
    assert streams.read_result(spark, f"{tmp_path}/r", streams.DAILY_COUNTS).count() == before > 0


def test_streams_read_a_table_kept_as_a_folder(spark, data_root, tmp_path):
    folder = tmp_path / "bronze_postings.parquet"
    folder.mkdir()
    split_into_files(f"{data_root}/sf0.001/bronze_postings.parquet", str(folder), 3)
    want = commands.daily_new_postings(spark, f"{data_root}/sf0.001")
    for tables in (str(tmp_path), f"{data_root}/sf0.001"):
        got = commands.stream_daily_new_postings(spark, tables)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_page_stream_replays_nothing(spark, data_root):
    store = TableStore.scratch(spark, "test").load(f"{data_root}/odd", ["bronze_postings"])
    sizes = []
    for run in range(2):
        pages = streams.read_stream(spark, f"{data_root}/odd", "job_pages", file_glob="job_pages.parquet")
        streams.run_ingest_pages(pages, store, f"{store.root}/_ckpt{run}")
        sizes.append([store.read(name).count() for name in ("bronze_postings", "ingest_quarantine")])
    assert sizes[0] == sizes[1]


def test_skill_counts_stream_equals_snapshot(spark, data_root, tmp_path):
    land = tmp_path / "silver"
    land.mkdir()
    src = f"{data_root}/sf0.01/silver_postings.parquet"
    split_into_files(src, str(land), 3)
    out = work_path(spark, "test-stream")
    streams.run_skill_counts(streams.read_stream(spark, str(land), "silver_postings"), f"{out}/r", f"{out}/c")
    got = streams.read_result(spark, f"{out}/r", streams.SKILL_COUNTS)
    snap = gold.skill_frequency(spark.read.schema(SILVER_POSTINGS).parquet(src))
    want = snap.select("skill", "country", "category", "skill_posting_count", "total_postings", "pct_of_postings")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_enrich_stream_equals_batch_and_replays_nothing(spark, data_root, tmp_path):
    land = tmp_path / "bronze"
    land.mkdir()
    tables = f"{data_root}/sf0.01"
    split_into_files(f"{tables}/bronze_postings.parquet", str(land), 4)
    store = TableStore.scratch(spark, "test").load(tables, ["silver_postings"])
    before = store.read("silver_postings").count()
    ckpt = f"{store.root}/_ckpt"
    streams.run_enrich_silver(streams.read_stream(spark, str(land), "bronze_postings"), store, ckpt)
    streams.run_enrich_silver(streams.read_stream(spark, str(land), "bronze_postings"), store, ckpt)
    after = store.read("silver_postings")
    assert after.select("job_id").distinct().count() == after.count()
    bronze = spark.read.schema(BRONZE_POSTINGS).parquet(f"{tables}/bronze_postings.parquet")
    silver_in = spark.read.schema(SILVER_POSTINGS).parquet(f"{tables}/silver_postings.parquet")
    want = silver.silver_rows(silver.unprocessed_postings(bronze, silver_in), None).drop("transformed_at")
    got = after.join(silver_in.select("job_id"), "job_id", "left_anti").drop("transformed_at")
    assert after.count() - before == want.count()
    assert got.exceptAll(want).count() == 0
