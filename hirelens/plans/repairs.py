"""Repair jobs: write model backfills, re-cleaning and recomputed new postings to the stored tables.

Updates write only the days (UTC transform days of silver, snapshot dates) that
hold a changed row; everything else is left where it is and read from there.
"""

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators import repair as Rp
from hirelens.session import work_path
from hirelens.store import TableStore, materialize

log = logging.getLogger(__name__)

RUNS_AT_ONCE = 16


def update_by_key(store: TableStore, name: str, changes: DataFrame, columns, key: str = "job_id",
                  whole_days: bool = True) -> int:
    """Overwrite ``columns`` of the stored rows listed in ``changes``; returns how many rows are listed.

    Only the days that hold a listed row are written; all other rows keep
    every value. ``changes`` must hold each key once. Without ``whole_days`` only
    the new values are written, beside the days: for few rows of many days.
    """
    if not whole_days:
        return store.amend(name, changes, columns, key)
    changes = materialize(changes.select(key, *columns))
    n = changes.count()
    if n == 0:
        return 0
    days = [row[0] for row in store.read(name).join(changes.select(key), key, "left_semi")
            .select(store.day(name)).distinct().collect()]
    rows = store.read_days(name, days)
    new = changes.select(key, F.struct(*columns).alias("_new"))
    updated = rows.join(new, key, "left").select(*[
        F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in rows.columns])
    store.replace_days(name, updated, days)
    return n


def backfill_skills(store: TableStore) -> DataFrame:
    """Re-extract skills from model replies for rows without provenance; returns one row per handled row."""
    result = materialize(Rp.skills_backfill(store.read("silver_postings"), store.read("model_replies")))
    n = update_by_key(store, "silver_postings", result.filter("updated"), ["skills", "skills_source"])
    log.info("skills backfill: %d updated, %d failed", n, result.filter(~F.col("updated")).count())
    return result


def backfill_roles(store: TableStore) -> DataFrame:
    """Classify rows without a role from model replies; returns one row per handled row."""
    result = materialize(Rp.roles_backfill(store.read("silver_postings"), store.read("model_replies")))
    n = update_by_key(store, "silver_postings", result.filter("updated"), ["role_type"])
    log.info("role backfill: %d updated, %d failed", n, result.filter(~F.col("updated")).count())
    return result


def reclean_skills(store: TableStore) -> DataFrame:
    """Rewrite the skills of rows whose cleaned list differs; returns those rows before and after."""
    changes = materialize(Rp.reclean_changes(store.read("silver_postings")))
    update_by_key(store, "silver_postings", changes.select("job_id", F.col("skills_after").alias("skills")), ["skills"])
    return changes


def retype_silver(store: TableStore) -> DataFrame:
    """Rewrite the rows that earlier typing rules left different; returns their values before and after."""
    changes = materialize(Rp.retype_changes(store.read("silver_postings"), store.read("bronze_postings")))
    update_by_key(store, "silver_postings",
                  changes.select("job_id", *[F.col(f"{c}_after").alias(c) for c in Rp.RETYPED]), Rp.RETYPED)
    return changes


def _plan_runs(store: TableStore, budget: int) -> DataFrame:
    """Pending rows that no run has tried, with their replies, stored by ``batch``: at most ``budget`` rows each."""
    tried = store.read("backfill_progress").filter(F.col("updated").isNotNull()).select("job_id")
    untried = store.read("silver_postings").join(tried, "job_id", "left_anti")
    rows = Rp.pending_with_replies(untried, store.read("model_replies")).orderBy("job_id")
    # These ids count up within a partition, and partitions are 2**33 apart: each fills batches of its own.
    place = F.monotonically_increasing_id()
    batch = place - F.pmod(place.bitwiseAND(F.lit((1 << 33) - 1)), F.lit(budget))
    folder = work_path(store.spark, "backfill")
    rows = rows.withColumn("batch", batch)
    rows.write.mode("append").partitionBy("batch").parquet(folder)
    return store.spark.read.schema(rows.schema).parquet(folder)


def backfill_in_batches(store: TableStore, budget: int = 1000) -> DataFrame:
    """Run the skills backfill in bounded runs until every pending row has been tried.

    Each run takes at most ``budget`` untried rows and writes their new values to
    silver. All runs are listed in ``backfill_progress`` first. Several go on at the same
    time, and when they have ended their outcome is recorded there. A stopped sequence resumes from
    that table and tries rows without an outcome again. Returns the final values of
    every row that was pending when the sequence started (or resumed).
    """
    store.create("backfill_progress")
    planned = _plan_runs(store, budget)
    batches = sorted(row.batch for row in planned.select("batch").distinct().collect())
    if batches:
        first = (store.read("backfill_progress").agg(F.max("run")).collect()[0][0] or 0) + 1
        runs = store.spark.createDataFrame([(batch, first + n) for n, batch in enumerate(batches)], "batch long, run int")
        listed = planned.join(F.broadcast(runs), "batch")
        store.append("backfill_progress", listed.select("job_id", "run", F.lit(None).cast("boolean").alias("updated")))

    def run(batch: int) -> int:
        result = Rp.skills_of_replies(planned.filter(F.col("batch") == batch))
        return update_by_key(store, "silver_postings", result.filter("updated"), ["skills", "skills_source"], "job_id", False)

    for start in range(0, len(batches), RUNS_AT_ONCE):
        some = batches[start:start + RUNS_AT_ONCE]
        with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
            log.info("skills backfill: %d updated in %d runs", sum(pool.map(run, some)), len(some))
        outcome = Rp.skills_of_replies(listed.filter(F.col("batch").isin(some)), "run")
        store.append("backfill_progress", outcome.select("job_id", "run", "updated"))
    started = store.read("backfill_progress").select("job_id")
    return store.read("silver_postings").join(started, "job_id", "left_semi").select("job_id", "skills", "skills_source")


def reclean_until_stable(store: TableStore) -> DataFrame:
    """Repeat re-cleaning until a pass changes nothing; count the passes of this run that changed each row.

    Cleaning a cleaned list changes nothing, so this ends with the second pass.
    """
    changed = store.read("silver_postings").select("job_id").limit(0)
    while not (changes := reclean_skills(store)).isEmpty():
        changed = changed.union(changes.select("job_id"))
    passes = changed.groupBy("job_id").agg(F.count(F.lit(1)).cast("int").alias("passes"))
    return (store.read("silver_postings").join(passes, "job_id", "left")
            .select("job_id", "skills", F.coalesce(F.col("passes"), F.lit(0)).alias("passes")))


def backfill_new_postings(store: TableStore) -> DataFrame:
    """Recompute new_postings_today of every stored demand row; writes the dates on which one changes."""
    stored = store.read("demand_snapshots")
    rows = materialize(Rp.new_postings_backfill(stored, store.read("bronze_postings")))
    keys = ["snapshot_date", "category", "country"]
    before = stored.select(*keys, F.col("new_postings_today").alias("_before"))
    changed = rows.join(before, keys).filter(~F.col("_before").eqNullSafe(F.col("new_postings_today")))
    days = [row[0] for row in changed.select("snapshot_date").distinct().collect()]
    store.replace_days("demand_snapshots", rows.filter(F.col("snapshot_date").isin(days)), days)
    return store.read("demand_snapshots")
