"""Daily gold job: compute the four snapshots for a date and replace that date in each table."""

import datetime as _dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.dates import as_date, as_utc_timestamp
from hirelens.operators import gold as G
from hirelens.store import TableStore

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_removed", T.LongType()),
    T.StructField("rows_kept", T.LongType()),
])

# What the report on filled days shows of each table: segment, skill, postings, value.
FILLED_COLUMNS = {
    "demand_snapshots": ("category", None, "total_postings", "new_postings_today"),
    "salary_snapshots": ("category", None, "total_salary_postings", "avg_midpoint"),
    "skill_snapshots": ("category", "skill", "skill_posting_count", "pct_of_postings"),
    "role_skill_snapshots": ("role_type", "skill", "skill_posting_count", "pct_of_postings"),
}


class SnapshotCheckError(ValueError):
    """A computed snapshot breaks the gold key; nothing has been written."""


def compute_snapshots(silver: DataFrame, bronze: DataFrame, snapshot_date, aggregated_at) -> dict:
    return {
        "demand_snapshots": G.role_demand(silver, bronze, snapshot_date, aggregated_at),
        "salary_snapshots": G.salary_trend(silver, snapshot_date, aggregated_at),
        "skill_snapshots": G.skill_frequency(silver, snapshot_date, aggregated_at),
        "role_skill_snapshots": G.role_skill_frequency(silver, snapshot_date, aggregated_at),
    }


def build_gold_snapshot(store: TableStore, snapshot_date, aggregated_at) -> DataFrame:
    """Replace ``snapshot_date`` in the four snapshot tables; returns one report row per table.

    All four results are staged and checked before any of them can be read,
    then published together: a run that fails or is stopped leaves every table as it
    was, and running it again completes the date. A table with no rows for
    the date has the date cleared.
    """
    day, at = as_date(snapshot_date), as_utc_timestamp(aggregated_at)
    # The four plans share one pruned silver scan, kept for the duration of the job.
    silver = store.read("silver_postings").select(
        "category", "country", "role_type", "skills", "salary_min", "salary_max", "salary_is_predicted").persist()
    try:
        left_out = silver.filter(F.col("category").isNull()).count()
        if left_out:
            log.warning("%d silver rows have no category and are left out of the %s snapshots", left_out, day)
        snapshots = compute_snapshots(silver, store.read("bronze_postings"), day, at)
        runs = {name: (store.stage(name, df), [day]) for name, df in snapshots.items()}
    finally:
        silver.unpersist()
    report = []
    for name, (run, _) in runs.items():
        written = store.staged(name, run).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("country").isNull()).alias("bad")).first()
        if written.bad:
            raise SnapshotCheckError(f"{name}: NULL country in the key for {day}")
        on_day = F.col("snapshot_date") == F.lit(day)
        before = store.read(name).agg(F.count_if(on_day).alias("removed"), F.count_if(~on_day).alias("kept")).first()
        report.append((name, day, written.n, before.removed, before.kept))
    store.publish(runs)
    return store.spark.createDataFrame(report, REPORT_SCHEMA)


def fill_missed_snapshots(store: TableStore) -> DataFrame:
    """Add the snapshots of days that daily runs missed, all together; returns one row per row written.

    A missed day lies between the first and the last day of ``demand_snapshots`` and has no
    row there. It counts what silver held by then. Days before silver's first posting stay missed.
    """
    stored = [row[0] for row in store.read("demand_snapshots").select("snapshot_date").distinct().collect()]
    span = range((max(stored) - min(stored)).days) if stored else []
    missed = sorted({min(stored) + _dt.timedelta(days=n) for n in span} - set(stored))
    days = missed or [_dt.date(1970, 1, 1)]
    snapshots = G.snapshots_of_days(store.read("silver_postings"), store.read("bronze_postings"), days)
    runs = {}
    if missed:
        staged = {name: store.stage(name, df) for name, df in snapshots.items()}
        filled = [row[0] for row in store.staged("demand_snapshots", staged["demand_snapshots"]).select("snapshot_date").distinct().collect()]
        runs = {name: (run, filled) for name, run in staged.items()}
        store.publish(runs)
        log.info("%d of %d missed days filled", len(filled), len(missed))
    written = None
    for name, (segment, skill, postings, value) in FILLED_COLUMNS.items():
        rows = store.staged(name, runs[name][0]).filter(F.col("snapshot_date").isin(runs[name][1])) if runs else snapshots[name].limit(0)
        rows = rows.select(F.lit(name).alias("table_name"), "snapshot_date", "country", F.col(segment).alias("segment"),
                           (F.col(skill) if skill else F.lit(None).cast("string")).alias("skill"),
                           F.col(postings).alias("postings"), F.col(value).cast("double").alias("value"))
        written = rows if written is None else written.unionByName(rows)
    return written
