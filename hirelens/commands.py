"""Runnable jobs: each takes a session and the folder holding the stored tables.

Every function reads the tables it needs with declared schemas and returns
the job's result as a DataFrame. Jobs that write (ingestion, silver, gold,
backfills, streams) read the given folder in place, keep what they add in a table
store in the session's shared checkpoint folder, and return what they wrote.
Run one from the command line with ``python -m hirelens NAME TABLES_DIR``.
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import analytics, gold, learn, pay, quality, repair, silver, similarity, views
from hirelens.plans import ask_model, daily, evolution, gold_job, ingest, repairs, silver_job
from hirelens.schemas import DEMAND_SNAPSHOTS, SILVER_POSTINGS, SNAPSHOT_TABLES
from hirelens.session import work_path
from hirelens.store import TableStore, materialize
from hirelens.streaming import streams
from hirelens.sources import pages as P
from hirelens.sources.tables import FolderTables


def _tables(spark: SparkSession, tables_dir: str) -> FolderTables:
    return FolderTables(spark, tables_dir)


# --- typing, classification and tagging ---------------------------------------------------------

def typed_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.typed_postings(_tables(spark, tables_dir).bronze_postings)


def classify_work_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.classify_work_type(_tables(spark, tables_dir).bronze_postings)


def tag_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.tag_skills(_tables(spark, tables_dir).bronze_postings)


def canonicalize_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.canonicalize_skills(_tables(spark, tables_dir).silver_postings)


def clean_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.clean_skills(_tables(spark, tables_dir).silver_postings)


def skills_from_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return silver.skills_from_replies(t.model_replies, t.bronze_postings)


def roles_from_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.roles_from_replies(_tables(spark, tables_dir).model_replies)


def unprocessed_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    rows = silver.unprocessed_postings(t.bronze_postings, t.silver_postings)
    return rows.select("job_id", "ingested_at", "category", "country")


# --- gold snapshots ----------------------------------------------------------------------------

def daily_new_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.daily_new_postings(_tables(spark, tables_dir).bronze_postings)


def role_demand_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return gold.role_demand(t.silver_postings, t.bronze_postings)


def salary_trend_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.salary_trend(_tables(spark, tables_dir).silver_postings)


def role_salary_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.salary_trend(_tables(spark, tables_dir).silver_postings, segment="role_type")


def skill_frequency_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.skill_frequency(_tables(spark, tables_dir).silver_postings)


def role_skill_frequency_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.role_skill_frequency(_tables(spark, tables_dir).silver_postings)


# --- serving views over stored snapshots -------------------------------------------------------

def top_skills_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.top_skills(_tables(spark, tables_dir).skill_snapshots, "category")


def top_skills_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.top_skills(_tables(spark, tables_dir).role_skill_snapshots, "role_type")


def sample_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.sample_quality(_tables(spark, tables_dir).role_skill_snapshots)


def dimension_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return views.dimension_values(t.demand_snapshots, t.role_skill_snapshots)


def new_postings_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.new_postings_series(_tables(spark, tables_dir).demand_snapshots)


def salary_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.salary_series(_tables(spark, tables_dir).salary_snapshots)


def latest_segment_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return views.latest_segment_snapshot(t.demand_snapshots, t.salary_snapshots)


def slice_segment(spark: SparkSession, tables_dir: str, country: str = None, category: str = None,
                  role_type: str = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    return views.slice_segment(t.demand_snapshots, t.salary_snapshots, t.skill_snapshots, t.role_skill_snapshots,
                               country, category, role_type)


def skill_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.skill_growth(_tables(spark, tables_dir).skill_snapshots)


def skill_growth_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.skill_growth(_tables(spark, tables_dir).role_skill_snapshots, "role_type")


def demand_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.demand_growth(_tables(spark, tables_dir).demand_snapshots)


def salary_country_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.salary_country_comparison(_tables(spark, tables_dir).salary_snapshots)


def cross_industry_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.cross_industry_skills(_tables(spark, tables_dir).skill_snapshots)


# --- market analytics ----------------------------------------------------------------------------

def work_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.work_type_share(_tables(spark, tables_dir).silver_postings)


def role_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.role_type_distribution(_tables(spark, tables_dir).silver_postings)


def skills_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.skills_source_mix(_tables(spark, tables_dir).silver_postings)


def top_hiring_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_hiring_companies(_tables(spark, tables_dir).bronze_postings)


def location_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.location_demand(_tables(spark, tables_dir).bronze_postings)


def ingest_lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.ingest_lag_histogram(_tables(spark, tables_dir).bronze_postings)


def repost_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.repost_members(_tables(spark, tables_dir).bronze_postings)


def salary_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.salary_anomalies(_tables(spark, tables_dir).bronze_postings)


def weekly_skill_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekly_skill_trend(_tables(spark, tables_dir).silver_postings)


def salary_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.salary_quantiles(_tables(spark, tables_dir).silver_postings)


def salary_by_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.salary_by_skill(_tables(spark, tables_dir).silver_postings)


def distinct_companies_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.distinct_companies_approx(_tables(spark, tables_dir).bronze_postings)


def skill_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.skill_cooccurrence(_tables(spark, tables_dir).silver_postings)


def unseen_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.unseen_skills(_tables(spark, tables_dir).silver_postings)


def skill_groups_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.skill_groups_by_industry(_tables(spark, tables_dir).silver_postings)


def skill_source_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.skill_source_agreement(_tables(spark, tables_dir).silver_postings)


# --- quality reports -------------------------------------------------------------------------------

def null_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_rate_report(_tables(spark, tables_dir).bronze_postings)


def model_call_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.model_call_audit(_tables(spark, tables_dir).model_replies)


def reply_parse_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reply_parse_rates(_tables(spark, tables_dir).model_replies)


def pending_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.pending_rows(_tables(spark, tables_dir).silver_postings)


def snapshot_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.snapshot_consistency(t.demand_snapshots, t.salary_snapshots, t.skill_snapshots,
                                        t.role_skill_snapshots)


# --- landed pages ----------------------------------------------------------------------------------

def flatten_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.flatten_postings(_tables(spark, tables_dir).job_pages).drop("_has_category")


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.check_constraints(_tables(spark, tables_dir).job_pages)


def dedupe_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.dedupe_first_wins(_tables(spark, tables_dir).job_pages)


def posting_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.posting_history(_tables(spark, tables_dir).job_pages)


def top_skills_from_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: today's skill frequency from silver, ranked into the top 15 per segment."""
    return views.top_skills(skill_frequency_snapshot(spark, tables_dir), "category")


# --- jobs that write -------------------------------------------------------------------------------
# Each reads the tables of the given folder in place; what it writes goes to a fresh store beside them.

def _store(spark: SparkSession, tables_dir: str, *names: str) -> TableStore:
    return TableStore.scratch(spark).attach_folder(tables_dir, names)


DEFAULT_RUN_DATE = _dt.date(2026, 5, 1)
DEFAULT_CALLED_AT = _dt.datetime(2026, 5, 15, 6, 15, tzinfo=_dt.timezone.utc)
DEFAULT_TRANSFORMED_AT = _dt.datetime(2026, 5, 1, 6, 30, tzinfo=_dt.timezone.utc)


def ingest_pages_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir, "bronze_postings", "job_pages")
    return ingest.ingest_pages(store, store.read("job_pages"))


def fetch_and_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir, "bronze_postings", "job_pages")
    return ingest.fetch_and_ingest(store, _tables(spark, tables_dir).api_responses)


def infer_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir, "bronze_postings", "silver_postings", "model_replies")
    return ask_model.infer_replies(store, DEFAULT_CALLED_AT)


def transform_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir, "silver_postings", "bronze_postings")
    return silver_job.transform_to_silver(store, DEFAULT_TRANSFORMED_AT)


def transform_to_silver_with_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir, "silver_postings", "bronze_postings", "model_replies")
    return silver_job.transform_to_silver(store, DEFAULT_TRANSFORMED_AT, use_model_replies=True)


def rebuild_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir, "silver_postings", "bronze_postings", "model_replies")
    return silver_job.rebuild_silver(store, DEFAULT_TRANSFORMED_AT)


def build_gold_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir, *SNAPSHOT_TABLES, "silver_postings", "bronze_postings")
    return gold_job.build_gold_snapshot(store, gold.DEFAULT_SNAPSHOT_DATE, gold.DEFAULT_AGGREGATED_AT)


def fill_missed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_job.fill_missed_snapshots(_store(spark, tables_dir, *SNAPSHOT_TABLES, "silver_postings", "bronze_postings"))


def gold_history_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.skill_frequency_history(_tables(spark, tables_dir).silver_postings)


def backfill_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.backfill_skills(_store(spark, tables_dir, "silver_postings", "model_replies"))


def backfill_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.backfill_roles(_store(spark, tables_dir, "silver_postings", "model_replies"))


def reclean_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.reclean_skills(_store(spark, tables_dir, "silver_postings"))


def retype_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.retype_silver(_store(spark, tables_dir, "silver_postings", "bronze_postings"))


def reclean_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.reclean_report(_tables(spark, tables_dir).silver_postings)


def backfill_in_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.backfill_in_batches(_store(spark, tables_dir, "silver_postings", "model_replies"))


def reclean_until_stable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.reclean_until_stable(_store(spark, tables_dir, "silver_postings"))


def backfill_new_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repairs.backfill_new_postings(_store(spark, tables_dir, "demand_snapshots", "bronze_postings"))


def evolve_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = TableStore.scratch(spark).attach_as_stored(tables_dir, ["silver_postings", "demand_snapshots"])
    return evolution.evolve_tables(store, {"silver_postings": SILVER_POSTINGS, "demand_snapshots": DEMAND_SNAPSHOTS})


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir, "bronze_postings", "silver_postings", *SNAPSHOT_TABLES, "job_pages")
    return daily.daily_refresh(store, DEFAULT_RUN_DATE)


def daily_run_with_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir, "job_pages", "bronze_postings", "silver_postings", "model_replies", *SNAPSHOT_TABLES)
    return daily.daily_run_with_model(store, _tables(spark, tables_dir).api_responses, DEFAULT_CALLED_AT.date())


# --- streams -----------------------------------------------------------------------------------------
# The stored table file is the stream's source; checkpoints and sinks go to a fresh work folder.

def _stream_of(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The table's folder as a stream; a table kept as one file is picked out of the folder around it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{tables_dir}/{table}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return streams.read_stream(spark, path.toString(), table)
    return streams.read_stream(spark, tables_dir, table, file_glob=path.getName())


def stream_daily_new_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, "stream-daily")
    streams.run_daily_new_postings(_stream_of(spark, tables_dir, "bronze_postings"), f"{out}/result", f"{out}/checkpoint")
    return streams.read_result(spark, f"{out}/result", streams.DAILY_COUNTS)


def stream_skill_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_path(spark, "stream-skills")
    streams.run_skill_counts(_stream_of(spark, tables_dir, "silver_postings"), f"{out}/result", f"{out}/checkpoint")
    return streams.read_result(spark, f"{out}/result", streams.SKILL_COUNTS)


def stream_enrich_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir, "silver_postings")
    before = materialize(store.read("silver_postings").select("job_id"))
    streams.run_enrich_silver(_stream_of(spark, tables_dir, "bronze_postings"), store, f"{store.root}/_checkpoint")
    return store.read("silver_postings").join(before, "job_id", "left_anti")


def stream_ingest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = _store(spark, tables_dir, "bronze_postings")
    before = materialize(store.read("bronze_postings").select("job_id"))
    streams.run_ingest_pages(_stream_of(spark, tables_dir, "job_pages"), store, f"{store.root}/_checkpoint")
    return store.read("bronze_postings").join(before, "job_id", "left_anti")


# --- similarity and learned models ------------------------------------------------------------

def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.near_duplicate_groups(_tables(spark, tables_dir).bronze_postings)


def role_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return learn.role_type_classifier(t.silver_postings, t.bronze_postings)


def skill_pay_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pay.skill_pay_effect(_tables(spark, tables_dir).silver_postings)


def salary_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learn.salary_estimate(_tables(spark, tables_dir).silver_postings)


# Reference SQL (DuckDB dialect) for the flagship: top 15 over the day's skill frequency from silver.
TOP_SKILLS_FROM_SILVER_SQL = views.top_skills_sql(f"({gold.SKILL_FREQUENCY_SQL})", "category")
