"""Repairs of stored rows: model backfills, re-cleaning and new-postings recomputation.

These operators compute what would change; the jobs in ``hirelens.plans``
write it. Updates are keyed by job_id and never add or remove rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import replies as R
from hirelens.functions import text as X
from hirelens.functions.dates import utc_date
from hirelens.vocabulary import SOURCE_MODEL


def skills_backfill(silver: DataFrame, replies: DataFrame) -> DataFrame:
    """Silver rows without skills provenance, re-extracted from their chosen model reply.

    ``updated`` is true when the chosen reply is 'ok' and parses ('[]'
    included); then skills are cleaned against the row's own text and the
    source becomes 'llm'. Failed rows keep their stored values.
    """
    return skills_of_replies(pending_with_replies(silver, replies)).drop("transformed_at")


def pending_with_replies(silver: DataFrame, replies: DataFrame) -> DataFrame:
    """Silver rows without skills provenance, each with the text and the chosen reply that its skills come from."""
    pending = silver.filter(F.col("skills_source").isNull()).select(
        "job_id", "skills", "skills_source", "transformed_at", X.posting_text().alias("text"))
    return pending.join(R.chosen_replies(replies, "skills"), "job_id", "left")


def skills_of_replies(pending: DataFrame, *kept: str) -> DataFrame:
    """Rows of :func:`pending_with_replies` with the skills and source that their reply gives them, and columns ``kept``."""
    parsed = pending.withColumn("strings", F.when(F.col("status") == F.lit("ok"), R.skills_reply_strings("reply")))
    updated = F.col("strings").isNotNull()
    return parsed.select(
        "job_id", *kept, "transformed_at", updated.alias("updated"),
        F.when(updated, X.clean_skills("strings", F.col("text"))).otherwise(F.col("skills")).alias("skills"),
        F.when(updated, F.lit(SOURCE_MODEL)).otherwise(F.col("skills_source")).alias("skills_source"),
    )


def roles_backfill(silver: DataFrame, replies: DataFrame) -> DataFrame:
    """Silver rows without a role, classified from their chosen role reply; failures stay NULL."""
    pending = silver.filter(F.col("role_type").isNull()).select("job_id")
    chosen = R.chosen_replies(replies, "role")
    label = F.when(F.col("status") == F.lit("ok"), R.role_label("reply"))
    return pending.join(chosen, "job_id", "left").select(
        "job_id", label.isNotNull().alias("updated"), label.alias("role_type"))


def reclean_changes(silver: DataFrame) -> DataFrame:
    """Rows whose stored skills differ, in order and case, from their re-cleaned list."""
    rows = silver.filter(F.coalesce(F.size("skills"), F.lit(0)) >= 1).select(
        "job_id", F.col("skills").alias("skills_before"),
        X.clean_skills("skills", X.posting_text()).alias("skills_after"))
    return rows.filter(~F.col("skills_before").eqNullSafe(F.col("skills_after")))


RETYPED = ["salary_is_predicted", "created", "work_type"]


def retype_changes(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Silver rows whose date, salary flag or work type today's rules derive differently from bronze; NULL equals NULL."""
    today = bronze.select(
        "job_id", X.salary_flag("salary_is_predicted").alias("salary_is_predicted_after"),
        X.created_date("created").alias("created_after"), X.work_type("description").alias("work_type_after"))
    stored = silver.select("job_id", *[F.col(c).alias(f"{c}_before") for c in RETYPED])
    same = [F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in RETYPED]
    return stored.join(today, "job_id").filter(~(same[0] & same[1] & same[2])).select(
        "job_id", *[f"{c}_{when}" for c in RETYPED for when in ("before", "after")])


def reclean_report(silver: DataFrame) -> DataFrame:
    """One row summarising a re-cleaning pass over silver."""
    rows = silver.filter(F.coalesce(F.size("skills"), F.lit(0)) >= 1).select(
        F.col("skills").alias("before"), X.clean_skills("skills", X.posting_text()).alias("after"))
    agg = rows.agg(
        F.count(F.lit(1)).alias("rows_scanned"),
        F.count_if(~F.col("before").eqNullSafe(F.col("after"))).alias("rows_changed"),
        F.coalesce(F.sum(F.size("before")), F.lit(0)).cast("long").alias("mentions_before"),
        F.coalesce(F.sum(F.size("after")), F.lit(0)).cast("long").alias("mentions_after"),
    )
    return agg.withColumn("mentions_dropped", F.col("mentions_before") - F.col("mentions_after"))


def new_postings_backfill(demand: DataFrame, bronze: DataFrame) -> DataFrame:
    """Stored demand rows with new_postings_today recomputed from bronze arrivals.

    Arrivals are aggregated per (day, category, country) before the join;
    unmatched rows keep their stored value, NULL included.
    """
    arrivals = (bronze.filter(F.col("category").isNotNull())
                .groupBy(utc_date("ingested_at").alias("snapshot_date"), "category", "country")
                .agg(F.count(F.lit(1)).alias("arrivals")))
    keys = ["snapshot_date", "category", "country"]
    return demand.join(arrivals, keys, "left").select(
        *keys, "total_postings", "aggregated_at",
        F.coalesce(F.col("arrivals"), F.col("new_postings_today")).alias("new_postings_today"))


# Reference SQL (DuckDB dialect) stating the same results, used by the tests.
BACKFILL_NEW_POSTINGS_SQL = """
WITH arrivals AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS snapshot_date, category, country,
                         count(*) AS n
                  FROM bronze_postings WHERE category IS NOT NULL GROUP BY ALL)
SELECT d.snapshot_date, d.category, d.country, d.total_postings, d.aggregated_at,
       CAST(coalesce(a.n, d.new_postings_today) AS BIGINT) AS new_postings_today
FROM demand_snapshots d LEFT JOIN arrivals a USING (snapshot_date, category, country)
"""
