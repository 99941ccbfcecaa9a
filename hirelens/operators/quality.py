"""Data-quality reports: null profiles, model-call audits, reply usability, snapshot invariants."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions import replies as R
from hirelens.functions import text as X
from hirelens.functions.dates import utc_date
from hirelens.vocabulary import ROLE_TYPES


def null_rate_report(bronze: DataFrame) -> DataFrame:
    """Per UTC arrival day and column: rows, NULL rows and blank rows.

    One aggregation pass over bronze produces a wide row per day, which is
    then unpivoted; bronze is never scanned once per column.
    """
    columns = [f for f in bronze.schema.fields if f.name != "job_id"]
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for f in columns:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n__{f.name}"))
        blank = X.is_blank(f.name) if isinstance(f.dataType, T.StringType) else F.lit(False)
        aggs.append(F.count_if(blank).alias(f"b__{f.name}"))
    wide = bronze.groupBy(utc_date("ingested_at").alias("ingest_date")).agg(*aggs)
    per_column = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n__{f.name}").alias("null_rows"),
                 F.col(f"b__{f.name}").alias("blank_rows")) for f in columns]))
    return wide.select("ingest_date", "row_count", per_column.alias("c")).select(
        "ingest_date", "c.column_name", "row_count", "c.null_rows", "c.blank_rows")


def model_call_audit(replies: DataFrame) -> DataFrame:
    return replies.groupBy(utc_date("called_at").alias("call_date"), "task", "model", "status").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("job_id").alias("postings"),
        F.count_if(F.col("reply").isNull() | X.is_blank("reply")).alias("empty_replies"),
    )


def reply_parse_rates(replies: DataFrame) -> DataFrame:
    """Share of successful replies that parse (skills) or name a listed label exactly (role)."""
    task = F.col("task")
    usable = (F.when(task == "skills", R.skills_reply_strings("reply").isNotNull())
              .when(task == "role", R.normalized_role_reply("reply").isin(ROLE_TYPES))
              .otherwise(F.lit(False)))
    agg = replies.filter(F.col("status") == "ok").groupBy("model", "task").agg(
        F.count(F.lit(1)).alias("replies"), F.count_if(F.coalesce(usable, F.lit(False))).alias("usable"))
    return agg.withColumn("usable_pct", F.col("usable") / F.col("replies") * F.lit(100.0))


def pending_rows(silver: DataFrame) -> DataFrame:
    """Repair work waiting in silver, one row per (job_id, task)."""
    tasks = F.array_compact(F.array(
        F.when(F.col("skills_source").isNull(), F.lit("skills")),
        F.when(F.col("role_type").isNull(), F.lit("role")),
        F.when(F.coalesce(F.size("skills"), F.lit(0)) >= 1, F.lit("reclean")),
    ))
    return silver.select("job_id", F.explode(tasks).alias("task"))


def _violations(df: DataFrame, table: str, segment: str, rule: str, cond, with_skill: bool) -> DataFrame:
    return df.filter(cond).select(
        F.lit(table).alias("table_name"), "snapshot_date", F.col(segment).alias("segment"), "country",
        (F.col("skill") if with_skill else F.lit(None).cast("string")).alias("skill"),
        F.lit(rule).alias("rule"))


def snapshot_consistency(demand: DataFrame, salary: DataFrame, skills: DataFrame,
                         role_skills: DataFrame) -> DataFrame:
    """Stored snapshot rows that break the gold invariants, one row per row and rule."""
    def pct_off(df):
        expected = F.try_divide(F.col("skill_posting_count"), F.col("total_postings")) * F.lit(100.0)
        return F.abs(F.col("pct_of_postings") - expected) > F.lit(1e-9) * F.abs(expected)

    keys = ["snapshot_date", "category", "country"]
    d_tot = demand.select(*keys, F.col("total_postings").alias("demand_total"))
    skills_j = skills.join(d_tot, keys, "left")
    salary_j = salary.join(d_tot, keys, "left")
    seg = Window.partitionBy("category", "country").orderBy("snapshot_date")
    demand_prev = demand.withColumn("prev_total", F.lag("total_postings").over(seg))
    parts = [
        _violations(skills, "skill_snapshots", "category", "pct_mismatch", pct_off(skills), True),
        _violations(role_skills, "role_skill_snapshots", "role_type", "pct_mismatch", pct_off(role_skills), True),
        _violations(skills, "skill_snapshots", "category", "count_over_total",
                    F.col("skill_posting_count") > F.col("total_postings"), True),
        _violations(role_skills, "role_skill_snapshots", "role_type", "count_over_total",
                    F.col("skill_posting_count") > F.col("total_postings"), True),
        _violations(skills_j, "skill_snapshots", "category", "total_mismatch",
                    F.col("demand_total").isNull() | (F.col("demand_total") != F.col("total_postings")), True),
        _violations(salary_j, "salary_snapshots", "category", "salary_over_total",
                    F.coalesce(F.col("total_salary_postings") > F.col("demand_total"), F.lit(False))
                    | (F.col("total_salary_postings") < F.col("posting_count_predicted")), False),
        _violations(demand_prev, "demand_snapshots", "category", "total_decrease",
                    F.col("total_postings") < F.col("prev_total"), False),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


# Reference SQL (DuckDB dialect) stating the same results, used by the tests.
_BRONZE_STRING_COLUMNS = ["title", "description", "location", "company", "salary_is_predicted", "created",
                          "category", "country", "redirect_url", "contract_type"]
_BRONZE_OTHER_COLUMNS = ["salary_min", "salary_max", "ingested_at"]
_BRONZE_ORDER = ["title", "description", "location", "company", "salary_min", "salary_max",
                 "salary_is_predicted", "created", "category", "ingested_at", "country", "redirect_url",
                 "contract_type"]


def _null_rate_part(c: str) -> str:
    blank = (f"count(*) FILTER (WHERE {X.sql_blank(c)})" if c in _BRONZE_STRING_COLUMNS else "0")
    return (f"SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, '{c}' AS column_name, "
            f"CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
            f"CAST({blank} AS BIGINT) AS blank_rows FROM bronze_postings GROUP BY 1")


NULL_RATE_REPORT_SQL = "\nUNION ALL\n".join(_null_rate_part(c) for c in _BRONZE_ORDER)

MODEL_CALL_AUDIT_SQL = f"""
SELECT CAST(timezone('UTC', called_at) AS DATE) AS call_date, task, model, status, CAST(count(*) AS BIGINT) AS calls,
       CAST(count(DISTINCT job_id) AS BIGINT) AS postings,
       CAST(count(*) FILTER (WHERE reply IS NULL OR {X.sql_blank('reply')}) AS BIGINT) AS empty_replies
FROM model_replies GROUP BY ALL
"""

PENDING_ROWS_SQL = """
SELECT job_id, 'skills' AS task FROM silver_postings WHERE skills_source IS NULL
UNION ALL SELECT job_id, 'role' FROM silver_postings WHERE role_type IS NULL
UNION ALL SELECT job_id, 'reclean' FROM silver_postings WHERE len(skills) >= 1
"""

SNAPSHOT_CONSISTENCY_SQL = """
WITH sk AS (SELECT s.*, d.total_postings AS demand_total FROM skill_snapshots s
            LEFT JOIN demand_snapshots d USING (snapshot_date, category, country)),
sa AS (SELECT s.*, d.total_postings AS demand_total FROM salary_snapshots s
       LEFT JOIN demand_snapshots d USING (snapshot_date, category, country)),
dp AS (SELECT *, lag(total_postings) OVER (PARTITION BY category, country ORDER BY snapshot_date) AS prev_total
       FROM demand_snapshots)
SELECT DISTINCT * FROM (
  SELECT 'skill_snapshots' AS table_name, snapshot_date, category AS segment, country, skill, 'pct_mismatch' AS rule
  FROM skill_snapshots WHERE abs(pct_of_postings - skill_posting_count / total_postings * 100)
                             > 1e-9 * abs(skill_posting_count / total_postings * 100)
  UNION ALL
  SELECT 'role_skill_snapshots', snapshot_date, role_type, country, skill, 'pct_mismatch'
  FROM role_skill_snapshots WHERE abs(pct_of_postings - skill_posting_count / total_postings * 100)
                                  > 1e-9 * abs(skill_posting_count / total_postings * 100)
  UNION ALL
  SELECT 'skill_snapshots', snapshot_date, category, country, skill, 'count_over_total'
  FROM skill_snapshots WHERE skill_posting_count > total_postings
  UNION ALL
  SELECT 'role_skill_snapshots', snapshot_date, role_type, country, skill, 'count_over_total'
  FROM role_skill_snapshots WHERE skill_posting_count > total_postings
  UNION ALL
  SELECT 'skill_snapshots', snapshot_date, category, country, skill, 'total_mismatch'
  FROM sk WHERE demand_total IS NULL OR demand_total <> total_postings
  UNION ALL
  SELECT 'salary_snapshots', snapshot_date, category, country, NULL, 'salary_over_total'
  FROM sa WHERE coalesce(total_salary_postings > demand_total, false)
             OR total_salary_postings < posting_count_predicted
  UNION ALL
  SELECT 'demand_snapshots', snapshot_date, category, country, NULL, 'total_decrease'
  FROM dp WHERE total_postings < prev_total)
"""

REPLY_PARSE_RATES_SQL = f"""
WITH ok AS (SELECT model, task, reply,
                   regexp_extract(reply, '(?s)\\[.*?\\]', 0) AS span,
                   trim(lower({X.sql_strip('reply')}), '"''`') AS norm
            FROM model_replies WHERE status = 'ok')
SELECT model, task, CAST(count(*) AS BIGINT) AS replies,
       CAST(count(*) FILTER (WHERE CASE task
            WHEN 'skills' THEN coalesce(json_valid(span), false)
            WHEN 'role' THEN norm IN ({", ".join(f"'{r}'" for r in ROLE_TYPES)})
            ELSE false END) AS BIGINT) AS usable,
       count(*) FILTER (WHERE CASE task
            WHEN 'skills' THEN coalesce(json_valid(span), false)
            WHEN 'role' THEN norm IN ({", ".join(f"'{r}'" for r in ROLE_TYPES)})
            ELSE false END) / count(*) * 100 AS usable_pct
FROM ok GROUP BY model, task
"""
