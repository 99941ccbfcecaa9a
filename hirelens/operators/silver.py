"""Bronze to silver: typing, classification, keyword tagging, model answers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import replies as R
from hirelens.functions import text as X
from hirelens.vocabulary import ROLE_TYPES, SKILL_ALIASES, SOURCE_KEYWORDS, SOURCE_MODEL

SILVER_COLUMNS = [
    "job_id", "title", "description", "location", "company", "salary_min", "salary_max",
    "salary_is_predicted", "created", "category", "country", "work_type", "skills",
    "skills_source", "role_type", "transformed_at",
]


def typed_postings(bronze: DataFrame) -> DataFrame:
    """Salary flag and posting date typed exactly as silver stores them."""
    return bronze.select(
        "job_id",
        X.salary_flag("salary_is_predicted").alias("salary_is_predicted"),
        X.created_date("created").alias("created"),
    )


def classify_work_type(bronze: DataFrame) -> DataFrame:
    return bronze.select("job_id", X.work_type("description").alias("work_type"))


def tag_skills(bronze: DataFrame) -> DataFrame:
    """Keyword skills of each posting's title and description."""
    return bronze.select("job_id", X.tag_skills(X.posting_text()).alias("skills"))


def canonicalize_skills(silver: DataFrame) -> DataFrame:
    return silver.select("job_id", X.canonicalize_skills("skills").alias("skills"))


def clean_skills(silver: DataFrame) -> DataFrame:
    return silver.select("job_id", X.clean_skills("skills", X.posting_text()).alias("skills"))


def unprocessed_postings(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze rows silver does not hold yet (anti-join on the non-NULL key)."""
    return bronze.join(silver.select("job_id"), "job_id", "left_anti")


def skills_from_replies(replies: DataFrame, bronze: DataFrame) -> DataFrame:
    """Chosen skills reply per posting, parsed and cleaned against the posting's bronze text."""
    chosen = R.chosen_replies(replies, "skills")
    texts = bronze.select("job_id", X.posting_text().alias("text"))
    parsed = F.when(F.col("status") == F.lit("ok"), R.skills_reply_strings("reply"))
    out = (
        chosen.join(texts, "job_id", "left")
        .withColumn("strings", parsed)
        .withColumn("skills", F.when(F.col("strings").isNotNull(),
                                     X.clean_skills("strings", F.coalesce(F.col("text"), F.lit(""))))))
    return out.select("job_id", "skills", F.col("skills").isNotNull().alias("parsed"))


def roles_from_replies(replies: DataFrame) -> DataFrame:
    chosen = R.chosen_replies(replies, "role")
    label = F.when(F.col("status") == F.lit("ok"), R.role_label("reply"))
    return chosen.select("job_id", label.alias("role_type"))


def _typed_base(postings: DataFrame) -> DataFrame:
    return postings.select(
        "job_id", "title", "description", "location", "company", "salary_min", "salary_max",
        X.salary_flag("salary_is_predicted").alias("salary_is_predicted"),
        X.created_date("created").alias("created"),
        "category", "country",
        X.work_type("description").alias("work_type"),
    )


def silver_rows(postings: DataFrame, transformed_at) -> DataFrame:
    """Silver rows without a model: keyword skills, source 'regex', no role."""
    return _typed_base(postings).select(
        *SILVER_COLUMNS[:12],
        X.tag_skills(X.posting_text()).alias("skills"),
        F.lit(SOURCE_KEYWORDS).alias("skills_source"),
        F.lit(None).cast("string").alias("role_type"),
        F.lit(transformed_at).cast("timestamp").alias("transformed_at"),
    )


def silver_rows_with_model(postings: DataFrame, replies: DataFrame, transformed_at) -> DataFrame:
    """Silver rows using the model's chosen answers, keyword fallback otherwise.

    A 'quota' answer on either task, or no skills call at all, means the
    model was not available for the posting: keyword skills and no role.
    """
    skills = R.chosen_replies(replies, "skills").select(
        "job_id", F.col("status").alias("s_status"), F.col("reply").alias("s_reply"))
    roles = R.chosen_replies(replies, "role").select(
        "job_id", F.col("status").alias("r_status"), F.col("reply").alias("r_reply"))
    base = (_typed_base(postings).withColumn("text", X.posting_text())
            .join(skills, "job_id", "left").join(roles, "job_id", "left"))
    unavailable = (F.col("s_status").isNull() | (F.col("s_status") == F.lit("quota"))
                   | F.coalesce(F.col("r_status") == F.lit("quota"), F.lit(False)))
    model_strings = F.when(F.col("s_status") == F.lit("ok"), R.skills_reply_strings("s_reply"))
    with_model = base.withColumn("model_strings", F.when(~unavailable, model_strings))
    use_model = F.col("model_strings").isNotNull()
    role = F.when(~unavailable & (F.col("r_status") == F.lit("ok")), R.role_label("r_reply"))
    return with_model.select(
        *SILVER_COLUMNS[:12],
        F.when(use_model, X.clean_skills("model_strings", F.col("text")))
        .otherwise(X.tag_skills(F.col("text"))).alias("skills"),
        F.when(use_model, F.lit(SOURCE_MODEL)).otherwise(F.lit(SOURCE_KEYWORDS)).alias("skills_source"),
        role.alias("role_type"),
        F.lit(transformed_at).cast("timestamp").alias("transformed_at"),
    )


def rebuilt_silver(bronze: DataFrame, silver: DataFrame, replies: DataFrame, transformed_at) -> DataFrame:
    """Every bronze posting by today's rules, with all that the model has answered for it.

    Skills are the stored ones if a model gave them, else those of a usable stored reply, else keywords.
    The stored role and transform time stay; a posting without them gets the role of a stored reply
    and ``transformed_at``.
    """
    stored = silver.select("job_id", F.col("skills").alias("old_skills"), F.col("skills_source").alias("old_source"),
                           F.col("role_type").alias("old_role"), F.col("transformed_at").alias("old_time"))
    answers = R.chosen_replies(replies, "skills").select(
        "job_id", F.when(F.col("status") == F.lit("ok"), R.skills_reply_strings("reply")).alias("answer"))
    rows = (_typed_base(bronze).withColumn("text", X.posting_text())
            .join(stored, "job_id", "left").join(answers, "job_id", "left").join(roles_from_replies(replies), "job_id", "left"))
    kept = F.when(F.col("old_source") == F.lit(SOURCE_MODEL), F.coalesce("old_skills", F.array().cast("array<string>")))
    rows = rows.withColumn("from_model", F.coalesce(kept, F.col("answer")))
    known = F.col("from_model").isNotNull()
    return rows.select(
        *SILVER_COLUMNS[:12],
        F.when(known, X.clean_skills("from_model", F.col("text"))).otherwise(X.tag_skills(F.col("text"))).alias("skills"),
        F.when(known, F.lit(SOURCE_MODEL)).otherwise(F.lit(SOURCE_KEYWORDS)).alias("skills_source"),
        F.coalesce("old_role", "role_type").alias("role_type"),
        F.coalesce("old_time", F.lit(transformed_at).cast("timestamp")).alias("transformed_at"),
    )


# Reference SQL (DuckDB dialect) stating the same results, used by the tests.
TYPED_POSTINGS_SQL = f"""
SELECT job_id, salary_is_predicted = '1' AS salary_is_predicted, {X.sql_created_date('created')} AS created
FROM bronze_postings
"""

UNPROCESSED_POSTINGS_SQL = """
SELECT job_id, ingested_at, category, country FROM bronze_postings
WHERE job_id NOT IN (SELECT job_id FROM silver_postings)
"""

_ROLE_LIST = ", ".join(f"'{r}'" for r in ROLE_TYPES)

ROLES_FROM_REPLIES_SQL = f"""
WITH latest AS (SELECT job_id, arg_max({{'status': status, 'reply': reply}}, (called_at, reply_id)) AS c
                FROM model_replies WHERE task = 'role' GROUP BY job_id),
chosen AS (SELECT job_id, c.status AS status, c.reply AS reply FROM latest),
n AS (SELECT job_id, status, reply, trim(lower({X.sql_strip('reply')}), '"''`') AS norm FROM chosen)
SELECT job_id, CASE WHEN status <> 'ok' OR reply IS NULL THEN NULL
                    WHEN norm IN ({_ROLE_LIST}) THEN norm ELSE 'other' END AS role_type
FROM n
"""



def _sql_word(word: str) -> str:
    """RE2 has no lookaround: a boundary is written as a consumed non-word character or an end."""
    return f"(^|[^\\pL\\pN_]){word}([^\\pL\\pN_]|$)"


_SQL_HYBRID = _sql_word("hybrid")
_SQL_REMOTE = "fully remote|100%" + X.SQL_SPACE + "*remote|work from home|" + _sql_word("wfh") + "|" + _sql_word("remote")
_SQL_ONSITE = _sql_word("on[^\\n]?site") + "|in[^\\n]office|in the office"

CLASSIFY_WORK_TYPE_SQL = f"""
SELECT job_id, CASE
  WHEN description IS NULL OR description = '' THEN NULL
  WHEN regexp_matches(lower(description), '{_SQL_HYBRID}') THEN 'hybrid'
  WHEN regexp_matches(lower(description), '{_SQL_REMOTE}') THEN 'remote'
  WHEN regexp_matches(lower(description), '{_SQL_ONSITE}') THEN 'on-site'
END AS work_type
FROM bronze_postings
"""

_ALIAS_CASE = "CASE lower({x}) " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in SKILL_ALIASES.items()) + " ELSE {x} END"

CANONICALIZE_SKILLS_SQL = f"""
SELECT job_id, list_transform(skills, lambda s: CASE WHEN s IS NULL THEN NULL
  ELSE {_ALIAS_CASE.format(x=X.sql_strip('s'))} END) AS skills
FROM silver_postings
"""

BACKFILL_ROLES_SQL = f"""
WITH labels AS ({ROLES_FROM_REPLIES_SQL})
SELECT s.job_id, l.role_type IS NOT NULL AS updated, l.role_type
FROM silver_postings s LEFT JOIN labels l USING (job_id)
WHERE s.role_type IS NULL
"""
