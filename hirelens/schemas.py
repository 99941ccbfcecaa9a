"""Declared schemas of every stored table; tables are never read by inference."""

from pyspark.sql import types as T

_S, _D, _B, _L, _I = T.StringType(), T.DoubleType(), T.BooleanType(), T.LongType(), T.IntegerType()
_TS, _DATE = T.TimestampType(), T.DateType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POSTING_RESULT = _struct(
    ("id", _S),
    ("title", _S),
    ("description", _S),
    ("location", _struct(("display_name", _S))),
    ("company", _struct(("display_name", _S))),
    ("salary_min", _D),
    ("salary_max", _D),
    ("salary_is_predicted", _S),
    ("created", _S),
    ("category", _struct(("tag", _S))),
    ("redirect_url", _S),
    ("contract_type", _S),
)

JOB_PAGES = _struct(
    ("page_id", _L),
    ("country", _S),
    ("category", _S),
    ("page_number", _I),
    ("fetched_at", _TS),
    ("http_status", _I),
    ("results", T.ArrayType(POSTING_RESULT, True)),
)

BRONZE_POSTINGS = _struct(
    ("job_id", _S),
    ("title", _S),
    ("description", _S),
    ("location", _S),
    ("company", _S),
    ("salary_min", _D),
    ("salary_max", _D),
    ("salary_is_predicted", _S),
    ("created", _S),
    ("category", _S),
    ("ingested_at", _TS),
    ("country", _S),
    ("redirect_url", _S),
    ("contract_type", _S),
)

SILVER_POSTINGS = _struct(
    ("job_id", _S),
    ("title", _S),
    ("description", _S),
    ("location", _S),
    ("company", _S),
    ("salary_min", _D),
    ("salary_max", _D),
    ("salary_is_predicted", _B),
    ("created", _DATE),
    ("category", _S),
    ("country", _S),
    ("work_type", _S),
    ("skills", T.ArrayType(_S, True)),
    ("skills_source", _S),
    ("role_type", _S),
    ("transformed_at", _TS),
)

MODEL_REPLIES = _struct(
    ("reply_id", _L),
    ("job_id", _S),
    ("task", _S),
    ("status", _S),
    ("reply", _S),
    ("called_at", _TS),
    ("model", _S),
)

DEMAND_SNAPSHOTS = _struct(
    ("snapshot_date", _DATE),
    ("category", _S),
    ("country", _S),
    ("total_postings", _L),
    ("aggregated_at", _TS),
    ("new_postings_today", _L),
)

SALARY_SNAPSHOTS = _struct(
    ("snapshot_date", _DATE),
    ("category", _S),
    ("country", _S),
    ("total_salary_postings", _L),
    ("posting_count_predicted", _L),
    ("avg_midpoint", _D),
    ("avg_salary_min", _D),
    ("avg_salary_max", _D),
    ("aggregated_at", _TS),
)

SKILL_SNAPSHOTS = _struct(
    ("snapshot_date", _DATE),
    ("skill", _S),
    ("country", _S),
    ("category", _S),
    ("skill_posting_count", _L),
    ("total_postings", _L),
    ("pct_of_postings", _D),
    ("aggregated_at", _TS),
)

ROLE_SKILL_SNAPSHOTS = _struct(
    ("snapshot_date", _DATE),
    ("skill", _S),
    ("country", _S),
    ("role_type", _S),
    ("skill_posting_count", _L),
    ("total_postings", _L),
    ("pct_of_postings", _D),
    ("aggregated_at", _TS),
)

# Answers of the search API as they came, one per request of a run.
API_RESPONSES = _struct(
    ("response_id", _L),
    ("run_date", _DATE),
    ("country", _S),
    ("category", _S),
    ("page_number", _I),
    ("responded_at", _TS),
    ("http_status", _I),
    ("body", _S),
)

TABLES = {
    "api_responses": API_RESPONSES,
    "job_pages": JOB_PAGES,
    "bronze_postings": BRONZE_POSTINGS,
    "silver_postings": SILVER_POSTINGS,
    "model_replies": MODEL_REPLIES,
    "demand_snapshots": DEMAND_SNAPSHOTS,
    "salary_snapshots": SALARY_SNAPSHOTS,
    "skill_snapshots": SKILL_SNAPSHOTS,
    "role_skill_snapshots": ROLE_SKILL_SNAPSHOTS,
}

SNAPSHOT_TABLES = ["demand_snapshots", "salary_snapshots", "skill_snapshots", "role_skill_snapshots"]

# Rejected pages and results of an ingestion run, kept with the rule they broke.
INGEST_QUARANTINE = _struct(
    ("page_id", _L),
    ("position", _I),
    ("job_id", _S),
    ("rule", _S),
    ("severity", _S),
    ("fetched_at", _TS),
)

# Silver rows a bounded backfill run has already tried, so a stopped sequence resumes.
BACKFILL_PROGRESS = _struct(
    ("job_id", _S),
    ("run", _I),
    ("updated", _B),
)

# Days that jobs replaced, with the run that counts for each: the highest.
PUBLISHED_DAYS = _struct(
    ("table_name", _S),
    ("day", _DATE),
    ("run", _L),
)

TABLES.update({
    "published_days": PUBLISHED_DAYS,
    "ingest_quarantine": INGEST_QUARANTINE,
    "backfill_progress": BACKFILL_PROGRESS,
})
