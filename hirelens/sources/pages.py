"""Landed API pages: flattening, validation and first-arrival deduplication.

A page row holds one API response: the request's country and category, the
fetch time and a ``results`` array of nested postings. These operators turn
pages into flat bronze-shaped rows without ever inferring a schema.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BRONZE_COLUMNS = [
    "job_id", "title", "description", "location", "company", "salary_min", "salary_max",
    "salary_is_predicted", "created", "category", "ingested_at", "country", "redirect_url", "contract_type",
]


def flatten_postings(pages: DataFrame) -> DataFrame:
    """One row per result element of each successful page, with its 0-based position.

    Nested names are lifted, the request country and fetch time stamped. A
    NULL element gives a row whose element fields are all NULL.
    """
    ok = pages.filter((F.col("http_status") == 200) & F.col("results").isNotNull())
    exploded = ok.select("page_id", "country", "fetched_at", F.posexplode("results").alias("position", "r"))
    r = F.col("r")
    return exploded.select(
        "page_id", F.col("position").cast("int").alias("position"),
        r["id"].alias("job_id"), r["title"].alias("title"), r["description"].alias("description"),
        r["location"]["display_name"].alias("location"), r["company"]["display_name"].alias("company"),
        r["salary_min"].alias("salary_min"), r["salary_max"].alias("salary_max"),
        r["salary_is_predicted"].alias("salary_is_predicted"), r["created"].alias("created"),
        r["category"]["tag"].alias("category"), F.col("fetched_at").alias("ingested_at"), "country",
        r["redirect_url"].alias("redirect_url"), r["contract_type"].alias("contract_type"),
        # kept for validation: whether the category object itself is present
        r["category"].isNotNull().alias("_has_category"),
    )


def check_constraints(pages: DataFrame) -> DataFrame:
    """Every page and result breaking an ingestion rule, one row per violation."""
    page_rules = pages.select(
        "page_id", F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("job_id"),
        F.when(F.col("http_status") != 200, F.lit("bad_status"))
        .when(F.col("results").isNull(), F.lit("null_results")).alias("rule"),
    ).filter(F.col("rule").isNotNull())
    flat = flatten_postings(pages)
    missing_id = F.col("job_id").isNull() | (F.col("job_id") == "")
    element_rules = F.array_compact(F.array(
        F.when(missing_id, F.lit("missing_id")),
        F.when(~F.col("_has_category"), F.lit("missing_category")),
        F.when(F.col("_has_category") & F.col("category").isNull(), F.lit("null_category_tag")),
    ))
    elements = flat.select("page_id", "position", "job_id", F.explode(element_rules).alias("rule"))
    severity = F.when(F.col("rule") == "null_category_tag", F.lit("warn")).otherwise(F.lit("reject"))
    return page_rules.unionByName(elements).withColumn("severity", severity)


def valid_results(pages: DataFrame) -> DataFrame:
    """Flattened results that pass validation (a NULL category tag is allowed)."""
    flat = flatten_postings(pages)
    return flat.filter(F.col("job_id").isNotNull() & (F.col("job_id") != "") & F.col("_has_category"))


def first_arrivals(flat: DataFrame) -> DataFrame:
    """The first occurrence of each job_id in arrival order (fetched_at, page_id, position).

    A min over an ordered struct: a hash aggregation with map-side combine, so
    a posting repeated on many pages never gathers its copies in one task.
    """
    fields = [c for c in flat.columns if c not in ("job_id", "fetched_at")]
    first = F.min(F.struct(F.col("ingested_at").alias("_t"), "page_id", "position",
                           *[c for c in fields if c not in ("page_id", "position")])).alias("f")
    picked = flat.groupBy("job_id").agg(first)
    return picked.select("job_id", "f.*").drop("_t")


def dedupe_first_wins(pages: DataFrame) -> DataFrame:
    picked = first_arrivals(valid_results(pages))
    return picked.select("page_id", "position", *BRONZE_COLUMNS)


HISTORY_FIELDS = ["title", "description", "location", "company", "salary_min", "salary_max"]


def posting_history(pages: DataFrame) -> DataFrame:
    """Every version a posting went through on the landed pages, with its period and number of sightings.

    Ingestion keeps a posting's first arrival only. Here a sighting that
    differs from the one before it, in arrival order, starts a new version, even if it
    returns to earlier values; NULL equals NULL. A posting is seen once per
    page, so its sightings fit one window.
    """
    of_posting = Window.partitionBy("job_id")
    arrival = of_posting.orderBy("ingested_at", "page_id", "position")
    values = F.struct(*HISTORY_FIELDS)
    seen = valid_results(pages).select("job_id", "page_id", "position", "ingested_at", values.alias("values"))
    changed = ~F.lag("values").over(arrival).eqNullSafe(F.col("values"))
    versions = seen.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(arrival).cast("int"))
    periods = versions.groupBy("job_id", "version").agg(
        F.first("values").alias("values"), F.min("ingested_at").alias("valid_from"), F.count(F.lit(1)).alias("sightings"))
    return periods.select("job_id", "version", "values.*", "valid_from",
                          F.lead("valid_from").over(of_posting.orderBy("version")).alias("valid_to"), "sightings")


# Reference SQL (DuckDB dialect) stating the same results, used by the tests.
FLATTEN_POSTINGS_SQL = """
SELECT page_id, CAST(i - 1 AS INTEGER) AS position, results[i].id AS job_id, results[i].title AS title,
       results[i].description AS description, results[i].location.display_name AS location,
       results[i].company.display_name AS company, results[i].salary_min AS salary_min,
       results[i].salary_max AS salary_max, results[i].salary_is_predicted AS salary_is_predicted,
       results[i].created AS created, results[i].category.tag AS category, fetched_at AS ingested_at, country,
       results[i].redirect_url AS redirect_url, results[i].contract_type AS contract_type
FROM job_pages, range(1, len(results) + 1) AS g(i)
WHERE http_status = 200 AND results IS NOT NULL
"""

_FLAT_WITH_CATEGORY = FLATTEN_POSTINGS_SQL.replace(
    "results[i].contract_type AS contract_type",
    "results[i].contract_type AS contract_type, results[i].category IS NOT NULL AS has_category, fetched_at")

CHECK_CONSTRAINTS_SQL = f"""
WITH f AS ({_FLAT_WITH_CATEGORY})
SELECT page_id, CAST(NULL AS INTEGER) AS position, CAST(NULL AS VARCHAR) AS job_id,
       CASE WHEN http_status <> 200 THEN 'bad_status' ELSE 'null_results' END AS rule, 'reject' AS severity
FROM job_pages WHERE http_status <> 200 OR results IS NULL
UNION ALL SELECT page_id, position, job_id, 'missing_id', 'reject' FROM f WHERE job_id IS NULL OR job_id = ''
UNION ALL SELECT page_id, position, job_id, 'missing_category', 'reject' FROM f WHERE NOT has_category
UNION ALL SELECT page_id, position, job_id, 'null_category_tag', 'warn' FROM f WHERE has_category AND category IS NULL
"""

DEDUPE_FIRST_WINS_SQL = f"""
WITH f AS ({_FLAT_WITH_CATEGORY})
SELECT page_id, position, job_id, title, description, location, company, salary_min, salary_max,
       salary_is_predicted, created, category, ingested_at, country, redirect_url, contract_type
FROM f WHERE job_id IS NOT NULL AND job_id <> '' AND has_category
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at, page_id, position) = 1
"""

INGEST_PAGES_TO_BRONZE_SQL = f"""
SELECT job_id, title, description, location, company, salary_min, salary_max, salary_is_predicted, created,
       category, ingested_at, country, redirect_url, contract_type
FROM ({DEDUPE_FIRST_WINS_SQL}) WHERE job_id NOT IN (SELECT job_id FROM bronze_postings)
"""

POSTING_HISTORY_SQL = f"""
WITH f AS ({_FLAT_WITH_CATEGORY}),
s AS (SELECT *, {{'a': title, 'b': description, 'c': location, 'd': company, 'e': salary_min, 'f': salary_max}} AS v
      FROM f WHERE job_id IS NOT NULL AND job_id <> '' AND has_category),
c AS (SELECT *, lag(v) OVER w IS DISTINCT FROM v AS changed FROM s WINDOW w AS (PARTITION BY job_id ORDER BY fetched_at, page_id, position)),
n AS (SELECT *, sum(changed::INT) OVER (PARTITION BY job_id ORDER BY fetched_at, page_id, position) AS version FROM c),
p AS (SELECT job_id, version, v, min(fetched_at) AS valid_from, count(*) AS sightings FROM n GROUP BY ALL)
SELECT job_id, CAST(version AS INTEGER) AS version, v.a AS title, v.b AS description, v.c AS location, v.d AS company,
       v.e AS salary_min, v.f AS salary_max, valid_from,
       lead(valid_from) OVER (PARTITION BY job_id ORDER BY version) AS valid_to, sightings
FROM p
"""

_RESULT_JSON = """{"results": [{"id": "VARCHAR", "title": "VARCHAR", "description": "VARCHAR",
  "location": {"display_name": "VARCHAR"}, "company": {"display_name": "VARCHAR"}, "salary_min": "DOUBLE",
  "salary_max": "DOUBLE", "salary_is_predicted": "VARCHAR", "created": "VARCHAR", "category": {"tag": "VARCHAR"},
  "redirect_url": "VARCHAR", "contract_type": "VARCHAR"}]}"""

FETCH_AND_INGEST_SQL = f"""
WITH answers AS (
  SELECT *, http_status = 200 AND coalesce(json_valid(body), false) AS complete FROM api_responses),
ends AS (SELECT run_date, min((responded_at, response_id)) AS failed FROM answers WHERE NOT complete GROUP BY run_date),
job_pages AS (
  SELECT response_id AS page_id, country, responded_at AS fetched_at, http_status, from_json(body, '{_RESULT_JSON}').results AS results
  FROM answers LEFT JOIN ends USING (run_date)
  WHERE complete AND (failed IS NULL OR (responded_at, response_id) < failed))
{INGEST_PAGES_TO_BRONZE_SQL}
"""
