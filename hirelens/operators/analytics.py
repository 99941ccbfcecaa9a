"""Market analytics over bronze and silver postings.

These tables grow with the data, so every plan aggregates with map-side
combine first and only joins or windows the small aggregated result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions import text as X
from hirelens.functions.dates import iso_week_start, utc_date
from hirelens.operators.silver import CANONICALIZE_SKILLS_SQL
from hirelens.vocabulary import SKILLS, SOURCE_MODEL, known_skill_names, skill_groups

TOP_COMPANIES = 10


def _share(count_col: str, keys) -> F.Column:
    """count / sum(count) over ``keys`` * 100, applied to an already aggregated frame."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys)) * F.lit(100.0)


def work_type_share(silver: DataFrame) -> DataFrame:
    counts = (silver.filter(F.col("category").isNotNull())
              .groupBy("country", "category", "work_type").agg(F.count(F.lit(1)).alias("postings")))
    return counts.select("country", "category", "work_type", "postings",
                         _share("postings", ["country", "category"]).alias("pct"))


def role_type_distribution(silver: DataFrame) -> DataFrame:
    counts = silver.groupBy("country", "role_type").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("skills_source") == F.lit(SOURCE_MODEL)).alias("llm_postings"),
    )
    return counts.select("country", "role_type", "postings", _share("postings", ["country"]).alias("pct"),
                         "llm_postings")


def skills_source_mix(silver: DataFrame) -> DataFrame:
    return silver.groupBy(utc_date("transformed_at").alias("transform_date"), "skills_source").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg(F.size("skills")).alias("avg_skills"),
        F.count_if(F.size("skills") == 0).alias("empty_skills"),
    )


def top_hiring_companies(bronze: DataFrame, k: int = TOP_COMPANIES) -> DataFrame:
    """Companies posting most per segment; share over all segment rows, NULL company included.

    Segment totals come from their own tiny aggregate; the ranking window sees
    at most ``k`` rows per segment and input partition thanks to the partial
    group limit Spark inserts before the shuffle.
    """
    rows = bronze.filter(F.col("category").isNotNull())
    totals = rows.groupBy("country", "category").agg(F.count(F.lit(1)).alias("segment_rows"))
    counts = (rows.filter(F.col("company").isNotNull())
              .groupBy("country", "category", "company").agg(F.count(F.lit(1)).alias("postings")))
    order = Window.partitionBy("country", "category").orderBy(F.col("postings").desc(), F.col("company").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.join(totals, ["country", "category"]).select(
        "country", "category", "rank", "company", "postings",
        (F.col("postings") / F.col("segment_rows") * F.lit(100.0)).alias("share_pct"))


def location_demand(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("country", "location").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("company").alias("companies"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )


def ingest_lag_histogram(bronze: DataFrame) -> DataFrame:
    lag = F.datediff(utc_date("ingested_at"), X.created_date("created"))
    return bronze.groupBy("country", "category", lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("postings"))


def repost_members(bronze: DataFrame) -> DataFrame:
    """Postings that share normalised title, company and location with others: one row each, with the group's size."""
    keys = ["title_norm", "company_norm", "location_norm"]
    norm = bronze.select("job_id", "ingested_at", *[X.normalize_spaces(k.removesuffix("_norm")).alias(k) for k in keys])
    norm = norm.filter(" AND ".join(f"{k} != ''" for k in keys))
    groups = norm.groupBy(keys).agg(
        F.count(F.lit(1)).alias("postings"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    ).filter(F.col("postings") >= 2)
    return norm.drop("ingested_at").join(groups, keys).select(
        "job_id", *keys, "postings", "first_ingested_at", "last_ingested_at")


def salary_anomalies(bronze: DataFrame) -> DataFrame:
    lo, hi = F.col("salary_min"), F.col("salary_max")
    rules = [
        ("only_min", lo.isNotNull() & hi.isNull()),
        ("only_max", lo.isNull() & hi.isNotNull()),
        ("inverted", lo > hi),
        ("zero", (lo == 0) | (hi == 0)),
        ("hourly_like", (lo > 0) & (lo < 500) & (hi > 0) & (hi < 500)),
    ]
    broken = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]))
    return bronze.select("job_id", F.explode(broken).alias("rule"), "salary_min", "salary_max", "country")


def weekly_skill_trend(silver: DataFrame) -> DataFrame:
    dated = silver.filter(F.col("created").isNotNull()).select(
        iso_week_start("created").alias("week_start"), "country", X.distinct_present("skills").alias("skills"))
    week_totals = dated.groupBy("week_start", "country").agg(F.count(F.lit(1)).alias("week_postings"))
    skill_counts = (dated.select("week_start", "country", F.explode("skills").alias("skill"))
                    .groupBy("week_start", "country", "skill").agg(F.count(F.lit(1)).alias("postings")))
    return skill_counts.join(week_totals, ["week_start", "country"]).select(
        "week_start", "country", "skill", "postings", "week_postings")


def skill_groups_by_industry(silver: DataFrame) -> DataFrame:
    """Per month, country and category the share of postings that ask for each group of skills, zeros included."""
    groups = skill_groups()
    skills = F.transform(X.canonicalize_skills("skills"), F.lower)
    asked = [F.count_if(F.arrays_overlap("names", F.array(*[F.lit(term.lower()) for term in terms]))).alias(group)
             for group, terms in groups.items()]
    counts = (silver.filter(F.col("category").isNotNull())
              .select(F.trunc(utc_date("transformed_at"), "month").alias("month"), "country", "category", skills.alias("names"))
              .groupBy("month", "country", "category").agg(F.count(F.lit(1)).alias("total_postings"), *asked))
    long = counts.unpivot(["month", "country", "category", "total_postings"], list(groups), "skill_group", "postings")
    return long.select("month", "country", "category", "skill_group", "postings", "total_postings",
                       (F.col("postings") / F.col("total_postings") * F.lit(100.0)).alias("pct_of_postings"))


def _salary_rows(silver: DataFrame) -> DataFrame:
    return silver.filter(F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()
                         & F.col("category").isNotNull()).withColumn(
        "midpoint", (F.col("salary_min") + F.col("salary_max")) / 2)


def salary_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (Greenwald-Khanna sketch, mergeable across partitions)."""
    q = F.percentile_approx("midpoint", [0.25, 0.5, 0.75], accuracy)
    agg = _salary_rows(silver).groupBy("country", "category").agg(
        F.count(F.lit(1)).alias("postings"), q.alias("q"))
    return agg.select("country", "category", "postings", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def salary_by_skill(silver: DataFrame) -> DataFrame:
    rows = _salary_rows(silver).select("country", "category", "midpoint", "salary_is_predicted",
                                       F.explode(X.distinct_present("skills")).alias("skill"))
    return rows.groupBy("skill", "country", "category").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.coalesce(F.col("salary_is_predicted"), F.lit(False))).alias("predicted"),
        F.avg("midpoint").alias("avg_midpoint"),
    )


def distinct_companies_approx(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct companies per segment and arrival month with HyperLogLog++ (mergeable sketch)."""
    month = F.trunc(utc_date("ingested_at"), "month")
    return bronze.groupBy("country", "category", month.alias("month")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.approx_count_distinct("company", rsd).alias("companies"),
    )


def skill_cooccurrence(silver: DataFrame) -> DataFrame:
    """Pairs of distinct skills sharing postings, per country.

    Pairs are formed inside each posting's own (small) skill set, then
    counted with map-side combine; per-skill counts are joined on afterwards.
    """
    sets = silver.select("country", F.array_sort(X.distinct_present("skills")).alias("s"))
    pairs = F.flatten(F.transform(
        F.col("s"), lambda a, i: F.transform(F.slice(F.col("s"), i + 2, F.size(F.col("s"))),
                                             lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))
    pair_counts = (sets.filter(F.size("s") >= 2).select("country", F.explode(pairs).alias("p"))
                   .groupBy("country", "p.skill_a", "p.skill_b").agg(F.count(F.lit(1)).alias("postings")))
    singles = (sets.select("country", F.explode("s").alias("skill"))
               .groupBy("country", "skill").agg(F.count(F.lit(1)).alias("n")))
    a = singles.select("country", F.col("skill").alias("skill_a"), F.col("n").alias("postings_a"))
    b = singles.select("country", F.col("skill").alias("skill_b"), F.col("n").alias("postings_b"))
    return (pair_counts.join(a, ["country", "skill_a"]).join(b, ["country", "skill_b"])
            .select("country", "skill_a", "skill_b", "postings", "postings_a", "postings_b"))


def unseen_skills(silver: DataFrame) -> DataFrame:
    """Model skills unknown to the keyword vocabulary and alias table."""
    rows = silver.filter(F.col("skills_source") == F.lit(SOURCE_MODEL)).select(
        "country", "transformed_at", F.explode(X.distinct_present("skills")).alias("skill"))
    unknown = rows.filter(~F.lower("skill").isin(known_skill_names()))
    return unknown.groupBy("skill", "country").agg(
        F.count(F.lit(1)).alias("postings"), F.min("transformed_at").alias("first_seen"))


def _lower_set(arr) -> F.Column:
    kept = F.filter(arr, lambda x: x.isNotNull() & (X.strip_space(x) != F.lit("")))
    return F.array_distinct(F.transform(kept, lambda x: F.lower(x)))


def skill_source_agreement(silver: DataFrame) -> DataFrame:
    """What the model found versus keyword tagging of the same posting."""
    rows = silver.filter(F.col("skills_source") == F.lit(SOURCE_MODEL)).select(
        "job_id", _lower_set(F.col("skills")).alias("m"),
        _lower_set(X.tag_skills(X.posting_text(), SKILLS)).alias("k"))
    both = F.array_sort(F.array_intersect("m", "k"))
    union_size = F.size(F.array_union("m", "k"))
    jaccard = F.when(union_size == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect("m", "k")) / union_size)
    return rows.select("job_id", both.alias("both"), F.array_sort(F.array_except("m", "k")).alias("model_only"),
                       F.array_sort(F.array_except("k", "m")).alias("keyword_only"), jaccard.alias("jaccard"))


# Reference SQL (DuckDB dialect) stating the same results, used by the tests.
_SKILL_SET = f"list_distinct(list_filter(skills, lambda x: x IS NOT NULL AND NOT {X.sql_blank('x')}))"

WORK_TYPE_SHARE_SQL = """
SELECT country, category, work_type, CAST(count(*) AS BIGINT) AS postings,
       count(*) / sum(count(*)) OVER (PARTITION BY country, category) * 100 AS pct
FROM silver_postings WHERE category IS NOT NULL GROUP BY country, category, work_type
"""

ROLE_TYPE_DISTRIBUTION_SQL = """
SELECT country, role_type, CAST(count(*) AS BIGINT) AS postings,
       count(*) / sum(count(*)) OVER (PARTITION BY country) * 100 AS pct,
       CAST(count(*) FILTER (WHERE skills_source = 'llm') AS BIGINT) AS llm_postings
FROM silver_postings GROUP BY country, role_type
"""

SKILLS_SOURCE_MIX_SQL = """
SELECT CAST(timezone('UTC', transformed_at) AS DATE) AS transform_date, skills_source,
       CAST(count(*) AS BIGINT) AS postings, avg(len(skills)) AS avg_skills,
       CAST(count(*) FILTER (WHERE len(skills) = 0) AS BIGINT) AS empty_skills
FROM silver_postings GROUP BY ALL
"""

TOP_HIRING_COMPANIES_SQL = """
WITH rows AS (SELECT * FROM bronze_postings WHERE category IS NOT NULL),
totals AS (SELECT country, category, count(*) AS n FROM rows GROUP BY ALL),
counts AS (SELECT country, category, company, count(*) AS postings FROM rows
           WHERE company IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY country, category ORDER BY postings DESC, company) AS rank
           FROM counts)
SELECT country, category, CAST(rank AS INTEGER) AS rank, company, CAST(postings AS BIGINT) AS postings,
       postings / n * 100 AS share_pct
FROM ranked JOIN totals USING (country, category) WHERE rank <= 10
"""

LOCATION_DEMAND_SQL = """
SELECT country, location, CAST(count(*) AS BIGINT) AS postings, CAST(count(DISTINCT company) AS BIGINT) AS companies,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM bronze_postings GROUP BY ALL
"""

INGEST_LAG_HISTOGRAM_SQL = f"""
SELECT country, category,
       CAST(CAST(timezone('UTC', ingested_at) AS DATE) - {X.sql_created_date('created')} AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS postings
FROM bronze_postings GROUP BY ALL
"""

_NORM = "regexp_replace(regexp_replace(lower({c}), '{s}+', ' ', 'g'), '^ +| +$', '', 'g')"

REPOST_MEMBERS_SQL = f"""
WITH n AS (SELECT job_id, ingested_at,
                  {_NORM.format(c='title', s=X.SQL_SPACE)} AS title_norm,
                  {_NORM.format(c='company', s=X.SQL_SPACE)} AS company_norm,
                  {_NORM.format(c='location', s=X.SQL_SPACE)} AS location_norm
           FROM bronze_postings)
SELECT job_id, title_norm, company_norm, location_norm, CAST(count(*) OVER g AS BIGINT) AS postings,
       min(ingested_at) OVER g AS first_ingested_at, max(ingested_at) OVER g AS last_ingested_at
FROM n WHERE title_norm <> '' AND company_norm <> '' AND location_norm <> ''
WINDOW g AS (PARTITION BY title_norm, company_norm, location_norm)
QUALIFY count(*) OVER g >= 2
"""

SALARY_ANOMALIES_SQL = """
SELECT job_id, rule, salary_min, salary_max, country FROM (
  SELECT *, unnest(list_filter([
    CASE WHEN salary_min IS NOT NULL AND salary_max IS NULL THEN 'only_min' END,
    CASE WHEN salary_min IS NULL AND salary_max IS NOT NULL THEN 'only_max' END,
    CASE WHEN salary_min > salary_max THEN 'inverted' END,
    CASE WHEN salary_min = 0 OR salary_max = 0 THEN 'zero' END,
    CASE WHEN salary_min > 0 AND salary_min < 500 AND salary_max > 0 AND salary_max < 500 THEN 'hourly_like' END
  ], lambda r: r IS NOT NULL)) AS rule FROM bronze_postings)
"""

WEEKLY_SKILL_TREND_SQL = f"""
WITH rows AS (SELECT country, CAST(date_trunc('week', created) AS DATE) AS week_start, {_SKILL_SET} AS s
              FROM silver_postings WHERE created IS NOT NULL),
totals AS (SELECT week_start, country, count(*) AS week_postings FROM rows GROUP BY ALL),
counts AS (SELECT week_start, country, u.skill, count(*) AS postings FROM rows, unnest(s) AS u(skill) GROUP BY ALL)
SELECT week_start, country, skill, CAST(postings AS BIGINT) AS postings, CAST(week_postings AS BIGINT) AS week_postings
FROM counts JOIN totals USING (week_start, country)
"""

SALARY_BY_SKILL_SQL = f"""
WITH rows AS (SELECT country, category, salary_is_predicted, (salary_min + salary_max) / 2 AS midpoint,
                     {_SKILL_SET} AS s
              FROM silver_postings
              WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL AND category IS NOT NULL)
SELECT u.skill, country, category, CAST(count(*) AS BIGINT) AS postings,
       CAST(count(*) FILTER (WHERE salary_is_predicted) AS BIGINT) AS predicted, avg(midpoint) AS avg_midpoint
FROM rows, unnest(s) AS u(skill) GROUP BY ALL
"""

SKILL_COOCCURRENCE_SQL = f"""
WITH sets AS (SELECT country, {_SKILL_SET} AS s FROM silver_postings),
singles AS (SELECT country, u.skill, count(*) AS n FROM sets, unnest(s) AS u(skill) GROUP BY ALL),
pairs AS (SELECT country, a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
          FROM sets, unnest(s) AS a(skill), unnest(s) AS b(skill) WHERE a.skill < b.skill GROUP BY ALL)
SELECT p.country, p.skill_a, p.skill_b, CAST(p.postings AS BIGINT) AS postings,
       CAST(x.n AS BIGINT) AS postings_a, CAST(y.n AS BIGINT) AS postings_b
FROM pairs p JOIN singles x ON x.country = p.country AND x.skill = p.skill_a
JOIN singles y ON y.country = p.country AND y.skill = p.skill_b
"""

UNSEEN_SKILLS_SQL = (
    f"""
WITH rows AS (SELECT country, transformed_at, {_SKILL_SET} AS s FROM silver_postings WHERE skills_source = 'llm')
SELECT u.skill, country, CAST(count(*) AS BIGINT) AS postings, min(transformed_at) AS first_seen
FROM rows, unnest(s) AS u(skill)
WHERE lower(u.skill) NOT IN ("""
    + ", ".join("'" + n.replace("'", "''") + "'" for n in known_skill_names())
    + """)
GROUP BY ALL
""")

_GROUPS_ASKED = " UNION ALL ".join(
    f"SELECT *, '{group}' AS skill_group, list_has_any(names, [{', '.join(repr(term.lower()) for term in terms)}]) AS asked FROM rows"
    for group, terms in skill_groups().items())

SKILL_GROUPS_BY_INDUSTRY_SQL = f"""
WITH rows AS (SELECT CAST(date_trunc('month', timezone('UTC', transformed_at)) AS DATE) AS month, country, category,
                     list_transform(c.skills, lambda s: lower(s)) AS names
              FROM silver_postings JOIN ({CANONICALIZE_SKILLS_SQL}) c USING (job_id) WHERE category IS NOT NULL)
SELECT month, country, category, skill_group, CAST(count(*) FILTER (WHERE asked) AS BIGINT) AS postings,
       CAST(count(*) AS BIGINT) AS total_postings, count(*) FILTER (WHERE asked) / count(*) * 100 AS pct_of_postings
FROM ({_GROUPS_ASKED}) GROUP BY ALL
"""
