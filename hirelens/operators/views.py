"""Serving queries over the stored snapshot tables: series, latest figures, top-k, growth.

The newest date is always taken per segment. Segment keys are few and the
snapshot tables keep a fixed size, but every plan still aggregates before it
joins or windows, and top-k uses ``row_number`` under a limit filter so Spark
applies a partial group limit before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.vocabulary import DEFAULT_ROLE

TOP_K = 15


def newest_rows(snapshots: DataFrame, keys) -> DataFrame:
    """Rows of each segment's newest snapshot_date (an aggregate joined back, not a window)."""
    newest = snapshots.groupBy(*keys).agg(F.max("snapshot_date").alias("snapshot_date"))
    return snapshots.join(newest, [*keys, "snapshot_date"], "left_semi")


def top_skills(snapshots: DataFrame, segment: str, k: int = TOP_K) -> DataFrame:
    """Top ``k`` skills by share in each (country, segment)'s newest snapshot; ties by skill."""
    rows = newest_rows(snapshots, ["country", segment])
    order = Window.partitionBy("country", segment).orderBy(F.col("pct_of_postings").desc(), F.col("skill").asc())
    ranked = rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("country", segment, "snapshot_date", "rank", "skill", "pct_of_postings",
                         "skill_posting_count", "total_postings")


def sample_quality(role_skills: DataFrame, min_postings: int = 10, min_top_pct: float = 5.0) -> DataFrame:
    """Flag role segments with a small sample or a weak best skill in their newest top-k."""
    top = top_skills(role_skills, "role_type")
    agg = top.groupBy("country", "role_type").agg(
        F.max("snapshot_date").alias("snapshot_date"),
        F.min_by("total_postings", "rank").alias("total_postings"),
        F.max("pct_of_postings").alias("top_pct"),
    )
    return agg.select("country", "role_type", "snapshot_date", "total_postings", "top_pct",
                      (F.col("total_postings") < min_postings).alias("small_sample"),
                      (F.col("top_pct") < min_top_pct).alias("low_coverage"))


def dimension_values(demand: DataFrame, role_skills: DataFrame) -> DataFrame:
    """Selectable countries, categories and roles in code-point order, with each default."""
    values = (
        demand.select(F.lit("country").alias("dimension"), F.col("country").alias("value"))
        .unionByName(demand.select(F.lit("category").alias("dimension"), F.col("category").alias("value")))
        .unionByName(role_skills.select(F.lit("role_type").alias("dimension"), F.col("role_type").alias("value")))
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    order = Window.partitionBy("dimension").orderBy("value")
    ranked = values.withColumn("position", F.row_number().over(order))
    has_default_role = F.max(F.when((F.col("dimension") == "role_type") & (F.col("value") == DEFAULT_ROLE), 1)
                             ).over(Window.partitionBy("dimension"))
    is_default = F.when(F.col("dimension") == "role_type",
                        F.when(has_default_role.isNotNull(), F.col("value") == DEFAULT_ROLE)
                        .otherwise(F.col("position") == 1)).otherwise(F.col("position") == 1)
    return ranked.select("dimension", "value", "position", is_default.alias("is_default"))


def _sequenced(rows: DataFrame, columns) -> DataFrame:
    order = Window.partitionBy("country", "category").orderBy("snapshot_date")
    return rows.select(*columns, F.row_number().over(order).alias("seq"))


def new_postings_series(demand: DataFrame) -> DataFrame:
    return _sequenced(demand, ["country", "category", "snapshot_date", "new_postings_today"])


def salary_series(salary: DataFrame) -> DataFrame:
    return _sequenced(salary, ["country", "category", "snapshot_date", "avg_midpoint", "total_salary_postings"])


def latest_segment_snapshot(demand: DataFrame, salary: DataFrame) -> DataFrame:
    """Each segment's newest demand row and, separately dated, its newest salary row."""
    keys = ["category", "country"]
    d = newest_rows(demand, keys).select(*keys, F.col("snapshot_date").alias("latest_date"),
                                         "total_postings", "new_postings_today")
    s = newest_rows(salary, keys).select(*keys, F.col("snapshot_date").alias("salary_date"),
                                         "avg_midpoint", "total_salary_postings")
    return d.join(s, keys, "left").select(*keys, "latest_date", "total_postings", "new_postings_today",
                                          "salary_date", "avg_midpoint", "total_salary_postings")


def slice_segment(demand: DataFrame, salary: DataFrame, skills: DataFrame, role_skills: DataFrame,
                  country: str = None, category: str = None, role_type: str = None) -> DataFrame:
    """Both trend lines and both top-skill charts of one country, category and role, one row per point.

    A choice that is left out takes the default of :func:`dimension_values`.
    The choices filter the snapshot tables at the scan, before any ranking;
    a choice without data gives an empty panel.
    """
    chosen = {"country": country, "category": category, "role_type": role_type}
    if None in chosen.values():
        defaults = dimension_values(demand, role_skills).filter("is_default").select("dimension", "value").collect()
        chosen = {name: dict(defaults).get(name) if value is None else value for name, value in chosen.items()}

    def sliced(snapshots, *names):
        for name in names:
            snapshots = snapshots.filter(F.col(name) == F.lit(chosen[name]))
        return snapshots

    def panel(name, rows, position, value, skill=None, sample_size=None):
        return rows.select(
            F.lit(name).alias("panel"), F.col(position).cast("int").alias("position"), "snapshot_date",
            (F.col(skill) if skill else F.lit(None).cast("string")).alias("skill"), F.col(value).cast("double").alias("value"),
            (F.col(sample_size) if sample_size else F.lit(None).cast("long")).alias("sample_size"))

    top = ("rank", "pct_of_postings", "skill", "total_postings")
    return (
        panel("new_postings", new_postings_series(sliced(demand, "country", "category")), "seq", "new_postings_today")
        .unionByName(panel("salary", salary_series(sliced(salary, "country", "category")), "seq", "avg_midpoint"))
        .unionByName(panel("category_skills", top_skills(sliced(skills, "country", "category"), "category"), *top))
        .unionByName(panel("role_skills", top_skills(sliced(role_skills, "country", "role_type"), "role_type"), *top))
    )


def skill_growth(skills: DataFrame, segment: str = "category") -> DataFrame:
    """Change in share since the previous stored snapshot of the same skill and segment."""
    w = Window.partitionBy("skill", "country", segment).orderBy("snapshot_date")
    prev_date = F.lag("snapshot_date").over(w)
    prev_pct = F.lag("pct_of_postings").over(w)
    return skills.select(
        "snapshot_date", "skill", "country", segment, "pct_of_postings",
        prev_date.alias("prev_date"), prev_pct.alias("prev_pct"),
    ).select("*", (F.col("pct_of_postings") - F.col("prev_pct")).alias("delta_pct"),
             F.datediff("snapshot_date", "prev_date").alias("days"))


def demand_growth(demand: DataFrame) -> DataFrame:
    """Growth since the previous stored snapshot and the total a week earlier."""
    seg = Window.partitionBy("category", "country")
    w = seg.orderBy("snapshot_date")
    week = seg.orderBy("day").rangeBetween(Window.unboundedPreceding, -7)
    rows = demand.select("snapshot_date", "category", "country", "total_postings",
                         F.unix_date("snapshot_date").alias("day"))
    return rows.select(
        "snapshot_date", "category", "country", "total_postings",
        F.lag("snapshot_date").over(w).alias("prev_date"),
        F.lag("total_postings").over(w).alias("prev_total"),
        F.last("total_postings").over(week).alias("week_ago_total"),
    ).select("snapshot_date", "category", "country", "total_postings", "prev_date", "prev_total",
             (F.col("total_postings") - F.col("prev_total")).alias("growth"),
             F.datediff("snapshot_date", "prev_date").alias("days"), "week_ago_total")


def salary_country_comparison(salary: DataFrame) -> DataFrame:
    """US and Canadian means side by side per category and date, in local currencies."""
    us, ca = F.col("country") == "us", F.col("country") == "ca"
    both = salary.groupBy("snapshot_date", "category").agg(
        F.max(F.when(us, F.col("avg_midpoint"))).alias("us_avg_midpoint"),
        F.max(F.when(ca, F.col("avg_midpoint"))).alias("ca_avg_midpoint"),
        F.max(F.when(us, F.col("total_salary_postings"))).alias("us_postings"),
        F.max(F.when(ca, F.col("total_salary_postings"))).alias("ca_postings"),
        F.count_if(us).alias("n_us"), F.count_if(ca).alias("n_ca"),
    ).filter((F.col("n_us") > 0) & (F.col("n_ca") > 0))
    ratio = F.when(F.col("ca_avg_midpoint") != 0, F.col("us_avg_midpoint") / F.col("ca_avg_midpoint"))
    return both.select("snapshot_date", "category", "us_avg_midpoint", "ca_avg_midpoint", "us_postings",
                       "ca_postings", ratio.alias("ratio"))


def cross_industry_skills(skills: DataFrame) -> DataFrame:
    """Per skill and country at the table's newest date: categories it appears in and its share range."""
    newest = skills.agg(F.max("snapshot_date").alias("snapshot_date"))
    rows = skills.join(newest, "snapshot_date", "left_semi")
    return rows.groupBy("skill", "country").agg(
        F.count_distinct("category").alias("category_count"),
        F.sort_array(F.collect_set("category")).alias("categories"),
        F.min("pct_of_postings").alias("min_pct"),
        F.max("pct_of_postings").alias("max_pct"),
    )


# Reference SQL (DuckDB dialect) stating the same results, used by the tests.

def top_skills_sql(table: str, segment: str) -> str:
    return f"""
WITH newest AS (SELECT country, {segment}, max(snapshot_date) AS snapshot_date FROM {table} AS s GROUP BY ALL),
ranked AS (SELECT t.*, row_number() OVER (PARTITION BY t.country, t.{segment}
                 ORDER BY t.pct_of_postings DESC, t.skill ASC) AS rank
           FROM {table} AS t JOIN newest USING (country, {segment}, snapshot_date))
SELECT country, {segment}, snapshot_date, CAST(rank AS INTEGER) AS rank, skill, pct_of_postings,
       skill_posting_count, total_postings
FROM ranked WHERE rank <= 15
"""


TOP_SKILLS_BY_CATEGORY_SQL = top_skills_sql("skill_snapshots", "category")
TOP_SKILLS_BY_ROLE_SQL = top_skills_sql("role_skill_snapshots", "role_type")

SAMPLE_QUALITY_SQL = f"""
WITH top AS ({TOP_SKILLS_BY_ROLE_SQL})
SELECT country, role_type, max(snapshot_date) AS snapshot_date, arg_min(total_postings, rank) AS total_postings,
       max(pct_of_postings) AS top_pct, arg_min(total_postings, rank) < 10 AS small_sample,
       max(pct_of_postings) < 5 AS low_coverage
FROM top GROUP BY ALL
"""

DIMENSION_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT 'country' AS dimension, country AS value FROM demand_snapshots
  UNION SELECT DISTINCT 'category', category FROM demand_snapshots
  UNION SELECT DISTINCT 'role_type', role_type FROM role_skill_snapshots),
r AS (SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position,
             bool_or(value = 'data_engineering') OVER (PARTITION BY dimension) AS has_de
      FROM v WHERE value IS NOT NULL)
SELECT dimension, value, position,
       CASE WHEN dimension = 'role_type' AND has_de THEN value = 'data_engineering' ELSE position = 1 END AS is_default
FROM r
"""

NEW_POSTINGS_SERIES_SQL = """
SELECT country, category, snapshot_date, new_postings_today,
       CAST(row_number() OVER (PARTITION BY country, category ORDER BY snapshot_date) AS INTEGER) AS seq
FROM demand_snapshots
"""

SALARY_SERIES_SQL = """
SELECT country, category, snapshot_date, avg_midpoint, total_salary_postings,
       CAST(row_number() OVER (PARTITION BY country, category ORDER BY snapshot_date) AS INTEGER) AS seq
FROM salary_snapshots
"""

LATEST_SEGMENT_SNAPSHOT_SQL = """
WITH d AS (SELECT * FROM demand_snapshots
           QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY category, country)),
s AS (SELECT * FROM salary_snapshots
      QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY category, country))
SELECT d.category, d.country, d.snapshot_date AS latest_date, d.total_postings, d.new_postings_today,
       s.snapshot_date AS salary_date, s.avg_midpoint, s.total_salary_postings
FROM d LEFT JOIN s USING (category, country)
"""

SKILL_GROWTH_SQL = """
SELECT snapshot_date, skill, country, category, pct_of_postings,
       lag(snapshot_date) OVER w AS prev_date, lag(pct_of_postings) OVER w AS prev_pct,
       pct_of_postings - lag(pct_of_postings) OVER w AS delta_pct,
       CAST(snapshot_date - lag(snapshot_date) OVER w AS INTEGER) AS days
FROM skill_snapshots
WINDOW w AS (PARTITION BY skill, country, category ORDER BY snapshot_date)
"""

DEMAND_GROWTH_SQL = """
SELECT d.snapshot_date, d.category, d.country, d.total_postings,
       lag(d.snapshot_date) OVER w AS prev_date, lag(d.total_postings) OVER w AS prev_total,
       d.total_postings - lag(d.total_postings) OVER w AS growth,
       CAST(d.snapshot_date - lag(d.snapshot_date) OVER w AS INTEGER) AS days,
       (SELECT arg_max(e.total_postings, e.snapshot_date) FROM demand_snapshots e
        WHERE e.category = d.category AND e.country = d.country
          AND e.snapshot_date <= d.snapshot_date - INTERVAL 7 DAY) AS week_ago_total
FROM demand_snapshots d
WINDOW w AS (PARTITION BY d.category, d.country ORDER BY d.snapshot_date)
"""

SALARY_COUNTRY_COMPARISON_SQL = """
SELECT u.snapshot_date, u.category, u.avg_midpoint AS us_avg_midpoint, c.avg_midpoint AS ca_avg_midpoint,
       u.total_salary_postings AS us_postings, c.total_salary_postings AS ca_postings,
       CASE WHEN c.avg_midpoint <> 0 THEN u.avg_midpoint / c.avg_midpoint END AS ratio
FROM salary_snapshots u JOIN salary_snapshots c USING (snapshot_date, category)
WHERE u.country = 'us' AND c.country = 'ca'
"""

CROSS_INDUSTRY_SKILLS_SQL = """
SELECT skill, country, CAST(count(DISTINCT category) AS BIGINT) AS category_count,
       list_sort(list_distinct(list(category))) AS categories, min(pct_of_postings) AS min_pct,
       max(pct_of_postings) AS max_pct
FROM skill_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM skill_snapshots)
GROUP BY ALL
"""

# The default choices: the first country and category, and the default role.
SLICE_SEGMENT_SQL = f"""
WITH d AS ({DIMENSION_VALUES_SQL}),
c AS (SELECT max(value) FILTER (dimension = 'country') AS country, max(value) FILTER (dimension = 'category') AS category,
             max(value) FILTER (dimension = 'role_type') AS role_type FROM d WHERE is_default)
SELECT 'new_postings' AS panel, seq AS position, snapshot_date, NULL AS skill, CAST(new_postings_today AS DOUBLE) AS value,
       NULL AS sample_size FROM ({NEW_POSTINGS_SERIES_SQL}) JOIN c USING (country, category)
UNION ALL SELECT 'salary', seq, snapshot_date, NULL, avg_midpoint, NULL FROM ({SALARY_SERIES_SQL}) JOIN c USING (country, category)
UNION ALL SELECT 'category_skills', rank, snapshot_date, skill, pct_of_postings, total_postings
FROM ({TOP_SKILLS_BY_CATEGORY_SQL}) JOIN c USING (country, category)
UNION ALL SELECT 'role_skills', rank, snapshot_date, skill, pct_of_postings, total_postings
FROM ({TOP_SKILLS_BY_ROLE_SQL}) JOIN c USING (country, role_type)
"""

SKILL_GROWTH_BY_ROLE_SQL = SKILL_GROWTH_SQL.replace("skill_snapshots", "role_skill_snapshots").replace("category", "role_type")
