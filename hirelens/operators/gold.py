"""Silver to gold: the four daily snapshots and the arrival counts behind them.

Every snapshot figure except new postings is cumulative over all of silver.
Plans are scan, partial aggregate, shuffle on the small segment keys, final
aggregate; denominators are aggregated before they are joined, so a hot
segment never lands in one task as raw rows.
"""

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.dates import as_date, as_utc_timestamp, at_utc_time, utc_date, utc_day_range, utc_midnight
from hirelens.vocabulary import TECH_ROLES

DEFAULT_SNAPSHOT_DATE = _dt.date(2026, 4, 30)
DEFAULT_AGGREGATED_AT = _dt.datetime(2026, 4, 30, 7, 0, tzinfo=_dt.timezone.utc)


def _stamp(snapshot_date, aggregated_at):
    return F.lit(as_date(snapshot_date)), F.lit(as_utc_timestamp(aggregated_at))


def daily_new_postings(bronze: DataFrame) -> DataFrame:
    """Bronze rows per UTC arrival day, category and country (NULL category is a group)."""
    return (
        bronze.groupBy(utc_date("ingested_at").alias("ingest_date"), "category", "country")
        .agg(F.count(F.lit(1)).alias("new_postings"))
    )


def new_postings_on(bronze: DataFrame, day) -> DataFrame:
    """Bronze arrivals on one UTC day per (category, country), NULL category excluded."""
    return (
        bronze.filter(utc_day_range("ingested_at", as_date(day)) & F.col("category").isNotNull())
        .groupBy("category", "country")
        .agg(F.count(F.lit(1)).alias("new_postings_today"))
    )


def segment_totals(silver: DataFrame, segment: str = "category") -> DataFrame:
    """Silver rows per (segment, country), NULL segment excluded."""
    return (
        silver.filter(F.col(segment).isNotNull())
        .groupBy(segment, "country")
        .agg(F.count(F.lit(1)).alias("total_postings"))
    )


def role_demand(silver: DataFrame, bronze: DataFrame, snapshot_date=DEFAULT_SNAPSHOT_DATE,
                aggregated_at=DEFAULT_AGGREGATED_AT) -> DataFrame:
    """Cumulative postings per segment plus that day's bronze arrivals (0 if none)."""
    d, at = _stamp(snapshot_date, aggregated_at)
    totals = segment_totals(silver)
    today = new_postings_on(bronze, snapshot_date)
    return totals.join(today, ["category", "country"], "left").select(
        d.alias("snapshot_date"), "category", "country", "total_postings", at.alias("aggregated_at"),
        F.coalesce(F.col("new_postings_today"), F.lit(0)).cast("long").alias("new_postings_today"),
    )


def salary_trend(silver: DataFrame, snapshot_date=DEFAULT_SNAPSHOT_DATE,
                 aggregated_at=DEFAULT_AGGREGATED_AT, segment: str = "category") -> DataFrame:
    """Mean salary bounds and midpoint over postings with both bounds, per ``segment`` and country."""
    d, at = _stamp(snapshot_date, aggregated_at)
    used = silver.filter(F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()
                         & F.col(segment).isNotNull())
    return used.groupBy(segment, "country").agg(
        F.count(F.lit(1)).alias("total_salary_postings"),
        F.count_if(F.coalesce(F.col("salary_is_predicted"), F.lit(False))).alias("posting_count_predicted"),
        F.avg((F.col("salary_min") + F.col("salary_max")) / 2).alias("avg_midpoint"),
        F.avg("salary_min").alias("avg_salary_min"),
        F.avg("salary_max").alias("avg_salary_max"),
    ).select(d.alias("snapshot_date"), segment, "country", "total_salary_postings",
             "posting_count_predicted", "avg_midpoint", "avg_salary_min", "avg_salary_max",
             at.alias("aggregated_at"))


def share_of_postings(counts: DataFrame, totals: DataFrame, keys) -> DataFrame:
    """Attach the segment denominator and the unrounded percentage ``n / total * 100``."""
    joined = counts.join(totals, keys, "left")
    pct = F.when(F.col("total_postings") > 0,
                 F.col("skill_posting_count") / F.col("total_postings") * F.lit(100.0)).otherwise(F.lit(0.0))
    return joined.withColumn("pct_of_postings", pct)


def skill_counts(silver: DataFrame, segment: str) -> DataFrame:
    """Skill elements per (skill, country, segment); NULL elements skipped, repeats counted."""
    return (
        silver.select(segment, "country", F.explode("skills").alias("skill"))
        .filter(F.col("skill").isNotNull())
        .groupBy("skill", "country", segment)
        .agg(F.count(F.lit(1)).alias("skill_posting_count"))
    )


def skill_frequency(silver: DataFrame, snapshot_date=DEFAULT_SNAPSHOT_DATE,
                    aggregated_at=DEFAULT_AGGREGATED_AT) -> DataFrame:
    """Postings mentioning each skill per segment and their share of the segment."""
    d, at = _stamp(snapshot_date, aggregated_at)
    rows = silver.filter(F.col("category").isNotNull())
    freq = share_of_postings(skill_counts(rows, "category"), segment_totals(rows), ["category", "country"])
    return freq.select(d.alias("snapshot_date"), "skill", "country", "category", "skill_posting_count",
                       "total_postings", "pct_of_postings", at.alias("aggregated_at"))


def role_skill_frequency(silver: DataFrame, snapshot_date=DEFAULT_SNAPSHOT_DATE,
                         aggregated_at=DEFAULT_AGGREGATED_AT, roles=None) -> DataFrame:
    """As :func:`skill_frequency` per technical role instead of category."""
    d, at = _stamp(snapshot_date, aggregated_at)
    rows = silver.filter(F.col("role_type").isin(list(roles or TECH_ROLES)))
    freq = share_of_postings(skill_counts(rows, "role_type"), segment_totals(rows, "role_type"),
                             ["role_type", "country"])
    return freq.select(d.alias("snapshot_date"), "skill", "country", "role_type", "skill_posting_count",
                       "total_postings", "pct_of_postings", at.alias("aggregated_at"))


DEFAULT_HISTORY_START = _dt.date(2026, 1, 5)
DEFAULT_HISTORY_END = _dt.date(2026, 4, 30)


def _carry_forward(changes: DataFrame, keys, value_cols, start: _dt.date, end: _dt.date) -> DataFrame:
    """Running totals per key, repeated on every day until the key's next change.

    ``changes`` holds per-key daily increments on column ``day``. The running
    sum is taken in day order; each value is then expanded over the days
    from its change to the day before the next one, clipped to [start, end].
    Output size equals the number of (key, day) rows reported.
    """
    w = Window.partitionBy(*keys).orderBy("day")
    running = changes.select(
        *keys, "day", *[F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in value_cols],
        F.lead("day").over(w).alias("next_day"))
    first = F.greatest(F.col("day"), F.lit(start))
    last = F.least(F.coalesce(F.date_sub("next_day", 1), F.lit(end)), F.lit(end))
    return (running.filter(first <= last)
            .select(*keys, *value_cols, F.explode(F.sequence(first, last)).alias("snapshot_date")))


def skill_frequency_history(silver: DataFrame, start=DEFAULT_HISTORY_START, end=DEFAULT_HISTORY_END) -> DataFrame:
    """Daily skill-frequency snapshots as they would have been built on each day.

    Day D counts the silver rows transformed on or before D. Instead of one
    job per day, per-day increments are aggregated once and carried forward
    with running sums, so the work is one pass over silver.
    """
    start, end = as_date(start), as_date(end)
    return _frequency_by_day(_held_by(silver, end), "category", start, end)


def _held_by(silver: DataFrame, end: _dt.date) -> DataFrame:
    """Silver rows transformed up to the end of ``end``, with their ``day``."""
    rows = silver.filter(F.col("transformed_at") < F.lit(utc_midnight(end + _dt.timedelta(days=1))))
    return rows.withColumn("day", utc_date("transformed_at"))


def _totals_by_day(rows: DataFrame, segment: str, start: _dt.date, end: _dt.date) -> DataFrame:
    changes = (rows.filter(F.col(segment).isNotNull()).groupBy(segment, "country", "day")
               .agg(F.count(F.lit(1)).alias("total_postings")))
    return _carry_forward(changes, [segment, "country"], ["total_postings"], start, end)


def _frequency_by_day(rows: DataFrame, segment: str, start: _dt.date, end: _dt.date) -> DataFrame:
    changes = (rows.filter(F.col(segment).isNotNull())
               .select("day", segment, "country", F.explode("skills").alias("skill"))
               .filter(F.col("skill").isNotNull())
               .groupBy("skill", "country", segment, "day")
               .agg(F.count(F.lit(1)).alias("skill_posting_count")))
    skills = _carry_forward(changes, ["skill", "country", segment], ["skill_posting_count"], start, end)
    return skills.join(_totals_by_day(rows, segment, start, end), ["snapshot_date", segment, "country"]).select(
        "snapshot_date", "skill", "country", segment,
        F.col("skill_posting_count").cast("long").alias("skill_posting_count"),
        F.col("total_postings").cast("long").alias("total_postings"),
        (F.col("skill_posting_count") / F.col("total_postings") * F.lit(100.0)).alias("pct_of_postings"),
        at_utc_time("snapshot_date", 7).alias("aggregated_at"))


def snapshots_of_days(silver: DataFrame, bronze: DataFrame, days) -> dict:
    """The four snapshots of several past days, as each day's own run would have built them.

    All days come from the same sums per transform day, so the work is that of one run,
    however many days there are.
    """
    start, end = min(days), max(days)
    rows = _held_by(silver, end)
    wanted = F.col("snapshot_date").isin(list(days))
    at = at_utc_time("snapshot_date", 7).alias("aggregated_at")
    arrived = daily_new_postings(bronze.filter(
        (F.col("ingested_at") >= F.lit(utc_midnight(start))) & (F.col("ingested_at") < F.lit(utc_midnight(end + _dt.timedelta(days=1))))))
    demand = (
        _totals_by_day(rows, "category", start, end).filter(wanted)
        .join(arrived.withColumnRenamed("ingest_date", "snapshot_date"), ["snapshot_date", "category", "country"], "left")
        .select("snapshot_date", "category", "country", F.col("total_postings").cast("long").alias("total_postings"), at,
                F.coalesce("new_postings", F.lit(0)).cast("long").alias("new_postings_today")))
    paid = rows.filter(F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull() & F.col("category").isNotNull())
    sums = paid.groupBy("category", "country", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce("salary_is_predicted", F.lit(False))).alias("predicted"),
        F.sum("salary_min").alias("low"), F.sum("salary_max").alias("high"))
    salary = (
        _carry_forward(sums, ["category", "country"], ["n", "predicted", "low", "high"], start, end).filter(wanted)
        .select("snapshot_date", "category", "country", F.col("n").cast("long").alias("total_salary_postings"),
                F.col("predicted").cast("long").alias("posting_count_predicted"),
                ((F.col("low") + F.col("high")) / 2 / F.col("n")).alias("avg_midpoint"),
                (F.col("low") / F.col("n")).alias("avg_salary_min"), (F.col("high") / F.col("n")).alias("avg_salary_max"), at))
    technical = rows.filter(F.col("role_type").isin(TECH_ROLES))
    return {
        "demand_snapshots": demand,
        "salary_snapshots": salary,
        "skill_snapshots": _frequency_by_day(rows, "category", start, end).filter(wanted),
        "role_skill_snapshots": _frequency_by_day(technical, "role_type", start, end).filter(wanted),
    }


# Reference SQL (DuckDB dialect) stating the same results, used by the tests.
_UTC_DAY = "CAST(timezone('UTC', {c}) AS DATE)"

DAILY_NEW_POSTINGS_SQL = f"""
SELECT {_UTC_DAY.format(c='ingested_at')} AS ingest_date, category, country, CAST(count(*) AS BIGINT) AS new_postings
FROM bronze_postings GROUP BY ALL
"""

ROLE_DEMAND_SQL = f"""
WITH totals AS (
  SELECT category, country, count(*) AS total_postings FROM silver_postings
  WHERE category IS NOT NULL GROUP BY ALL),
today AS (
  SELECT category, country, count(*) AS n FROM bronze_postings
  WHERE category IS NOT NULL AND {_UTC_DAY.format(c='ingested_at')} = DATE '2026-04-30' GROUP BY ALL)
SELECT DATE '2026-04-30' AS snapshot_date, t.category, t.country, CAST(t.total_postings AS BIGINT) AS total_postings,
       TIMESTAMPTZ '2026-04-30 07:00:00+00' AS aggregated_at, CAST(coalesce(d.n, 0) AS BIGINT) AS new_postings_today
FROM totals t LEFT JOIN today d USING (category, country)
"""

SALARY_TREND_SQL = """
SELECT DATE '2026-04-30' AS snapshot_date, category, country,
       CAST(count(*) AS BIGINT) AS total_salary_postings,
       CAST(count(*) FILTER (WHERE salary_is_predicted) AS BIGINT) AS posting_count_predicted,
       avg((salary_min + salary_max) / 2) AS avg_midpoint, avg(salary_min) AS avg_salary_min,
       avg(salary_max) AS avg_salary_max, TIMESTAMPTZ '2026-04-30 07:00:00+00' AS aggregated_at
FROM silver_postings
WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL AND category IS NOT NULL
GROUP BY ALL
"""

SKILL_FREQUENCY_SQL = """
WITH rows AS (SELECT * FROM silver_postings WHERE category IS NOT NULL),
totals AS (SELECT category, country, count(*) AS total_postings FROM rows GROUP BY ALL),
counts AS (SELECT s.skill, country, category, count(*) AS n
           FROM rows, unnest(skills) AS s(skill) WHERE s.skill IS NOT NULL GROUP BY ALL)
SELECT DATE '2026-04-30' AS snapshot_date, c.skill, c.country, c.category,
       CAST(c.n AS BIGINT) AS skill_posting_count, CAST(t.total_postings AS BIGINT) AS total_postings,
       (c.n / t.total_postings) * 100 AS pct_of_postings, TIMESTAMPTZ '2026-04-30 07:00:00+00' AS aggregated_at
FROM counts c JOIN totals t USING (category, country)
"""

ROLE_SKILL_FREQUENCY_SQL = """
WITH rows AS (SELECT * FROM silver_postings WHERE role_type IN ('data_engineering', 'data_science',
  'ml_engineering', 'data_analytics', 'software_engineering', 'devops', 'security_engineering',
  'mobile_engineering')),
totals AS (SELECT role_type, country, count(*) AS total_postings FROM rows GROUP BY ALL),
counts AS (SELECT s.skill, country, role_type, count(*) AS n
           FROM rows, unnest(skills) AS s(skill) WHERE s.skill IS NOT NULL GROUP BY ALL)
SELECT DATE '2026-04-30' AS snapshot_date, c.skill, c.country, c.role_type,
       CAST(c.n AS BIGINT) AS skill_posting_count, CAST(t.total_postings AS BIGINT) AS total_postings,
       (c.n / t.total_postings) * 100 AS pct_of_postings, TIMESTAMPTZ '2026-04-30 07:00:00+00' AS aggregated_at
FROM counts c JOIN totals t USING (role_type, country)
"""

SKILL_FREQUENCY_HISTORY_SQL = f"""
WITH rows AS (SELECT *, {_UTC_DAY.format(c='transformed_at')} AS day FROM silver_postings WHERE category IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS snapshot_date
         FROM generate_series(DATE '2026-01-05', DATE '2026-04-30', INTERVAL 1 DAY) g(d)),
totals AS (SELECT snapshot_date, category, country, count(*) AS total_postings
           FROM days JOIN rows ON rows.day <= days.snapshot_date GROUP BY ALL),
counts AS (SELECT snapshot_date, s.skill, country, category, count(*) AS n
           FROM days JOIN rows ON rows.day <= days.snapshot_date, unnest(rows.skills) AS s(skill)
           WHERE s.skill IS NOT NULL GROUP BY ALL)
SELECT c.snapshot_date, c.skill, c.country, c.category, CAST(c.n AS BIGINT) AS skill_posting_count,
       CAST(t.total_postings AS BIGINT) AS total_postings, (c.n / t.total_postings) * 100 AS pct_of_postings,
       CAST(c.snapshot_date AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 7 HOUR AS aggregated_at
FROM counts c JOIN totals t USING (snapshot_date, category, country)
"""

STREAMED_SKILL_COUNTS_SQL = """
SELECT skill, country, category, skill_posting_count, total_postings, pct_of_postings
FROM (""" + SKILL_FREQUENCY_SQL + """)
"""

ROLE_SALARY_SQL = SALARY_TREND_SQL.replace("category", "role_type")
