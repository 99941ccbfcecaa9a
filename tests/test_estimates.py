"""Approximate and learned queries against exact answers and held-out rows."""

import collections
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens import commands
from hirelens.operators import analytics, learn, pay
from hirelens.operators.silver import canonicalize_skills
from hirelens.schemas import SILVER_POSTINGS
from hirelens.sources.tables import read_table


def test_salary_quantiles_within_rank_error(spark, data_root):
    silver = read_table(spark, f"{data_root}/sf0.01", "silver_postings")
    got = {(r.country, r.category): r for r in analytics.salary_quantiles(silver).collect()}
    mids = {}
    for r in silver.filter("salary_min IS NOT NULL AND salary_max IS NOT NULL AND category IS NOT NULL").collect():
        mids.setdefault((r.country, r.category), []).append((r.salary_min + r.salary_max) / 2)
    assert set(got) == set(mids)
    for key, values in mids.items():
        n = len(values)
        assert got[key].postings == n
        for q, v in [(0.25, got[key].p25), (0.5, got[key].p50), (0.75, got[key].p75)]:
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_distinct_companies_within_five_percent(spark, data_root):
    bronze = read_table(spark, f"{data_root}/sf0.01", "bronze_postings")
    got = analytics.distinct_companies_approx(bronze)
    month = F.trunc(F.to_date(F.col("ingested_at")), "month")
    exact = bronze.groupBy("country", "category", month.alias("month")).agg(
        F.count_distinct("company").alias("exact"), F.count(F.lit(1)).alias("n"))
    e = exact.select([F.col(c).alias(f"e_{c}") for c in exact.columns])
    cond = [got[c].eqNullSafe(e[f"e_{c}"]) for c in ["country", "category", "month"]]
    rows = got.join(e, cond, "full").withColumnRenamed("e_exact", "exact").withColumnRenamed("e_n", "n").collect()
    for r in rows:
        assert r.postings == r.n
        assert abs(r.companies - r.exact) <= 0.05 * r.exact


def _shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else None


def test_role_classifier_beats_majority_on_held_out_rows(spark, data_root):
    silver = read_table(spark, f"{data_root}/sf0.01", "silver_postings")
    labelled = silver.filter(F.col("role_type").isNotNull()).withColumn("held", learn.holdout_flag())
    model = learn.train_role_classifier(labelled.filter(~F.col("held")))
    held = labelled.filter(F.col("held"))
    pred = learn.predict_roles(model, held).join(held.select("job_id", F.col("role_type").alias("truth")), "job_id")
    accuracy = pred.select(F.avg((F.col("role_type") == F.col("truth")).cast("double"))).first()[0]
    majority = held.groupBy("role_type").count().agg(F.max("count")).first()[0] / held.count()
    assert accuracy >= majority + 0.2


def test_training_rows_are_spread_over_bounded_partitions(spark, data_root, monkeypatch):
    silver = read_table(spark, f"{data_root}/sf0.01", "silver_postings")
    monkeypatch.setattr(learn, "ROWS_PER_PARTITION", 200, raising=False)
    monkeypatch.setattr(learn, "_fitted", lambda pipeline, rows: rows)
    for rows in (learn.train_role_classifier(silver), learn.train_salary_model(learn.salary_training_rows(silver))):
        sizes = [row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) > 1000 and max(sizes) <= 300


def test_role_classifier_labels_every_pending_posting(spark, data_root):
    tables = f"{data_root}/sf0.001"
    out = commands.role_type_classifier(spark, tables)
    silver = read_table(spark, tables, "silver_postings")
    bronze = read_table(spark, tables, "bronze_postings")
    pending = silver.filter(F.col("role_type").isNull()).count() + bronze.join(
        silver.select("job_id"), "job_id", "left_anti").count()
    assert out.count() == pending == out.select("job_id").distinct().count()
    assert out.filter(F.col("role_type").isNull()).count() == 0


def test_salary_estimate_beats_segment_means(spark, data_root):
    silver = read_table(spark, f"{data_root}/sf0.01", "silver_postings")
    training = learn.salary_training_rows(silver).withColumn("held", learn.holdout_flag())
    model = learn.train_salary_model(training.filter(~F.col("held")))
    held = training.filter(F.col("held"))
    pred = learn.predict_salaries(model, held).join(held.select("job_id", "midpoint", "country", "category"), "job_id")
    mae = pred.select(F.avg(F.abs(F.col("estimated_midpoint") - F.col("midpoint")))).first()[0]
    means = training.filter(~F.col("held")).groupBy("country", "category").agg(F.avg("midpoint").alias("mu"))
    base = held.join(means, ["country", "category"]).select(F.avg(F.abs(F.col("mu") - F.col("midpoint")))).first()[0]
    assert mae <= 0.9 * base
    out = learn.salary_estimate(silver)
    assert out.filter(F.col("estimated_midpoint") <= 0).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_pay_effects_solve_the_regression(spark, data_root, dataset):
    silver = spark.read.schema(SILVER_POSTINGS).parquet(f"{data_root}/{dataset}/silver_postings.parquet")
    names = {row.job_id: row.skills for row in canonicalize_skills(silver).collect()}
    found = {(row.country, row.skill): row for row in pay.skill_pay_effect(silver).collect()}
    seen = 0
    for country in ("us", "ca"):
        rows = [row for row in silver.filter(F.col("country") == country).collect()
                if row.category is not None and min(row.salary_min or 0, row.salary_max or 0) >= 1000]
        sets = [{name.lower() for name in names[row.job_id] or [] if name and name.strip()} for row in rows]
        levels = sorted({(row.category, row.role_type) for row in rows}, key=str)
        skills = sorted(set().union(*sets))
        place = {term: at for at, term in enumerate([*skills, *levels])}
        x = np.zeros((len(rows), len(place)))
        for at, (row, terms) in enumerate(zip(rows, sets)):
            x[at, [place[term] for term in [*terms, (row.category, row.role_type)]]] = 1
        y = np.log([(row.salary_min + row.salary_max) / 2 for row in rows])
        penalty = np.diag([1.0] * len(skills) + [0.0] * len(levels))
        effects = np.linalg.solve(x.T @ x + penalty, x.T @ y)
        for skill in skills:
            row = found[country, skill]
            assert row.postings == x[:, place[skill]].sum()
            assert row.pay_factor == pytest.approx(np.exp(effects[place[skill]]), rel=1e-5)
        seen += len(skills)
    assert seen == len(found)


def test_no_paid_postings_have_no_pay_effects(spark):
    assert pay.skill_pay_effect(spark.createDataFrame([], SILVER_POSTINGS)).count() == 0
