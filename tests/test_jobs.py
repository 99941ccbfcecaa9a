"""Writing jobs: idempotent appends, date replacement, repairs that converge, schema evolution."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.operators import analytics, gold, repair, silver
from hirelens.plans import evolution, gold_job, ingest, repairs, silver_job
from hirelens.schemas import DEMAND_SNAPSHOTS, SILVER_POSTINGS, SNAPSHOT_TABLES
from hirelens.store import TableStore

UTC = dt.timezone.utc


def store_with(spark, data_root, names, dataset="sf0.01"):
    return TableStore.scratch(spark, "test").load(f"{data_root}/{dataset}", names)


def test_ingest_is_idempotent_and_keeps_first_segment(spark, data_root):
    store = store_with(spark, data_root, ["job_pages", "bronze_postings"], "odd")
    before = store.read("bronze_postings").count()
    added = ingest.ingest_pages(store, store.read("job_pages")).count()
    bronze = store.read("bronze_postings")
    assert bronze.count() == before + added
    assert bronze.select("job_id").distinct().count() == bronze.count()
    assert ingest.ingest_pages(store, store.read("job_pages")).count() == 0
    quarantine = store.read("ingest_quarantine")
    assert quarantine.filter(F.col("severity") != "reject").count() == 0
    assert quarantine.filter(F.col("position").isNull()).count() > 0
    assert quarantine.count() == quarantine.select("page_id", "position", "rule").distinct().count()


def test_silver_job_appends_once(spark, data_root):
    store = store_with(spark, data_root, ["bronze_postings", "silver_postings", "model_replies"], "odd")
    stamp = dt.datetime(2026, 5, 1, 6, 30, tzinfo=UTC)
    added = silver_job.transform_to_silver(store, stamp, use_model_replies=True)
    assert added.select(F.countDistinct("transformed_at")).first()[0] == 1
    assert store.read("silver_postings").select("job_id").distinct().count() == store.read("bronze_postings").join(
        store.read("silver_postings").select("job_id"), "job_id", "left_semi").count() + store.read(
        "silver_postings").join(store.read("bronze_postings").select("job_id"), "job_id", "left_anti").count()
    assert silver_job.transform_to_silver(store, stamp).count() == 0


def test_model_fallback_rules(spark):
    bronze = spark.createDataFrame([
        ("1", "SQL Developer", "Python and SQL", "it-jobs", "us"),
        ("2", "SQL Developer", "Python and SQL", "it-jobs", "us"),
        ("3", "SQL Developer", "Python and SQL", "it-jobs", "us"),
        ("4", "SQL Developer", "Python and SQL", "it-jobs", "us"),
        ("5", "SQL Developer", "Python and SQL", "it-jobs", "us"),
    ], "job_id string, title string, description string, category string, country string")
    for c, t in [("location", "string"), ("company", "string"), ("salary_min", "double"), ("salary_max", "double"),
                 ("salary_is_predicted", "string"), ("created", "string")]:
        bronze = bronze.withColumn(c, F.lit(None).cast(t))
    at = dt.datetime(2026, 5, 1, 6, tzinfo=UTC)
    # invented model answers: one posting per line of the fallback table
    replies = spark.createDataFrame([
        (1, "1", "skills", "ok", '["Python"]', at, "m"), (2, "1", "role", "ok", "data_engineering", at, "m"),
        (3, "2", "skills", "ok", '["Python"]', at, "m"), (4, "2", "role", "error", None, at, "m"),
        (5, "3", "skills", "ok", "no array", at, "m"), (6, "3", "role", "ok", "devops", at, "m"),
        (7, "4", "skills", "ok", '["Python"]', at, "m"), (8, "4", "role", "quota", None, at, "m"),
    ], "reply_id long, job_id string, task string, status string, reply string, called_at timestamp, model string")
    from hirelens.operators.silver import silver_rows_with_model
    rows = {r.job_id: r for r in silver_rows_with_model(bronze, replies, at).collect()}
    assert (rows["1"].skills, rows["1"].skills_source, rows["1"].role_type) == (["Python"], "llm", "data_engineering")
    assert (rows["2"].skills, rows["2"].skills_source, rows["2"].role_type) == (["Python"], "llm", None)
    assert (rows["3"].skills, rows["3"].skills_source, rows["3"].role_type) == (["Python", "SQL"], "regex", "devops")
    assert (rows["4"].skills, rows["4"].skills_source, rows["4"].role_type) == (["Python", "SQL"], "regex", None)
    assert (rows["5"].skills, rows["5"].skills_source, rows["5"].role_type) == (["Python", "SQL"], "regex", None)


def test_gold_rerun_replaces_the_date_only(spark, data_root):
    store = store_with(spark, data_root, ["silver_postings", "bronze_postings", *SNAPSHOT_TABLES])
    day, at = dt.date(2026, 4, 30), dt.datetime(2026, 4, 30, 7, tzinfo=UTC)
    other_before = store.read("skill_snapshots").filter(F.col("snapshot_date") != day).count()
    gold_job.build_gold_snapshot(store, day, at)
    second = {r.table_name: r for r in gold_job.build_gold_snapshot(store, day, at).collect()}
    for r in second.values():
        assert r.rows_removed == r.rows_written
    assert second["skill_snapshots"].rows_kept == other_before
    expected = gold.skill_frequency(store.read("silver_postings"), day, at)
    stored = store.read("skill_snapshots").filter(F.col("snapshot_date") == day)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_gold_empty_result_clears_the_date(spark, data_root):
    store = store_with(spark, data_root, ["silver_postings", "bronze_postings", *SNAPSHOT_TABLES])
    day = dt.date(2026, 4, 30)
    assert store.read("role_skill_snapshots").filter(F.col("snapshot_date") == day).count() > 0
    store.create("silver_postings")
    empty = store.read("silver_postings").filter(F.lit(False))
    results = gold_job.compute_snapshots(empty, store.read("bronze_postings"), day, dt.datetime(2026, 4, 30, 7, tzinfo=UTC))
    store.replace_days("role_skill_snapshots", results["role_skill_snapshots"], [day])
    assert store.read("role_skill_snapshots").filter(F.col("snapshot_date") == day).count() == 0


def test_history_is_monotone(spark, data_root):
    silver = spark.read.schema(SILVER_POSTINGS).parquet(f"{data_root}/sf0.01/silver_postings.parquet")
    hist = gold.skill_frequency_history(silver)
    from pyspark.sql import Window
    w = Window.partitionBy("skill", "country", "category").orderBy("snapshot_date")
    drops = hist.withColumn("p", F.lag("skill_posting_count").over(w)).withColumn("t", F.lag("total_postings").over(w))
    assert drops.filter((F.col("skill_posting_count") < F.col("p")) | (F.col("total_postings") < F.col("t"))).count() == 0


def test_backfills_converge(spark, data_root):
    store = store_with(spark, data_root, ["silver_postings", "model_replies"])
    first = repairs.backfill_skills(store)
    updated = first.filter("updated").count()
    assert updated > 0
    second = repairs.backfill_skills(store)
    assert second.count() == first.count() - updated
    assert second.filter("updated").count() == 0
    roles = repairs.backfill_roles(store)
    assert repairs.backfill_roles(store).count() == roles.count() - roles.filter("updated").count()


def test_batched_backfill_equals_one_run(spark, data_root):
    one = repairs.backfill_skills(store_with(spark, data_root, ["silver_postings", "model_replies"]))
    batched = repairs.backfill_in_batches(store_with(spark, data_root, ["silver_postings", "model_replies"]), budget=150)
    got = batched.select("job_id", "skills", "skills_source")
    want = one.select("job_id", "skills", "skills_source")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_reclean_law(spark, data_root):
    store = store_with(spark, data_root, ["silver_postings"], "odd")
    report = repair.reclean_report(store.read("silver_postings")).first()
    changed = repairs.reclean_skills(store)
    assert changed.count() == report.rows_changed
    assert repairs.reclean_skills(store).count() == 0
    untouched = store.read("silver_postings").filter(F.col("skills_source").isNull())
    assert untouched.count() > 0


def test_backfill_new_postings_keeps_unmatched(spark, data_root):
    store = store_with(spark, data_root, ["demand_snapshots", "bronze_postings"])
    before = store.read("demand_snapshots").count()
    out = repairs.backfill_new_postings(store)
    assert out.count() == before


def test_evolution_adds_columns_and_is_repeatable(spark):
    store = TableStore.scratch(spark, "test")
    old = T.StructType([f for f in DEMAND_SNAPSHOTS.fields if f.name != "new_postings_today"])
    store.create("demand_snapshots", old)
    row = (dt.date(2026, 1, 5), "it-jobs", "us", 3, dt.datetime(2026, 1, 5, 7, tzinfo=UTC))
    store.append("demand_snapshots", spark.createDataFrame([row], old))
    targets = {"demand_snapshots": DEMAND_SNAPSHOTS, "silver_postings": SILVER_POSTINGS}
    first = evolution.evolve_tables(store, targets).collect()
    second = evolution.evolve_tables(store, targets).collect()
    assert first == second
    assert [r.column_name for r in first if r.table_name == "demand_snapshots"] == DEMAND_SNAPSHOTS.fieldNames()
    assert store.read("demand_snapshots").first().new_postings_today is None
    assert store.read("silver_postings").count() == 0


def test_evolution_keeps_unknown_columns_and_appends_missing_ones(spark, data_root, tmp_path):
    stored = spark.read.parquet(f"{data_root}/sf0.001/silver_postings.parquet")
    stored.drop("role_type").withColumn("note", F.lit("kept")).write.parquet(str(tmp_path / "silver_postings.parquet"))
    store = TableStore.scratch(spark, "test").attach_as_stored(str(tmp_path), ["silver_postings"])
    columns = [r.column_name for r in evolution.evolve_tables(store, {"silver_postings": SILVER_POSTINGS}).collect()]
    assert columns[-2:] == ["note", "role_type"]
    assert store.read("silver_postings").filter("note = 'kept' AND role_type IS NULL").count() == stored.count()


def test_second_recleaning_run_reports_no_passes(spark, data_root):
    store = store_with(spark, data_root, ["silver_postings"], "sf0.001")
    assert repairs.reclean_until_stable(store).filter("passes > 0").count() > 0
    assert repairs.reclean_until_stable(store).filter("passes > 0").count() == 0


def test_stopped_backfill_resumes_with_every_row(spark, data_root, monkeypatch):
    store = store_with(spark, data_root, ["silver_postings", "model_replies"], "sf0.001")
    pending = store.read("silver_postings").filter("skills_source IS NULL").count()
    update = repairs.update_by_key

    def update_and_stop(*args):
        update(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(repairs, "update_by_key", update_and_stop)
    with pytest.raises(KeyboardInterrupt):
        repairs.backfill_in_batches(store, budget=20)
    monkeypatch.setattr(repairs, "update_by_key", update)
    assert repairs.backfill_in_batches(store, budget=1000).count() == pending > 20


def test_bounded_runs_write_new_values_not_days(spark, data_root):
    store = store_with(spark, data_root, ["model_replies"], "sf0.001").attach_folder(f"{data_root}/sf0.001", ["silver_postings"])
    result = sorted(map(tuple, repairs.backfill_in_batches(store, budget=20).collect()))
    runs = store.read("backfill_progress").filter("updated IS NULL").groupBy("run").count().collect()
    assert len(runs) > 1 and max(row["count"] for row in runs) <= 20
    assert not files_of(store, "silver_postings")
    everyone = store.read("silver_postings").select("job_id", F.lit("other").alias("role_type"))
    repairs.update_by_key(store, "silver_postings", everyone, ["role_type"])
    rows = store.read("silver_postings").join(spark.createDataFrame([(row[0],) for row in result], "job_id string"), "job_id", "left_semi")
    assert sorted(map(tuple, rows.select("job_id", "skills", "skills_source").collect())) == result
    assert rows.filter("role_type != 'other'").isEmpty() and not rows.filter("skills_source = 'llm'").isEmpty()


def test_daily_refresh_rerun_changes_nothing(spark, data_root):
    from hirelens.plans import daily
    store = store_with(spark, data_root, ["job_pages", "bronze_postings", "silver_postings", *SNAPSHOT_TABLES], "odd")
    day = dt.date(2026, 5, 1)
    first = {r.stage: r.row_count for r in daily.daily_refresh(store, day).collect()}
    gold_rows = store.read("skill_snapshots").filter(F.col("snapshot_date") == day)
    gold_rows = gold_rows.collect()
    second = {r.stage: r.row_count for r in daily.daily_refresh(store, day).collect()}
    assert first["bronze"] > 0 and first["silver"] >= first["bronze"]
    assert second["bronze"] == 0 and second["silver"] == 0
    assert {k: v for k, v in second.items() if k not in ("bronze", "silver")} == {
        k: v for k, v in first.items() if k not in ("bronze", "silver")}
    again = store.read("skill_snapshots").filter(F.col("snapshot_date") == day).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, gold_rows))


def files_of(store, name):
    return set(store.spark.table(store.qualified(name)).inputFiles()) if store.spark.catalog.tableExists(f"{store.database}.{name}") else set()


def test_repair_of_one_day_writes_one_day(spark, data_root):
    store = TableStore.scratch(spark, "test").attach_folder(f"{data_root}/sf0.01", ["silver_postings"])
    silver = store.read("silver_postings")
    day = silver.selectExpr("max(cast(transformed_at AS date))").first()[0]
    on_day = silver.filter(F.to_date("transformed_at") == day)
    assert not files_of(store, "silver_postings")
    changes = on_day.limit(3).select("job_id", F.array(F.lit("COBOL")).alias("skills")).checkpoint()
    for _ in range(2):
        assert repairs.update_by_key(store, "silver_postings", changes, ["skills"]) == 3
        assert {file.split("transform_date=")[1][:10] for file in files_of(store, "silver_postings")} == {str(day)}
        after = store.read("silver_postings")
        assert after.exceptAll(silver).count() == 3 == silver.exceptAll(after).count()
        assert after.filter("skills = array('COBOL')").count() == 3 and after.count() == silver.count()
    # a row that arrives for a repaired day joins it
    store.append("silver_postings", on_day.limit(1).withColumn("job_id", F.lit("new")))
    assert store.read("silver_postings").count() == silver.count() + 1


def test_appending_writes_only_new_rows(spark, data_root):
    store = TableStore.scratch(spark, "test").attach_folder(f"{data_root}/sf0.01", ["bronze_postings", "job_pages"])
    added = ingest.ingest_pages(store, store.read("job_pages"))
    assert spark.read.parquet(*files_of(store, "bronze_postings")).count() == added.count() > 0


def test_retyping_twice_changes_nothing_more(spark, data_root):
    store = TableStore.scratch(spark, "test").attach_folder(f"{data_root}/odd", ["silver_postings", "bronze_postings"])
    before = store.read("silver_postings")
    changes = repairs.retype_silver(store)
    assert changes.count() > 0 and repairs.retype_silver(store).count() == 0
    others = [c for c in before.columns if c not in repair.RETYPED]
    after = store.read("silver_postings")
    assert after.select(others).exceptAll(before.select(others)).count() == 0 and after.count() == before.count()
    assert after.exceptAll(before).count() == changes.count()


def test_agreement_of_model_and_keyword_skills(spark):
    rows = [("1", "SQL developer", "Python", ["Python", "Kafka", None, " ", "PYTHON"], "llm"), ("2", None, None, [], "llm"),
            ("3", "Python", None, ["Python"], "regex"), ("4", "Docker", "", [], "llm")]
    silver = spark.createDataFrame(rows, "job_id string, title string, description string, skills array<string>, skills_source string")
    got = {row.job_id: tuple(row)[1:] for row in analytics.skill_source_agreement(silver).collect()}
    assert got == {"1": (["python"], ["kafka"], ["sql"], 1 / 3), "2": ([], [], [], 1.0), "4": ([], [], ["docker"], 0.0)}


def rounded(df):
    return df.select(*[F.round(c, 4).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def test_missed_days_are_filled_as_their_own_runs_would_have(spark, data_root):
    store = store_with(spark, data_root, ["silver_postings", "bronze_postings", *SNAPSHOT_TABLES], "odd")
    before = {name: store.read(name) for name in SNAPSHOT_TABLES}
    counts = {name: df.count() for name, df in before.items()}
    filled = gold_job.fill_missed_snapshots(store)
    written = {row.table_name: row["count"] for row in filled.groupBy("table_name").count().collect()}
    assert {name: store.read(name).count() - counts[name] for name in SNAPSHOT_TABLES} == written
    days = sorted(row[0] for row in filled.select("snapshot_date").distinct().collect())
    for day in (days[0], days[-1]):
        held = store.read("silver_postings").filter(F.col("transformed_at") < F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=UTC) + dt.timedelta(days=1)))
        at = dt.datetime(day.year, day.month, day.day, 7, tzinfo=UTC)
        for name, df in gold_job.compute_snapshots(held, store.read("bronze_postings"), day, at).items():
            want, got = rounded(df), rounded(store.read(name).filter(F.col("snapshot_date") == day).select(*df.columns))
            assert want.count() == got.count() and want.exceptAll(got).count() == 0, name
    assert gold_job.fill_missed_snapshots(store).count() == 0


def test_rebuilt_silver_keeps_model_answers_and_is_stable(spark, data_root):
    names = ["silver_postings", "bronze_postings", "model_replies"]
    store = store_with(spark, data_root, names, "odd")
    old = {row.job_id: row for row in store.read("silver_postings").collect()}
    bronze, replies = store.read("bronze_postings"), store.read("model_replies")
    stamp = dt.datetime(2026, 5, 1, 6, 30, tzinfo=UTC)
    new = {row.job_id: row for row in silver_job.rebuild_silver(store, stamp).collect()}
    assert sorted(new) == sorted(row.job_id for row in bronze.select("job_id").collect())
    answers = {row.job_id: row.skills for row in silver.skills_from_replies(replies, bronze).filter("parsed").collect()}
    roles = {row.job_id: row.role_type for row in silver.roles_from_replies(replies).collect()}
    keywords = {row.job_id: row.skills for row in silver.tag_skills(bronze).collect()}
    texts = bronze.select("job_id", "title", "description")
    stored = spark.read.schema(SILVER_POSTINGS).parquet(f"{data_root}/odd/silver_postings.parquet")
    cleaned = {row.job_id: row.skills for row in silver.clean_skills(stored.drop("title", "description").join(texts, "job_id")).collect()}
    for job, row in new.items():
        was = old.get(job)
        if was and was.skills_source == "llm":
            want = (cleaned[job], "llm")
        else:
            want = (answers[job], "llm") if job in answers else (keywords[job], "regex")
        assert (row.skills, row.skills_source) == want
        assert row.role_type == ((was and was.role_type) or roles.get(job))
        assert row.transformed_at == (was.transformed_at if was else stamp.replace(tzinfo=None))
    again = {row.job_id: row for row in silver_job.rebuild_silver(store, stamp).collect()}
    assert again == new
