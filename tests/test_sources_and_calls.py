"""The API page source and batched model calls, with made-up transports and clients."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelens.operators import model_calls as M
from hirelens.operators import silver
from hirelens.plans import ask_model, daily, ingest
from hirelens.schemas import API_RESPONSES, MODEL_REPLIES, SNAPSHOT_TABLES
from hirelens.sources import api, pages
from hirelens.sources.tables import read_table
from hirelens.store import TableStore
from tests.stub_transport import ok_pages


def test_page_source_reads_one_page_per_request(spark):
    answers = api.request_pages(spark, "tests.stub_transport:ok_pages", "2026-05-01")
    df = api.pages_of_runs(answers)
    assert df.count() == 6 and df.filter("results IS NULL").count() == 0
    flat = pages.flatten_postings(df)
    assert flat.count() == 12
    assert flat.filter(F.col("location").isNull()).count() == 6
    assert pages.check_constraints(df).filter(F.col("rule") == "missing_category").count() == 6
    assert answers.select("response_id").distinct().count() == 6


@pytest.mark.parametrize("transport, sent, rule", [("failing_pages", 3, "bad_status"), ("cut_off_pages", 2, "null_results")])
def test_a_run_ends_with_its_first_failed_answer(spark, transport, sent, rule):
    store = TableStore.scratch(spark, "test")
    answers = api.request_pages(spark, f"tests.stub_transport:{transport}", "2026-05-01").checkpoint()
    assert answers.count() == sent
    first, second = ingest.fetch_and_ingest(store, answers), ingest.fetch_and_ingest(store, answers)
    assert (first.count(), second.count()) == (sent - 1, 0)
    assert store.read("job_pages").count() == sent - 1
    rules = [row.rule for row in store.read("ingest_quarantine").collect()]
    assert sorted(rules) == sorted([rule] + ["missing_category"] * (sent - 1))


def test_recorded_answers_after_a_failure_were_never_sent(spark):
    body = ok_pages("us", "it-jobs", 1)[1]
    moment = dt.datetime(2026, 5, 15, 6, tzinfo=dt.timezone.utc)
    # invented runs: the first fails at its second answer, the other one is complete; rows are out of order
    rows = [(3, 1, 2, 200, body), (1, 1, 0, 200, body), (2, 1, 1, 429, "later"), (5, 2, 1, 200, '{"results": []}'), (4, 2, 0, 200, body),
            (7, 3, 0, 200, None), (8, 3, 1, 200, body)]
    answers = spark.createDataFrame(
        [(key, moment.date() + dt.timedelta(run), "us", "it-jobs", 1, moment + dt.timedelta(run, second), status, text)
         for key, run, second, status, text in rows], API_RESPONSES)
    got = {row.page_id: row.results for row in api.pages_of_runs(answers).collect()}
    assert {key: results and len(results) for key, results in got.items()} == {1: 2, 2: None, 4: 2, 5: [], 7: None}


class ScriptedClient:
    """Made-up model: answers by job id; 'slow' rate-limits once, 'stop' exhausts the quota."""

    def __init__(self):
        self.calls = 0

    def complete(self, prompt):
        self.calls += 1
        if "Title: stop" in prompt:
            raise M.RateLimited(3600)
        if "Title: slow" in prompt and self.calls == 1:
            raise M.RateLimited(0.01)
        if "Title: boom" in prompt:
            raise ValueError("bad gateway")
        return '["Python", "SQL"]'


def test_model_calls_retry_fail_and_stop(spark):
    rows = [("1", "slow", "Python SQL"), ("2", "boom", "x"), ("3", "fine", "Python"), ("4", "stop", "y"),
            ("5", "fine", "SQL")]
    postings = spark.createDataFrame(rows, "job_id string, title string, description string").coalesce(1)
    replies = M.infer_replies(postings, "skills", ScriptedClient, model="stub", sleep=lambda s: None)
    got = {r.job_id: r for r in replies.collect()}
    assert got["1"].status == "ok" and got["3"].status == "ok"
    assert got["2"].status == "error"
    assert got["4"].status == "quota" and got["5"].status == "quota"
    assert replies.select("reply_id").distinct().count() == 5
    parsed = silver.skills_from_replies(replies, postings.withColumn("title", F.col("title")))
    assert {r.job_id: r.skills for r in parsed.collect()}["1"] == ["Python", "SQL"]
    assert got["4"].reply == got["5"].reply == "rate limited, retry after 3600s"


def test_calls_are_paced(spark):
    waits = spark.sparkContext.accumulator(0)
    postings = spark.createDataFrame([(str(n), "fine", "x") for n in range(5)], "job_id string, title string, description string")
    M.infer_replies(postings.coalesce(1), "role", M.StandInClient, "stub", sleep=lambda seconds: waits.add(int(seconds))).collect()
    assert waits.value == 4 * 3


def test_only_lacking_answers_are_asked_for(spark):
    posting = "job_id string, title string, description string"
    bronze = spark.createDataFrame([(str(n), None, "text") for n in range(8)], posting)
    silver = spark.createDataFrame(
        [("0", "t", "d", None, None), ("1", "t", "d", "llm", "other"), ("2", "t", "d", "regex", None), ("gone", None, None, None, "other")],
        posting + ", skills_source string, role_type string")
    at = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    # invented replies: 3 has both answers, 4 lost its skills to a later failure, 5 has unreadable skills, 2 an unlisted role
    replies = [("3", "skills", "ok", "[]"), ("3", "role", "ok", "devops"), ("4", "skills", "ok", "[]"), ("4", "skills", "quota", "full"),
               ("5", "skills", "ok", "['a']"), ("5", "role", "error", "boom"), ("2", "role", "ok", "pilot")]
    replies = spark.createDataFrame([(n, *row, at, "m") for n, row in enumerate(replies)], MODEL_REPLIES)
    asked = {(row.job_id, row.task) for row in M.lacking_answers(bronze, silver, replies).collect()}
    both = {(job, task) for job in "4567" for task in ("skills", "role")}
    assert asked == both | {("0", "skills"), ("0", "role"), ("gone", "skills")}
    assert {(row.job_id, row.task) for row in M.lacking_answers(bronze, silver, replies, backfill=False).collect()} == both


class CountingClient(M.StandInClient):
    """Made-up model that counts its calls across tasks; every ninth call fails."""

    def __init__(self, calls):
        self.calls = calls
        self.made = 0

    def complete(self, prompt):
        self.calls.add(1)
        self.made += 1
        if self.made % 9 == 0:
            raise ValueError("made-up failure")
        return super().complete(prompt)


def test_each_lacking_answer_is_asked_for_once(spark, data_root):
    names = ["bronze_postings", "silver_postings", "model_replies"]
    store = TableStore.scratch(spark, "test").attach_folder(f"{data_root}/sf0.001", names)
    at = dt.datetime(2026, 5, 15, 6, 15, tzinfo=dt.timezone.utc)
    before = store.read("model_replies").count()
    lacking, failed = None, None
    for _ in range(4):
        calls = spark.sparkContext.accumulator(0)
        rows = ask_model.infer_replies(store, at, lambda: CountingClient(calls), "stub", M.CallPolicy(pause=0), partitions=1)
        made = rows.count()
        assert calls.value == made and (lacking is None or made == failed)
        lacking, failed = made, rows.filter("status = 'error' AND reply = 'made-up failure'").count()
    stored = store.read("model_replies")
    assert stored.count() > before and stored.select("reply_id").distinct().count() == stored.count()


def test_stopped_daily_run_is_completed_by_the_next(spark, data_root, monkeypatch):
    folder, day = f"{data_root}/sf0.001", dt.date(2026, 5, 15)
    names = ["job_pages", "bronze_postings", "silver_postings", "model_replies", *SNAPSHOT_TABLES]
    answers = read_table(spark, folder, "api_responses")
    whole = TableStore.scratch(spark, "test").attach_folder(folder, names)
    want = {row.stage: row.row_count for row in daily.daily_run_with_model(whole, answers, day).collect()}
    assert want["pages"] == 6 and min(want.values()) > 0

    store = TableStore.scratch(spark, "test").attach_folder(folder, names)
    stage = store.stage

    def stop_before_the_third_table(name, rows):
        if name == "skill_snapshots":
            raise KeyboardInterrupt
        return stage(name, rows)

    monkeypatch.setattr(store, "stage", stop_before_the_third_table)
    with pytest.raises(KeyboardInterrupt):
        daily.daily_run_with_model(store, answers, day)
    assert all(store.read(name).filter(F.col("snapshot_date") == day).count() == 0 for name in SNAPSHOT_TABLES)
    monkeypatch.setattr(store, "stage", stage)
    for _ in range(2):
        again = {row.stage: row.row_count for row in daily.daily_run_with_model(store, answers, day).collect()}
        assert again == {name: want[name] if name in SNAPSHOT_TABLES else 0 for name in want}
    reopened = TableStore(spark, store.root, store.database).attach_folder(folder, names)
    for name in SNAPSHOT_TABLES:
        assert reopened.read(name).exceptAll(whole.read(name)).count() == 0 == whole.read(name).exceptAll(reopened.read(name)).count()
