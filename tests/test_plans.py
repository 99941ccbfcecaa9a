"""Physical plans: no Python evaluation in SQL jobs, filters at the scan, partial aggregation and top-k."""

import pytest

from hirelens import commands


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["tag_skills", "clean_skills", "skills_from_replies", "skill_frequency_snapshot",
                                  "top_hiring_companies", "dedupe_first_wins", "null_rate_report",
                                  "skill_cooccurrence", "weekly_skill_trend"])
def test_no_python_evaluation(spark, data_root, name):
    text = plan(getattr(commands, name)(spark, f"{data_root}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_arrival_day_filter_reaches_the_scan(spark, data_root):
    text = plan(commands.role_demand_snapshot(spark, f"{data_root}/sf0.01"))
    assert "GreaterThanOrEqual(ingested_at" in text and "LessThan(ingested" in text


def test_aggregations_are_partial_before_the_shuffle(spark, data_root):
    text = plan(commands.skill_frequency_snapshot(spark, f"{data_root}/sf0.01"))
    assert "partial_count" in text


def test_top_k_limits_before_the_shuffle(spark, data_root):
    text = plan(commands.top_hiring_companies(spark, f"{data_root}/sf0.01"))
    assert "WindowGroupLimit" in text
