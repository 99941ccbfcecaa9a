"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from hirelens import commands
from hirelens.operators import analytics, gold, quality, repair, silver, views
from hirelens.plans import evolution
from hirelens.sources import pages
from tests.compare import rows_of_spark, rows_of_sql

REFERENCE_SQL = {
    "daily_new_postings": gold.DAILY_NEW_POSTINGS_SQL,
    "stream_daily_new_postings": gold.DAILY_NEW_POSTINGS_SQL,
    "role_demand_snapshot": gold.ROLE_DEMAND_SQL,
    "salary_trend_snapshot": gold.SALARY_TREND_SQL,
    "skill_frequency_snapshot": gold.SKILL_FREQUENCY_SQL,
    "role_skill_frequency_snapshot": gold.ROLE_SKILL_FREQUENCY_SQL,
    "gold_history_rebuild": gold.SKILL_FREQUENCY_HISTORY_SQL,
    "stream_skill_counts": gold.STREAMED_SKILL_COUNTS_SQL,
    "top_skills_by_category": views.TOP_SKILLS_BY_CATEGORY_SQL,
    "top_skills_by_role": views.TOP_SKILLS_BY_ROLE_SQL,
    "sample_quality": views.SAMPLE_QUALITY_SQL,
    "dimension_values": views.DIMENSION_VALUES_SQL,
    "new_postings_series": views.NEW_POSTINGS_SERIES_SQL,
    "salary_series": views.SALARY_SERIES_SQL,
    "latest_segment_snapshot": views.LATEST_SEGMENT_SNAPSHOT_SQL,
    "skill_growth": views.SKILL_GROWTH_SQL,
    "demand_growth": views.DEMAND_GROWTH_SQL,
    "salary_country_comparison": views.SALARY_COUNTRY_COMPARISON_SQL,
    "cross_industry_skills": views.CROSS_INDUSTRY_SKILLS_SQL,
    "work_type_share": analytics.WORK_TYPE_SHARE_SQL,
    "role_type_distribution": analytics.ROLE_TYPE_DISTRIBUTION_SQL,
    "skills_source_mix": analytics.SKILLS_SOURCE_MIX_SQL,
    "top_hiring_companies": analytics.TOP_HIRING_COMPANIES_SQL,
    "location_demand": analytics.LOCATION_DEMAND_SQL,
    "ingest_lag_histogram": analytics.INGEST_LAG_HISTOGRAM_SQL,
    "repost_members": analytics.REPOST_MEMBERS_SQL,
    "salary_anomalies": analytics.SALARY_ANOMALIES_SQL,
    "weekly_skill_trend": analytics.WEEKLY_SKILL_TREND_SQL,
    "salary_by_skill": analytics.SALARY_BY_SKILL_SQL,
    "skill_cooccurrence": analytics.SKILL_COOCCURRENCE_SQL,
    "skill_groups_by_industry": analytics.SKILL_GROUPS_BY_INDUSTRY_SQL,
    "unseen_skills": analytics.UNSEEN_SKILLS_SQL,
    "null_rate_report": quality.NULL_RATE_REPORT_SQL,
    "model_call_audit": quality.MODEL_CALL_AUDIT_SQL,
    "pending_rows": quality.PENDING_ROWS_SQL,
    "snapshot_consistency": quality.SNAPSHOT_CONSISTENCY_SQL,
    "typed_postings": silver.TYPED_POSTINGS_SQL,
    "unprocessed_postings": silver.UNPROCESSED_POSTINGS_SQL,
    "roles_from_replies": silver.ROLES_FROM_REPLIES_SQL,
    "role_salary_snapshot": gold.ROLE_SALARY_SQL,
    "skill_growth_by_role": views.SKILL_GROWTH_BY_ROLE_SQL,
    "slice_segment": views.SLICE_SEGMENT_SQL,
    "fetch_and_ingest": pages.FETCH_AND_INGEST_SQL,
    "posting_history": pages.POSTING_HISTORY_SQL,
    "flatten_postings": pages.FLATTEN_POSTINGS_SQL,
    "check_constraints": pages.CHECK_CONSTRAINTS_SQL,
    "dedupe_first_wins": pages.DEDUPE_FIRST_WINS_SQL,
    "ingest_pages_to_bronze": pages.INGEST_PAGES_TO_BRONZE_SQL,
    "backfill_new_postings": repair.BACKFILL_NEW_POSTINGS_SQL,
    "stream_ingest_pages": pages.INGEST_PAGES_TO_BRONZE_SQL,
    "classify_work_type": silver.CLASSIFY_WORK_TYPE_SQL,
    "canonicalize_skills": silver.CANONICALIZE_SKILLS_SQL,
    "backfill_roles": silver.BACKFILL_ROLES_SQL,
    "reply_parse_rates": quality.REPLY_PARSE_RATES_SQL,
    "evolve_tables": evolution.EVOLVED_COLUMNS_SQL,
    "top_skills_from_silver": commands.TOP_SKILLS_FROM_SILVER_SQL,
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_root, dataset, name):
    tables_dir = f"{data_root}/{dataset}"
    got = rows_of_spark(getattr(commands, name)(spark, tables_dir))
    want = rows_of_sql(tables_dir, REFERENCE_SQL[name])
    assert len(got) == len(want)
    assert got == want
