"""Tests for physical plan properties that results on small datasets cannot verify."""

import re
from datetime import date, timedelta

import pytest

from starsift.catalog import QUERIES
from starsift.definitions import load_definition
from starsift.plans import queries
from starsift.session import session_settings
from tests.support import assert_matches_sql, get_executed_plan, write_tables

DAILY_REPORTS = (
    "checkin_tip_detail",
    "checkins_by_user_rating",
    "checkins_by_review_rating",
)


@pytest.fixture
def unwritten(monkeypatch):
    """Stub `store_json` so the daily reports return their DataFrames without writing them."""
    monkeypatch.setattr(queries, "store_json", lambda df, path: df)


@pytest.mark.parametrize(
    "name",
    [
        "weekly_checkins_by_user_rating",
        "weekly_checkins_by_review_rating",
        "compatible_businesses",
        "city_typo_pairs",
        "nearby_competitors",
        "checkins_outside_hours",
        "review_latest_checkin",
        "chain_branch_ratings",
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(
    spark, spread_out, sample_tables, name
):
    plan = get_executed_plan(QUERIES[name](spark, sample_tables))
    assert not re.search("EvalPython|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    "name",
    [
        "weekly_checkins_by_review_rating",
        "business_scorecard",
        "elite_review_comparison",
    ],
)
def test_text_used_only_for_deduplication_is_not_a_shuffle_key(
    spark, sample_tables, name
):
    plan = get_executed_plan(QUERIES[name](spark, sample_tables))
    assert not re.search(r"Exchange hashpartitioning\(.*\btext#", plan)


@pytest.mark.parametrize(
    "name", ["foreign_key_coverage", "id_case_collisions", "member_cohort_activity"]
)
def test_text_column_is_pruned_when_deduplication_is_not_needed(
    spark, sample_tables, name
):
    assert "text:string" not in get_executed_plan(QUERIES[name](spark, sample_tables))


@pytest.mark.parametrize(
    "name", ["audit_businesses", "audit_checkins", "audit_reviews"]
)
def test_audit_scans_table_once(spark, sample_tables, name):
    assert get_executed_plan(QUERIES[name](spark, sample_tables)).count("FileScan") == 1


def test_filters_are_pushed_down_to_scan(spark, sample_tables):
    plan = get_executed_plan(QUERIES["read_review_lines"](spark, sample_tables))
    assert "EqualTo(dataset,review)" in plan


def test_report_first_rows_avoids_global_sort(spark, sample_tables):
    plan = get_executed_plan(QUERIES["report_first_rows"](spark, sample_tables))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", DAILY_REPORTS)
def test_daily_reports_respect_auto_broadcast_threshold(
    spark, unwritten, sample_tables, name
):
    assert "BroadcastHashJoin" in get_executed_plan(QUERIES[name](spark, sample_tables))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        plan = get_executed_plan(QUERIES[name](spark, sample_tables))
    assert not re.search("Broadcast|EvalPython|CartesianProduct", plan)
    assert plan.count("rangepartitioning") == 1


def test_detail_report_has_no_shuffle_or_sort_after_explode(
    spark, unwritten, sample_tables
):
    above_generate, _ = get_executed_plan(
        queries.checkin_tip_detail(spark, sample_tables)
    ).split("Generate", 1)
    assert not re.search("Exchange|Sort", above_generate)


def test_report_uses_skew_join_for_hot_business_id(
    spark, unwritten, spread_out, tmp_path
):
    days = [str(date(1950, 1, 1) + timedelta(offset)) for offset in range(20_000)]
    activity = [("hot", day) for day in days] + [
        (f"b{n}", days[0]) for n in range(2000)
    ]
    rows = [{"business_id": business_id, "date": day} for business_id, day in activity]
    businesses = [
        {"business_id": business_id, "name": business_id}
        for business_id in dict(activity)
    ]
    tables = write_tables(tmp_path, checkins=rows, reviews=rows, businesses=businesses)
    skew_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with session_settings(spark, skew_settings):
        report_df = queries.checkins_by_review_rating(spark, tables)
        assert_matches_sql(
            report_df, load_definition("checkins_by_review_rating"), tables
        )
        assert "skew=true" in get_executed_plan(report_df)
