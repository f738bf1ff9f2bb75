"""Tests that every query with an SQL definition returns the same result as that SQL."""

from pathlib import Path

import pytest

import starsift
from starsift.catalog import QUERIES
from starsift.definitions import load_definition
from tests.support import assert_matches_sql

SQL_DEFINITION_NAMES = {
    path.stem for path in Path(starsift.__file__).parent.rglob("*.sql")
}
QUERY_NAMES = sorted(SQL_DEFINITION_NAMES & set(QUERIES))
AUDITS_AND_REPORTS = [
    name for name in QUERY_NAMES if name.startswith(("audit", "checkin"))
]
MULTIWAY_JOINS = [
    "export_state_extracts",
    "publish_star_schema",
    "ratings_after_friends",
    "similar_businesses",
]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_sql_on_sample_tables(spark, sample_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_tables), load_definition(name), sample_tables
    )


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_sql_on_edge_case_rows(spark, spread_out, awkward_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_tables), load_definition(name), awkward_tables
    )


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_tables), load_definition(name), empty_tables
    )


@pytest.mark.parametrize("name", AUDITS_AND_REPORTS + MULTIWAY_JOINS)
def test_matches_sql_on_atypical_tables(spark, odd_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_tables), load_definition(name), odd_tables
    )
