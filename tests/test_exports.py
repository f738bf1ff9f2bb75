"""Tests for the published warehouse tables and the per-state extracts."""

from datetime import date

import pytest

from starsift.maintenance.extracts import REMAINDER, export_extracts, get_extract_files
from starsift.maintenance.warehouse import (
    UNKNOWN_KEY,
    KeyIntegrityError,
    publish_warehouse,
    validate_keys,
)
from starsift.schemas import TIP_SCHEMA
from tests.support import assert_rows_equal, read_json_lines, table

ROWS = {
    "businesses": [
        {"business_id": "Ab", "state": "XMS", "review_count": 5, "name": "winner"},
        {"business_id": "aB", "state": "XN", "review_count": 5},
        {"business_id": "ab", "state": "XN"},
        {"business_id": "unknown", "state": "../" * 100},
        {"business_id": "blank", "state": ""},
        {"state": "FL"},
    ],
    "checkins": [{"business_id": "AB", "date": "2021-06-01, never"}] * 2,
    "reviews": [{"business_id": "ab", "user_id": "U", "date": "2020-01-01"}] * 2,
    "user_profiles": [{"user_id": "u"}, {"user_id": "silent"}],
    "tips": [
        {"business_id": "UNKNOWN", "user_id": "stranger"},
        {"business_id": "gone"},
    ],
}


@pytest.fixture
def raw(spark) -> dict:
    return {name: table(spark, name, rows).coalesce(1) for name, rows in ROWS.items()}


def test_every_fact_matches_exactly_one_dimension_row(raw, tmp_path):
    warehouse = publish_warehouse(raw, str(tmp_path))
    businesses = warehouse["business"]
    deduplicated_df = businesses.filter("business_key = 'ab'").select("name", "state")
    assert_rows_equal(deduplicated_df, [("winner", "XX")])
    visits = warehouse["checkin"].select("day", "year")
    assert_rows_equal(visits, [(date(2021, 6, 1), 2021), (None, None)])
    assert_rows_equal(
        warehouse["tip"].select("business_id", "business_key", "user_key"),
        [("unknown", "unknown", UNKNOWN_KEY), ("gone", UNKNOWN_KEY, UNKNOWN_KEY)],
    )
    for invalid_dim in (
        businesses.filter("business_key != 'ab'"),
        businesses.union(businesses),
    ):
        with pytest.raises(KeyIntegrityError):
            validate_keys(warehouse | {"business": invalid_dim})


def test_extracts_contain_raw_rows_readable_by_jobs(spark, raw, tmp_path):
    folder = str(tmp_path)
    extract_by_state = dict(
        export_extracts(raw, folder).select("state", "extract").collect()
    )
    assert (
        len(set(extract_by_state.values())) == 5 and extract_by_state[None] == REMAINDER
    )

    corrected_state_files = get_extract_files(folder, "XX")
    expected_businesses = raw["businesses"].filter("lower(business_id) = 'ab'")
    assert_rows_equal(
        corrected_state_files.read(spark, "business").records, expected_businesses
    )
    assert_rows_equal(
        corrected_state_files.read(spark, "review").records, raw["reviews"]
    )
    assert corrected_state_files.read(spark, "tip").records.isEmpty()
    assert [
        user["user_id"] for user in read_json_lines(corrected_state_files.user)
    ] == ["u"]
    assert read_json_lines(get_extract_files(folder, "XN").checkin) == ROWS["checkins"]
    unmatched_tips = read_json_lines(get_extract_files(folder, REMAINDER).tip)
    assert unmatched_tips == [dict.fromkeys(TIP_SCHEMA.names) | {"business_id": "gone"}]
