"""Tests for the output of the load, flatten and quarantine steps."""

import json

import pytest

from starsift.deliveries import discovery, loading
from starsift.operators import nested
from starsift.quality.audits import REVIEW_TYPES
from starsift.quality.quarantine import quarantine_invalid_rows
from starsift.schemas import DATASET_SCHEMAS, DATASET_TABLES
from starsift.sources.tables import read_table
from tests.support import assert_rows_equal, table


def create_raw_lines(spark, dataset: str, *raw_lines: str):
    """Create a json_lines DataFrame from synthetic lines, which may be deliberately malformed."""
    rows = (
        {
            "line_id": line_id,
            "dataset": dataset,
            "file_name": "week.json",
            "raw_line": raw_line,
        }
        for line_id, raw_line in enumerate(raw_lines)
    )
    return table(spark, "json_lines", rows)


def test_load_delivery_writes_tables_and_quarantine(spark, tmp_path):
    valid_line = '{"text":"caf\\u00e9","compliment_count":"many","client":"phone"}'
    lines = create_raw_lines(
        spark, "tip", valid_line, "{}", "  ", '{"text":"cut', "[1]"
    )
    loading.load_delivery(
        lines.union(create_raw_lines(spark, "Tip", "{}")), str(tmp_path)
    )

    tips = read_table(spark, str(tmp_path), "tips")
    assert_rows_equal(tips, [(None, None, None, "café", None), (None,) * 5])
    quarantine = spark.read.parquet(str(tmp_path / "quarantine.parquet"))
    assert_rows_equal(
        quarantine.select("line_id", "file_name", "raw_line"),
        [
            (3, "week.json", '{"text":"cut'),
            (4, "week.json", "[1]"),
            (0, "week.json", "{}"),
        ],
    )
    for dataset, name in DATASET_TABLES.items():
        assert (
            spark.read.parquet(f"{tmp_path}/{name}.parquet").schema
            == DATASET_SCHEMAS[dataset]
        )


def test_load_summary_matches_written_row_counts(spark, tmp_path, sample_tables):
    outputs = loading.load_delivery(
        read_table(spark, sample_tables, "json_lines"), str(tmp_path)
    )
    loaded_count = sum(outputs[name].count() for name in DATASET_TABLES.values())
    totals = outputs["account"].groupBy().sum("loaded_lines", "quarantined_lines")
    assert_rows_equal(totals, [(loaded_count, outputs["quarantine"].count())])


def test_flatten_creates_column_for_every_nested_field(spark, tmp_path):
    first_line = '{"business_id":"B","attributes":{"WiFi":"None","Unset":null},"hours":{"Monday":"?"}}'
    last_line = '{"stars":4,"attributes":{"Seats":12}}'
    lines = create_raw_lines(spark, "business", first_line, "{}", "broken", last_line)
    (flat_df,) = discovery.flatten_businesses(
        lines, str(tmp_path / "flat")
    ).column_groups
    assert flat_df.columns[-4:] == ["Seats", "Unset", "WiFi", "Monday"]
    assert_rows_equal(
        flat_df.select("business_id", "stars", "Seats", "WiFi", "Monday"),
        [("b", None, None, "None", "?"), (None,) * 5, (None, 4.0, "12", None, None)],
    )


@pytest.mark.parametrize(
    "line",
    [
        '{"hours":{"wifi":"x"}}',
        '{"attributes":{"WIFI":"x"}}',
        '{"hours":{"Line_Id":"x"}}',
    ],
)
def test_column_collision_raises_before_writing(spark, tmp_path, line):
    lines = create_raw_lines(spark, "business", '{"attributes":{"WiFi":"x"}}', line)
    with pytest.raises(nested.ColumnCollisionError):
        discovery.flatten_businesses(lines, str(tmp_path / "flat"))
    assert not (tmp_path / "flat").exists()


def test_flatten_preserves_all_fields_of_very_wide_record(spark, tmp_path):
    attributes = dict.fromkeys(f"junk{n}" for n in range(10_001))
    wide_line = json.dumps({"attributes": attributes, "hours": {"Monday": "all day"}})
    lines = create_raw_lines(
        spark, "business", wide_line, '{"attributes":{"WiFi":"free"}}'
    ).coalesce(1)
    column_groups, cells = discovery.flatten_businesses(lines, str(tmp_path / "flat"))
    assert_rows_equal(cells.select("line_id", "value"), [(0, "all day"), (1, "free")])
    assert attributes.keys() < {
        name for group in column_groups for name in group.columns
    }
    assert_rows_equal(
        column_groups[-1].select("line_id", "Monday"), [(0, "all day"), (1, None)]
    )


def test_non_string_values_in_string_fields_load_as_null(spark, tmp_path):
    line = '{"business_id":17,"name":{"a":1},"city":"17","attributes":{"WiFi":true,"Parking":"no"}}'
    checkin_line = json.dumps({"date": "2021-01-01," * 2_000_000})
    lines = create_raw_lines(spark, "business", line).union(
        create_raw_lines(spark, "checkin", checkin_line)
    )
    loading.load_delivery(lines, str(tmp_path))
    fields = (
        "business_id",
        "name",
        "city",
        "attributes.WiFi",
        "attributes.Parking",
        "hours",
    )
    businesses = read_table(spark, str(tmp_path), "businesses").select(*fields)
    assert_rows_equal(businesses, [(None, None, "17", None, "no", None)])
    checkins = read_table(spark, str(tmp_path), "checkins")
    assert_rows_equal(checkins.selectExpr("length(date)"), [(22_000_000,)])


def test_numbers_in_string_fields_keep_original_formatting(spark, tmp_path):
    values = [
        "1.50",
        "1e3",
        "-0",
        "0.1234567890123456789012",
        "1e999",
        '{"a":[1.0E+2,"\\" 3.0"]}',
    ]
    reviews = [
        f'{{"date":"2.50 \\\\","text" : {value},"stars":4.50}}' for value in values
    ]
    parsed_df = loading.read_lines(
        create_raw_lines(spark, "review", *reviews), "review"
    )
    expected = [("ok", "2.50 \\", value, 4.5) for value in values]
    assert_rows_equal(parsed_df.select("status", "date", "text", "stars"), expected)
    lines = create_raw_lines(
        spark, "business", *(f'{{"hours":{{"Monday":{v}}}}}' for v in values)
    )
    cells = discovery.flatten_businesses(lines, str(tmp_path / "flat")).filled_cells
    assert_rows_equal(cells.select("value"), zip(values))


def test_every_distinct_review_is_either_valid_or_quarantined(
    spark, tmp_path, awkward_tables
):
    reviews = read_table(spark, awkward_tables, "reviews")
    valid_df, quarantined_df = quarantine_invalid_rows(
        reviews, REVIEW_TYPES, str(tmp_path / "split")
    )
    assert not valid_df.isEmpty() and not quarantined_df.isEmpty()
    assert_rows_equal(
        valid_df.union(quarantined_df.select(*reviews.columns)), reviews.distinct()
    )
