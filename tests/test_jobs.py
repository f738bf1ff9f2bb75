"""End-to-end tests for the clean and report batch jobs with JSON Lines input and output."""

import json
import logging
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from starsift.definitions import load_definition
from starsift.jobs.clean import clean_dataset, describe_outputs, run_clean_job
from starsift.jobs.report import describe_reports, run_report_job
from starsift.operators.nested import ColumnCollisionError
from starsift.parallel import StepsFailed
from starsift.quality.audits import count_row_copies
from starsift.schemas import DATASET_TABLES
from starsift.sources.outputs import ModeMismatchError, OutputFolder
from tests.made_up import CAFE_ROWS, generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_file_mtimes,
    largest_task_share,
    write_raw_files,
    read_json_lines,
    run_sql,
    write_json_lines,
)

# SQL definition names per dataset: (audit, cleaned output, compatibility-mode output).
DEFINITIONS = {
    "business": ("audit_businesses", "cleaned_businesses", "compatible_businesses"),
    "checkin": ("audit_checkins", "prepared_checkins", "checkin_first_dates"),
    "review": ("audit_reviews", "cleaned_reviews", "compatible_reviews"),
    "user": ("audit_users", "prepared_users", "prepared_users"),
    "tip": ("audit_tips", "cleaned_tips", "compatible_tips"),
}
DETAIL, BY_USER, BY_REVIEW = REPORTS = (
    "checkin_tip_detail",
    "checkins_by_user_rating",
    "checkins_by_review_rating",
)


class FailingOutputFolder(OutputFolder):
    """Output folder that fails writes of the review dataset and the user rating report."""

    def write(self, name, df):
        if name in ("review", BY_USER):
            raise OSError("no space left")
        super().write(name, df)


def parse_logged_preview(caplog, name: str) -> list[dict]:
    (message,) = (
        text for text in caplog.messages if text.startswith(f"first rows of {name}:")
    )
    return [json.loads(line) for line in message.split("\n")[1:]]


@pytest.fixture
def cafes(tmp_path):
    return write_raw_files(tmp_path / "raw", CAFE_ROWS)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.mark.parametrize("compatible", [False, True])
def test_cleaned_files_and_audits_match_sql_definitions(
    spark, tmp_path, out, awkward_tables, compatible
):
    inputs = write_raw_files(tmp_path / "raw", generate_edge_case_rows())
    cleaned = run_clean_job(spark, inputs, OutputFolder(str(out)), compatible)
    for dataset, (audit_definition, *output_definitions) in DEFINITIONS.items():
        assert_matches_sql(
            cleaned[dataset].rows,
            load_definition(output_definitions[compatible]),
            awkward_tables,
        )
        _, checks = run_sql(load_definition(audit_definition), awkward_tables)
        assert set(checks) <= cleaned[dataset].audit.items()


def test_clean_job_on_cafe_data(spark, cafes, out, caplog):
    with caplog.at_level(logging.INFO, "starsift"):
        cleaned = run_clean_job(spark, cafes, OutputFolder(str(out)))

    assert_rows_equal(
        describe_outputs(cleaned),
        [
            ("business", True, 4, 3, 3, 3, None),
            ("checkin", True, 3, 2, 5, 2, None),
            ("review", True, 6, 6, 6, 2, 2),
            ("user", True, 2, 2, 2, None, 2),
            ("tip", True, 5, 4, 4, 2, 3),
        ],
    )
    main, branch, books = sorted(
        read_json_lines(out / "business"), key=lambda b: b["business_id"]
    )
    assert (main["city"], main["WiFi"], main["Monday"]) == ("St pete", "NA", "8:0-17:0")
    assert (branch["state"], branch["latitude"], branch["longitude"]) == (
        "XX",
        1.01,
        -75.13,
    )
    assert (branch["categories"], books["categories"]) == ("unknownCategory", "NA")
    assert books["address"] == "" and "latitude" not in books
    assert {} in read_json_lines(out / "review")
    valid_and_bad_counts = {
        "business": (2, 0),
        "review": (4, 1),
        "user": (1, 0),
        "tip": (4, 0),
    }
    for dataset, expected in valid_and_bad_counts.items():
        audit = cleaned[dataset].audit
        assert (audit["valid_rows"], audit["bad_rows"]) == expected
        assert (
            parse_logged_preview(caplog, dataset) == read_json_lines(out / dataset)[:5]
        )
    assert "'distinct_users': 4, 'known_users': 2" in caplog.text


def test_restart_skips_completed_outputs_and_retries_failures(spark, cafes, out):
    with pytest.raises(StepsFailed) as exc_info:
        run_clean_job(spark, cafes, FailingOutputFolder(str(out)))
    assert list(exc_info.value.failures) == ["review"]
    assert {"check_name": "rows_read", "value": 6} in read_json_lines(
        out / "audits" / "review"
    )
    with pytest.raises(ModeMismatchError):
        run_clean_job(spark, cafes, OutputFolder(str(out)), compatible=True)
    write_json_lines(out / "review" / "part-0.json", [{"review_id": "half written"}])
    business_mtimes = get_file_mtimes(out / "business")

    cleaned = run_clean_job(spark, cafes, OutputFolder(str(out)))
    assert [dataset for dataset, result in cleaned.items() if result.written] == [
        "review"
    ]
    assert len(read_json_lines(out / "review")) == 6
    assert get_file_mtimes(out / "business") == business_mtimes

    output_mtimes = get_file_mtimes(out)
    rerun_results = run_clean_job(spark, cafes, OutputFolder(str(out)))
    assert get_file_mtimes(out) == output_mtimes
    assert rerun_results["tip"].audit == cleaned["tip"].audit


def test_restart_recomputes_audits_only_for_changed_inputs(
    spark, cafes, tmp_path, out, caplog
):
    class AuditOnlyOutputFolder(OutputFolder):
        def write(self, name, df):
            if name in DATASET_TABLES:
                raise OSError("no space left")
            super().write(name, df)

    with pytest.raises(StepsFailed):
        run_clean_job(spark, cafes, AuditOnlyOutputFolder(str(out)))
    review_audit_mtimes = get_file_mtimes(out / "audits" / "review")
    write_json_lines(Path(cafes.user), [{"user_id": "newcomer"}])
    updated_inputs = replace(
        cafes, business=write_json_lines(tmp_path / "newer.json", [{"name": "new"}])
    )

    with caplog.at_level(logging.INFO, "starsift"):
        cleaned = run_clean_job(spark, updated_inputs, OutputFolder(str(out)))
    assert all(result.written for result in cleaned.values())
    assert get_file_mtimes(out / "audits" / "review") == review_audit_mtimes
    assert (
        cleaned["review"].audit["rows_read"]
        == len(read_json_lines(out / "review"))
        == 6
    )
    assert "audit of review: {'rows_read': 6" in caplog.text
    assert (
        cleaned["business"].audit["rows_read"]
        == cleaned["user"].audit["rows_read"]
        == 1
    )
    assert cleaned["tip"].audit["known_users"] == 0


def test_overwrite_archives_previous_output(spark, spread_out, cafes, tmp_path, out):
    run_clean_job(spark, cafes, OutputFolder(str(out)))
    updated_inputs = replace(
        cafes, tip=write_json_lines(tmp_path / "newer.json", [{"text": "new"}])
    )
    cleaned = run_clean_job(
        spark, updated_inputs, OutputFolder(str(out), overwrite=True, single_file=True)
    )

    assert [tip["text"] for tip in read_json_lines(out / "tip")] == ["new"]
    assert cleaned["tip"].audit["rows_read"] == 1
    assert [
        len(read_json_lines(archive_dir)) for archive_dir in out.glob("_replaced/*/tip")
    ] == [4]
    assert all(
        len(list((out / dataset).glob("part-*"))) == 1 for dataset in DATASET_TABLES
    )


@pytest.mark.parametrize("dataset", ["checkin", "user"])
def test_missing_input_does_not_block_other_outputs(
    spark, cafes, tmp_path, out, dataset
):
    inputs = replace(cafes, **{dataset: str(tmp_path / "absent")})
    with pytest.raises(StepsFailed, match=f"failed: {dataset}"):
        run_clean_job(spark, inputs, OutputFolder(str(out)))
    assert len(list(out.glob("*/_SUCCESS"))) == 4


def test_supports_undeclared_attributes_and_custom_signup_field(
    spark, cafes, tmp_path, out
):
    businesses = [
        {"attributes": {"Dogs": True, "a.b": "x"}},
        {"hours": {"Holiday": "9:0-12:0"}},
    ]
    inputs = replace(
        cafes,
        business=write_json_lines(tmp_path / "b.json", businesses),
        user=write_json_lines(tmp_path / "u.json", [{"joined": "2015-06-01"}]),
        signup_field="joined",
    )
    cleaned = run_clean_job(spark, inputs, OutputFolder(str(out)))
    extra_fields_df = cleaned["business"].rows.select("Dogs", "`a.b`", "Holiday")
    assert_rows_equal(extra_fields_df, [("true", "x", "NA"), ("NA", "NA", "9:0-12:0")])
    assert_rows_equal(cleaned["user"].rows.select("joined"), [("2015-06-01",)])


def test_schema_discovery_handles_businesses_without_nested_fields(
    spark, cafes, tmp_path, out
):
    business_path = write_json_lines(
        tmp_path / "b.json", [{"name": "a", "hours": {}}, {"name": "b"}]
    )
    inputs = replace(cafes, business=business_path)
    cleaned = run_clean_job(spark, inputs, OutputFolder(str(out)))["business"]
    assert_rows_equal(cleaned.rows.select("name"), [("a",), ("b",)])
    assert (cleaned.audit["null_hours"], cleaned.audit["null_attributes"]) == (1, 2)


def test_rejects_attribute_that_collides_with_column(spark, cafes, tmp_path, out):
    business_path = write_json_lines(
        tmp_path / "b.json", [{"attributes": {"CITY": "x"}}]
    )
    inputs = replace(cafes, business=business_path)
    with pytest.raises(StepsFailed) as exc_info:
        run_clean_job(spark, inputs, OutputFolder(str(out)))
    assert isinstance(exc_info.value.failures["business"], ColumnCollisionError)


def test_cleans_single_dataset(spark, cafes, out):
    visits = clean_dataset(spark, "checkin", cafes.checkin, str(out)).filter(
        "business_id = 'cd2'"
    )
    assert_rows_equal(visits, [("cd2", date(2019, 12, 30)), ("cd2", date(2021, 1, 1))])


@pytest.mark.parametrize("dataset", DEFINITIONS)
def test_clean_dataset_matches_sql_definition_and_quarantines_malformed_line(
    spark, tmp_path, out, awkward_tables, dataset
):
    source = getattr(
        write_raw_files(tmp_path / "raw", generate_edge_case_rows()), dataset
    )
    with open(source, "a") as file:
        # Deliberately truncated JSON record.
        file.write('{"business_id":"cut\n')
    cleaned = clean_dataset(spark, dataset, source, str(out))
    assert_matches_sql(
        cleaned, load_definition(DEFINITIONS[dataset][1]), awkward_tables
    )
    assert read_json_lines(out / "_broken_lines") == [{"line": '{"business_id":"cut'}]


def test_unknown_fields_and_malformed_lines_are_preserved_and_counted(
    spark, cafes, out
):
    # Deliberately malformed lines and synthetic unknown fields, including one name collision.
    malformed_lines = [
        '{"name":"cut',
        "plain text",
        "plain text",
        "[{}]",
        "{} trailing",
    ]
    unknown_field_lines = [
        '{"date":"x","App.name":1.50,"copies":2,"app.name":0}',
        '{"date":"x","copies":3}',
    ]
    for dataset in DATASET_TABLES:
        with open(getattr(cafes, dataset), "a") as file:
            file.write(
                "\n".join(
                    [
                        *unknown_field_lines,
                        " ",
                        *(malformed_lines if dataset != "tip" else []),
                    ]
                )
            )
    for dataset, result in run_clean_job(spark, cafes, OutputFolder(str(out))).items():
        field_matches_df = result.rows.filter("copies IN ('2', '3')").selectExpr(
            "`App.name` <=> '1.50'"
        )
        assert_rows_equal(field_matches_df, [(True,), (False,)])
        lines = [row["line"] for row in read_json_lines(out / "broken_lines" / dataset)]
        assert Counter(lines) == Counter(malformed_lines if dataset != "tip" else [])
        assert (result.audit["malformed_lines"], result.audit["unkept_fields"]) == (
            len(lines),
            1,
        )
        assert result.audit["rows_read"] == len(CAFE_ROWS[DATASET_TABLES[dataset]]) + 2


def test_large_checkin_list_is_cleaned_and_audited_in_parallel(
    spark, spread_out, cafes, tmp_path, out
):
    checkins = [
        {"business_id": "B", "date": ", ".join(["2021-01-01 10:00:00"] * 200_000)}
    ] * 2
    inputs = replace(cafes, checkin=write_json_lines(tmp_path / "long.json", checkins))
    audit = run_clean_job(spark, inputs, OutputFolder(str(out)))["checkin"].audit
    clean_dataset(spark, "checkin", inputs.checkin, str(out / "alone"))
    for folder in ("checkin", "alone"):
        rows_per_file = [
            len(file.read_bytes().splitlines())
            for file in (out / folder).glob("part-*")
        ]
        assert sum(rows_per_file) == 200_000 and max(rows_per_file) <= 50_000
    metrics = ("rows_read", "rows_distinct", "duplicate_groups", "valid_visits")
    assert [audit[name] for name in metrics] == [2, 1, 1, 200_000]
    assert (
        largest_task_share(
            count_row_copies("checkin", inputs.read(spark, "checkin").records)
        )
        <= 0.25
    )


def test_report_job_on_cafe_data(spark, cafes, out, caplog):
    with caplog.at_level(logging.INFO, "starsift"):
        reports = run_report_job(spark, cafes, OutputFolder(str(out)))

    year_end = date(2019, 12, 30)
    new_year = date(2021, 1, 1)
    monday = date(2021, 1, 4)
    main = ("Cafe Uno", "ab1", "1 Main St", "St pete", "FL", 4.5)
    branch = ("Cafe Uno", "cd2", "2 High St", "Oak", "XX", 4.5)
    ann_rows = [(*location, new_year, "Ann", 4.0) for location in (main, main, branch)]
    cafe = ("Cafe Uno", 4.5)
    assert_rows_equal(reports[DETAIL], [(*branch, year_end, "NA", 3.5), *ann_rows])
    assert_rows_equal(
        reports[BY_USER],
        [(*cafe, year_end, 1, 2019, 3.5, 1), (*cafe, new_year, 53, 2021, 4.0, 3)],
    )
    assert_rows_equal(
        reports[BY_REVIEW],
        [(*cafe, new_year, 53, 2021, 5.0, 5), (*cafe, monday, 1, 2021, 2.0, 1)],
    )
    assert_rows_equal(
        describe_reports(reports),
        [
            (DETAIL, 4, 4, year_end, new_year),
            (BY_USER, 2, 4, year_end, new_year),
            (BY_REVIEW, 2, 6, new_year, monday),
        ],
    )
    assert all(
        parse_logged_preview(caplog, name) == read_json_lines(out / name)
        for name in REPORTS
    )
    assert_rows_equal(spark.sql("SELECT count(*) FROM prepared_checkin"), [(5,)])
    assert not {"attributes", "hours"} & set(spark.table("prepared_business").columns)


@pytest.mark.parametrize("single_file", [False, True])
def test_report_files_are_sorted_and_match_sql_definitions(
    spark, spread_out, tmp_path, out, awkward_tables, single_file, caplog
):
    inputs = write_raw_files(tmp_path / "raw", generate_edge_case_rows())
    caplog.set_level(logging.INFO, "starsift")
    reports = run_report_job(
        spark, inputs, OutputFolder(str(out), single_file=single_file)
    )
    for name in REPORTS:
        assert parse_logged_preview(caplog, name) == read_json_lines(out / name)[:5]
        assert_matches_sql(reports[name], load_definition(name), awkward_tables)
        assert (len(list((out / name).glob("part-*"))) == 1) == single_file
        name_col = "name" if name == DETAIL else "BusinessName"
        date_col = "checkinDate" if name == DETAIL else "CheckinDate"
        sort_keys = [
            (name_col in r, r.get(name_col, ""), r[date_col])
            for r in read_json_lines(out / name)
        ]
        assert sort_keys == sorted(sort_keys)


def test_rerun_writes_only_failed_report(spark, cafes, out):
    with pytest.raises(StepsFailed, match=BY_USER):
        run_report_job(spark, cafes, FailingOutputFolder(str(out)))
    assert {marker.parent.name for marker in out.glob("*/_SUCCESS")} == {
        DETAIL,
        BY_REVIEW,
    }
    mtimes_before = get_file_mtimes(out)

    assert run_report_job(spark, cafes, OutputFolder(str(out)))[BY_USER].count() == 2
    assert mtimes_before.items() < get_file_mtimes(out).items()
