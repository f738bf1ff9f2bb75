"""Tests for the command-line interface."""

from dataclasses import astuple

import pytest

from starsift.catalog import QUERIES
from starsift.cli import main
from tests.made_up import CAFE_ROWS
from tests.support import write_raw_files, read_json_lines

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def inputs(tmp_path) -> list[str]:
    return list(astuple(write_raw_files(tmp_path / "raw", CAFE_ROWS))[:5])


def test_list_describes_every_query_in_one_line(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(QUERIES) and all(line.endswith(".") for line in lines)


def test_clean_in_compatible_mode(inputs, tmp_path):
    assert (
        main(["clean", *inputs, str(tmp_path / "out"), "--compatible", "--single-file"])
        == 0
    )
    visits = dict(
        visit.values() for visit in read_json_lines(tmp_path / "out" / "checkin")
    )
    assert visits == {"Ab1": "2021-01-01", "Cd2": "2019-12-30"}


def test_failed_output_returns_nonzero_exit_code(inputs, tmp_path):
    assert (
        main(["clean", str(tmp_path / "absent"), *inputs[1:], str(tmp_path / "out")])
        == 1
    )


def test_report(inputs, tmp_path):
    assert main(["report", *inputs, str(tmp_path / "out")]) == 0
    assert len(read_json_lines(tmp_path / "out" / "checkin_tip_detail")) == 4


def test_query_writes_its_result(cafe_tables, tmp_path):
    output = str(tmp_path / "out")
    command = ["query", "duplicate_tip_groups", cafe_tables]
    assert main([*command, "--output", output, "--format", "json"]) == 0
    assert [(tip["text"], tip["copies"]) for tip in read_json_lines(output)] == [
        ("try the pie", 2)
    ]


def test_store_option_is_rejected_for_queries_that_persist_nothing(
    cafe_tables, tmp_path
):
    with pytest.raises(SystemExit):
        main(["query", "audit_tips", cafe_tables, "--store", str(tmp_path)])
