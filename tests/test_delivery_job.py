"""Tests for cleaning files of unknown schema. All lines, including malformed ones, are synthetic."""

from pathlib import Path

import pytest

from starsift.cli import main
from starsift.jobs.delivery import clean_delivery, describe_columns
from starsift.sources.outputs import OutputFolder
from starsift.sources.raw_files import RawFiles
from tests.support import assert_rows_equal, get_file_mtimes, read_json_lines

MALFORMED_LINES = [
    '{"cut":"of',
    "retrying ",
    "retrying ",
    '[{"listed":1}]',
    '{"followed":1} by text',
]
LINES = {
    "business": [
        '{"business_id":"Ab","postal_code":1.50,"attributes":{"Dogs":"yes","a.b":null},"owner":1}',
        '{"owner":1,"attributes":{"Dogs":"yes"},"postal_code":1.50,"business_id":"Ab"}',
        '{"business_id":"Ab","postal_code":1.50,"attributes":{"Dogs":"yes"},"owner":2}',
        '{"postal_code":"None","latitude":1.005,"attributes":"none","hours":null}',
        '{"postal_code":"None","latitude":1.005,"attributes":"lost"}',
    ],
    "checkin": ['{"business_id":"Ab","date":null}'],
    "review": [
        '{"stars":4,"funny":1,"sizes":[1.50,"big"],"device":{"os":"x","beta":null},"extra":{}}',
        '{"funny":1.0,"stars":"4","sizes":[1.50,"big"],"device":{"os":"x"},"extra":{}}',
        '{"date":"2021-06-01 10:00:00","verified":true,"Stars":1,"stars":4.50,"pixels":[[8,6]]}',
        "  ",
        *MALFORMED_LINES,
    ],
    "user": ["{}"],
    "tip": [],
}


def write_delivery(folder: Path, lines_by_dataset: dict[str, list[str]]) -> list[str]:
    for dataset, lines in lines_by_dataset.items():
        (folder / dataset).write_text("".join(line + "\n" for line in lines))
    return [str(folder / dataset) for dataset in LINES]


def records(folder: Path) -> list[dict]:
    return sorted(read_json_lines(folder), key=str)


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("delivery")
    inputs = RawFiles(*write_delivery(folder, LINES))
    output_dir = folder / "out"
    return output_dir, clean_delivery(spark, inputs, OutputFolder(str(output_dir)))


def test_business_deduplication_considers_dropped_fields(delivered):
    output_dir, cleaned = delivered
    populated_record = {
        "Dogs": "yes",
        "a.b": "NA",
        "business_id": "ab",
        "postal_code": "1.50",
    }
    sparse_record = dict.fromkeys(populated_record, "NA") | {"latitude": 1.01}
    assert records(output_dir / "business") == [
        sparse_record,
        sparse_record,
        populated_record,
        populated_record,
    ]
    assert_rows_equal(cleaned["business"].dropped_fields, [("owner",)])


def test_new_and_mixed_type_fields_keep_their_values(delivered):
    output_dir, cleaned = delivered
    assert records(output_dir / "review") == [
        {"date": "2021-06-01", "pixels": [[8, 6]], "stars": "4.50", "verified": True},
        {
            "device": {"os": "x"},
            "extra": {},
            "funny": 1.0,
            "sizes": ["1.50", "big"],
            "stars": "4",
        },
    ]
    assert_rows_equal(cleaned["review"].dropped_fields, [("Stars",)])
    assert records(output_dir / "user") == [{}] and records(output_dir / "tip") == []


def test_malformed_lines_are_preserved_verbatim(delivered):
    assert_rows_equal(
        delivered[1]["review"].broken_lines, [(line,) for line in MALFORMED_LINES]
    )


def test_columns_are_described_even_without_rows(delivered):
    column_stats = describe_columns(delivered[1])
    assert_rows_equal(
        column_stats.filter(
            "dataset IN ('user', 'tip') OR column_name IN ('date', 'Dogs')"
        ),
        [
            ("business", "Dogs", 4, 0, 2, 1),
            ("checkin", "date", 0, 0, 0, 0),
            ("review", "date", 2, 5, 1, 1),
        ],
    )


@pytest.mark.usefixtures("spark")
def test_dataset_failure_is_isolated_and_rerun_skips_completed_datasets(tmp_path):
    lines = dict.fromkeys(LINES, ['{"text":"hello"}'])
    colliding_lines = {"business": ['{"name":"a","attributes":{"Name":"b"}}']}
    command = [
        "clean",
        *write_delivery(tmp_path, lines | colliding_lines),
        str(tmp_path / "out"),
        "--infer",
    ]
    assert main(command) == 1
    tip_mtimes = get_file_mtimes(tmp_path / "out" / "tip")
    write_delivery(tmp_path, {"business": ['{"name":"a"}']})
    assert main(command) == 0
    assert tip_mtimes and get_file_mtimes(tmp_path / "out" / "tip") == tip_mtimes
    assert records(tmp_path / "out" / "business") == [{"name": "a"}]
