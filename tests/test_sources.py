"""Tests for JSON Lines I/O, workspace directories and session settings."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import length, lit, repeat

from starsift.schemas import DATASET_TABLES
from starsift.session import session_settings
from starsift.sources import workspace
from starsift.sources.json_lines import read_json, store_json, write_json
from starsift.sources.tables import read_table
from tests.support import assert_rows_equal


@pytest.mark.parametrize("name", DATASET_TABLES.values())
def test_json_round_trip_preserves_edge_case_rows(
    spark, tmp_path, awkward_tables, name
):
    df = read_table(spark, awkward_tables, name)
    assert_rows_equal(store_json(df, str(tmp_path / name)), df)


def test_string_over_twenty_million_characters_is_read_in_full(spark, tmp_path):
    checkins_df = spark.range(1).select(
        repeat(lit("2021-01-01,"), 2_000_000).alias("date")
    )
    stored_df = store_json(checkins_df, str(tmp_path / "long"))
    assert_rows_equal(stored_df.select(length("date")), [(22_000_000,)])


def test_write_json_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_json(spark.range(1), str(tmp_path))


def test_schema_inference_sorts_fields_and_keeps_corrupt_records(spark, tmp_path):
    # The second line is deliberately truncated.
    (tmp_path / "lines.json").write_text('{"stars":4,"date":"2021-01-01"}\n{"stars":\n')
    df = read_json(spark, str(tmp_path))
    assert df.dtypes == [
        ("_corrupt_record", "string"),
        ("date", "string"),
        ("stars", "bigint"),
    ]
    assert_rows_equal(df, [(None, "2021-01-01", 4), ('{"stars":', None, None)])


def make_mock_session(master: str, settings: dict) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_session_requires_shared_checkpoint_dir():
    configured_session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.new_work_folder(configured_session, "x").startswith(
        "hdfs:///shared/"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(make_mock_session("yarn", {}))


def test_local_session_creates_and_reuses_checkpoint_dir():
    local_session = make_mock_session("local[2]", {})
    checkpoint_dir = workspace.get_checkpoint_folder(local_session)
    assert (
        Path(checkpoint_dir).is_dir()
        and workspace.get_checkpoint_folder(local_session) == checkpoint_dir
    )


def test_clear_work_folders_removes_only_current_process_dir(spark):
    (file_uri,) = workspace.materialize(spark.range(1).coalesce(1), "x").inputFiles()
    process_dir = Path(urlparse(file_uri).path).parents[1]
    entries_before = set(process_dir.parent.iterdir())
    workspace.clear_work_folders(spark)
    assert entries_before - set(process_dir.parent.iterdir()) == {process_dir}


def test_session_settings_are_restored(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "made.up": "yes"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("made.up", None) is None
