"""Tests that streaming queries match their batch definitions across micro-batches and restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from starsift.catalog import QUERIES
from starsift.definitions import load_definition
from starsift.schemas import TIP_SCHEMA
from starsift.streaming import queries, tips
from starsift.streaming.runtime import read_file_stream
from tests.made_up import generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_parquet_file,
    read_json_lines,
    write_json_lines,
    write_tables,
)

STREAMED_TABLES = {
    "stream_upsert_reviews": ["review_updates"],
    "stream_checkins_by_review_rating": ["reviews"],
    "stream_review_sessions": ["reviews"],
    "stream_weekly_checkins": ["checkins"],
    "stream_json_line_audit": ["json_lines"],
    "stream_clean_tips": ["tips"],
    "stream_checkin_tip_matches": ["checkins", "tips"],
}


def delete_last_commit(store_dir) -> None:
    """Delete the latest commit log entry to simulate a crash between sink write and Spark commit."""
    commits_dir = store_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_output_is_exactly_once_across_restarts(spark, tmp_path, name):
    rows = generate_edge_case_rows()
    streamed_tables = STREAMED_TABLES[name]
    store_dir = tmp_path / "store"
    tables = write_tables(
        tmp_path, **{table: rows[table] for table in rows.keys() - streamed_tables}
    )
    for batch_index in range(3):
        for table in streamed_tables:
            append_parquet_file(tmp_path, table, rows[table][batch_index::3])
        assert_matches_sql(
            QUERIES[name](spark, tables, str(store_dir)), load_definition(name), tables
        )
        if batch_index == 1:
            delete_last_commit(store_dir)


def test_late_review_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_sessions(*times: str) -> list[tuple]:
        append_parquet_file(
            tmp_path,
            "reviews",
            [{"user_id": "U", "date": f"2021-06-01 {t}"} for t in times],
        )
        sessions_df = queries.stream_review_sessions(
            spark, str(tmp_path), str(tmp_path / "store")
        )
        return sorted(
            (f"{start:%T}", f"{end:%T}", n)
            for _, start, end, n in sessions_df.collect()
        )

    assert len(ingest_and_get_sessions("10:00:00", "11:00:00", "11:30:01")) == 3
    assert ingest_and_get_sessions("10:30:00", "10:00:00") == [
        ("10:00:00", "11:00:00", 3),
        ("11:30:01", "11:30:01", 1),
    ]


def test_running_stream_cleans_json_files_regardless_of_file_age(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store_dir = tmp_path / "store"
    write_json_lines(input_dir / "monday.json", [{"user_id": "A", "text": "None"}])
    job = tips.clean_tips(
        read_file_stream(spark, str(input_dir), TIP_SCHEMA, batch_bytes=1),
        str(store_dir),
    )
    query = job.start("0 seconds")
    try:
        query.processAllAvailable()
        write_json_lines(
            tmp_path / "tuesday.json", [{"user_id": u, "text": "None"} for u in "Aa"]
        )
        os.utime(tmp_path / "tuesday.json", (1e9, 1e9))
        (tmp_path / "tuesday.json").rename(input_dir / "tuesday.json")
        query.processAllAvailable()
    finally:
        query.stop()
    expected_row = {"user_id": "a", "business_id": "NA", "date": "NA", "text": "NA"}
    assert read_json_lines(store_dir / "output") == [expected_row, expected_row]


def test_stream_join_distributes_state_when_key_becomes_skewed(
    spark, spread_out, tmp_path
):
    def run_stream_join():
        return queries.stream_checkin_tip_matches(
            spark, str(tmp_path), str(tmp_path / "store")
        )

    checkins = [
        {"business_id": f"b{n}", "date": "2021-01-01, 2021-01-01"} for n in range(400)
    ]
    write_tables(tmp_path, checkins=checkins)
    assert run_stream_join().isEmpty()
    tip = {"business_id": "B7", "date": "2021-01-01"}
    texts = list(map(str, range(300)))
    append_parquet_file(tmp_path, "tips", [{**tip, "text": text} for text in texts])
    assert_rows_equal(run_stream_join().select("text"), zip(texts * 2))
    state_reader = spark.read.format("statestore").options(
        joinSide="left", operatorId=0
    )
    state_counts_df = (
        state_reader.load(str(tmp_path / "store" / "progress"))
        .groupBy("partition_id")
        .count()
    )
    partition_sizes = [size for _, size in state_counts_df.collect()]
    assert sum(partition_sizes) == len(texts) and max(partition_sizes) < len(texts) / 2


def test_state_partition_count_is_configurable(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    write_json_lines(input_dir / "tips.json", [{"text": "one"}])
    job = tips.clean_tips(
        read_file_stream(spark, str(input_dir), TIP_SCHEMA), str(tmp_path / "store")
    )
    assert job.catch_up(state_partitions=3).count() == 1
    assert len(list(tmp_path.glob("store/progress/state/0/[0-9]*"))) == 3


def test_stream_fails_if_sink_table_is_ahead_of_checkpoint(spark, tmp_path):
    store_dir = tmp_path / "store"
    for day in ("2021-01-01", "2021-02-01"):
        append_parquet_file(tmp_path, "checkins", [{"business_id": "b", "date": day}])
        queries.stream_weekly_checkins(spark, str(tmp_path), str(store_dir))
    (store_dir / "progress").rename(store_dir / "mislaid")
    with pytest.raises(StreamingQueryException, match="batch 0 does not follow step 1"):
        queries.stream_weekly_checkins(spark, str(tmp_path), str(store_dir))
