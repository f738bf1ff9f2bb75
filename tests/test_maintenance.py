"""Tests for stored tables with repeated, out-of-order and interrupted updates."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import pmod, raise_error, xxhash64

from starsift.definitions import load_definition
from starsift.maintenance import queries
from starsift.maintenance.publishing import publish_reviews
from starsift.maintenance.review_report import LEDGER_BUCKETS, refresh_review_report
from starsift.maintenance.upserts import upsert_businesses
from starsift.operators.merge import add_up
from starsift.sources import stored_table
from starsift.sources.stored_table import StoredTable
from starsift.sources.tables import read_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_file_mtimes,
    create_df,
    table,
)

COUNTS_SCHEMA = "key string, n bigint"


@pytest.fixture
def counts(spark, tmp_path) -> StoredTable:
    return StoredTable(
        spark,
        str(tmp_path / "counts"),
        COUNTS_SCHEMA,
        ["key"],
        partial(add_up, count="n"),
    )


@pytest.mark.parametrize("pending_merges, snapshots", [(1, 4), (2, 2), (50, 1)])
def test_compaction_frequency_does_not_affect_reads(
    spark, counts, monkeypatch, pending_merges, snapshots
):
    monkeypatch.setattr(stored_table, "MAX_PENDING_MERGES", pending_merges)
    monkeypatch.setattr(stored_table, "MAX_PENDING_SHARE", 100)
    assert counts.read().isEmpty() and counts.last_step() == -1
    for changes in [{"a": 1, "b": 1, None: 1}, {"a": 2, None: 4}, {"b": -1}, {"c": 7}]:
        counts.merge(create_df(spark, COUNTS_SCHEMA, changes.items()))

    assert_rows_equal(counts.read(), [("a", 3), (None, 5), ("c", 7)])
    assert_rows_equal(counts.read(1), [("a", 3), ("b", 1), (None, 5)])
    assert_rows_equal(counts.changes(2), [("b", -1)])
    assert len(list(Path(counts.folder).glob("*snapshot"))) == snapshots
    active_files = counts.read().inputFiles()
    assert not any(
        folder in path
        for folder in counts.superseded_folders()
        for path in active_files
    )


def test_interrupted_merge_leaves_table_unchanged(spark, counts):
    changes_df = create_df(spark, COUNTS_SCHEMA, [("a", 1)])
    counts.merge(changes_df)
    with pytest.raises(SparkRuntimeException):
        counts.merge(
            changes_df.repartition(2).withColumn("n", raise_error("lost").cast("long"))
        )
    writer_without_marker = changes_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer_without_marker.parquet(f"{counts.folder}/0000000001_stopped_changes")
    Path(counts.folder, "notes.txt").touch()
    assert_rows_equal(counts.read(), [("a", 1)])

    counts.merge(changes_df)
    assert_rows_equal(counts.read(), [("a", 2)])


def test_business_upserts_are_order_independent_and_idempotent(
    spark, spread_out, tmp_path, awkward_tables
):
    businesses, updates = read_tables(
        spark, awkward_tables, "businesses", "business_updates"
    )
    single_batch_df = upsert_businesses(businesses, updates, str(tmp_path / "at_once"))
    for batch_filter in (
        "update_id >= 50",
        "update_id < 20",
        "update_id BETWEEN 10 AND 60",
    ):
        multi_batch_df = upsert_businesses(
            businesses, updates.filter(batch_filter), str(tmp_path / "batches")
        )
    assert set(businesses.columns) < set(single_batch_df.columns)
    assert_rows_equal(multi_batch_df, single_batch_df)


def test_incremental_refresh_matches_full_rebuild(
    spark, tmp_path, awkward_tables, monkeypatch
):
    table_names = ("checkins", "reviews", "businesses", "review_updates")
    *datasets, updates = read_tables(spark, awkward_tables, *table_names)

    def refresh(batch_filter: str):
        return refresh_review_report(
            *datasets, updates.filter(batch_filter), str(tmp_path)
        )

    assert_matches_sql(
        refresh("false"), load_definition("checkins_by_review_rating"), awkward_tables
    )
    mtimes_before = get_file_mtimes(tmp_path)
    refresh("update_id >= 40")

    original_merge = StoredTable.merge

    def fail_on_report_merge(target_table: StoredTable, changes) -> None:
        if target_table.folder.endswith("report"):
            raise InterruptedError
        original_merge(target_table, changes)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(StoredTable, "merge", fail_on_report_merge)
        refresh("update_id < 20")

    for batch_filter in ("update_id BETWEEN 20 AND 39", "true"):
        assert_matches_sql(
            refresh(batch_filter),
            load_definition("refresh_review_report"),
            awkward_tables,
        )
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()


def test_refresh_reads_and_writes_only_affected_partitions(spark, tmp_path):
    days = [f"{year}-{month:02}-15" for year in range(2018, 2023) for month in (1, 7)]
    reviews = [
        {"review_id": day, "business_id": "b", "date": day, "stars": 1.0}
        for day in days
    ]
    datasets = (
        table(spark, "checkins", [{"business_id": "b", "date": ",".join(days)}]),
        table(spark, "reviews", reviews),
        table(spark, "businesses", [{"business_id": "b"}]),
    )

    def refresh(*reviews_to_update: dict):
        update_rows = [
            review | {"stars": 5.0, "update_id": 1} for review in reviews_to_update
        ]
        updates = table(spark, "review_updates", update_rows)
        return refresh_review_report(*datasets, updates, str(tmp_path))

    refresh()
    updated_ids_df = create_df(spark, "id string", [(days[0],), (days[-1],)])
    buckets = updated_ids_df.select(pmod(xxhash64("id"), LEDGER_BUCKETS)).collect()
    affected_partitions = {
        2018 * 12 + 1,
        2022 * 12 + 7,
        *(bucket for (bucket,) in buckets),
    }

    def list_unaffected_files() -> set[Path]:
        data_files = tmp_path.glob("**/*=*/*.parquet")
        return {
            file
            for file in data_files
            if int(file.parent.name.split("=")[1]) not in affected_partitions
        }

    # Temporarily corrupt the unaffected partitions so the refresh fails if it reads them.
    contents = {file: file.read_bytes() for file in list_unaffected_files()}
    for file in contents:
        file.write_bytes(b"not to be read")
    refresh(reviews[0], reviews[-1])
    for file, content in contents.items():
        file.write_bytes(content)
    assert list_unaffected_files() == contents.keys() and len(contents) > 2 * (
        len(days) - 2
    )
    expected = [(day, 5.0 if day in (days[0], days[-1]) else 1.0) for day in days]
    assert_rows_equal(
        refresh().selectExpr("string(CheckinDate)", "ReviewStars"), expected
    )


def test_publishing_is_idempotent(spark, tmp_path, awkward_tables):
    for _ in range(2):
        months = queries.publish_reviews_by_month(
            spark, awkward_tables, str(tmp_path / "table")
        )
        assert_matches_sql(
            months, load_definition("publish_reviews_by_month"), awkward_tables
        )
    published = spark.read.parquet(str(tmp_path / "table")).drop("month")
    assert_matches_sql(published, load_definition("cleaned_reviews"), awkward_tables)


def test_republishing_overwrites_only_selected_month_partitions(spark, tmp_path):
    def create_reviews(text: str, *days: str):
        return table(spark, "reviews", [{"text": text, "date": day} for day in days])

    folder = tmp_path / "table"
    publish_reviews(
        create_reviews("old", "2021-01-05", "2021-02-05", "2021-03-05"), str(folder)
    )
    january_mtimes = get_file_mtimes(folder / "month=2021-01")
    updated_reviews = create_reviews("new", "2021-01-05", "2021-02-05")
    published = publish_reviews(
        updated_reviews, str(folder), months=["2021-02", "2021-03"]
    )

    assert_rows_equal(
        published.select("month", "text"), [("2021-01", "old"), ("2021-02", "new")]
    )
    assert get_file_mtimes(folder / "month=2021-01") == january_mtimes
