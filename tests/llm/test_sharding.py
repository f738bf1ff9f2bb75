import zlib
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, spark_partition_id

from starsift.llm.queries import balanced_shards
from starsift.llm.sharding import assign_shards, text_bytes, write_shards
from starsift.llm.tables import read_corpus_table
from tests.llm.support import make_documents
from tests.support import assert_rows_equal


def document_size(text: str | None) -> int:
    return len((text or "").encode()) + 8


def expected_shard_assignments(
    sorted_rows: list[tuple], num_shards: int
) -> list[tuple]:
    sizes = [document_size(text) for _, text in sorted_rows]
    rows_per_shard = Counter()
    assignments = []
    for row, size, end_offset in zip(sorted_rows, sizes, accumulate(sizes)):
        shard = (2 * end_offset - size) * num_shards // (2 * sum(sizes))
        assignments.append((*row, shard, rows_per_shard[shard]))
        rows_per_shard[shard] += 1
    return assignments


def test_query_balances_shards_by_cumulative_size(spark, spread_out, sample_tables):
    rows = (
        read_corpus_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            document_size(text),
            zlib.crc32(text.encode()),
            "bytes",
            shard,
            slot,
            None,
        )
        for doc_id, text, shard, slot in expected_shard_assignments(sorted(rows), 24)
    ]
    assert_rows_equal(balanced_shards(spark, sample_tables), expected)
    shard_sizes = [
        sum(row[1] for row in expected if row[4] == shard) for shard in range(24)
    ]
    assert max(abs(size - sum(shard_sizes) / 24) for size in shard_sizes) <= max(
        row[1] for row in expected
    )


def test_write_handles_edge_cases_and_column_name_collisions(
    spark, spread_out, tmp_path
):
    sorted_rows = [
        (None, None),
        (1, ""),
        (1, "é" * 40_000),
        *[(2, "b" * 9000)] * 20,
        (3, "c" * 10**6),
    ]
    extra_cols = {name: lit("own") for name in ("size", "row", "part", "Shard")}
    docs_df = make_documents(spark, sorted_rows).withColumns(extra_cols)
    write_shards(
        assign_shards(docs_df, 30, text_bytes("text"), ["doc_id"]),
        str(tmp_path / "out"),
    )
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert_rows_equal(
        written_df.select("doc_id", "text", "shard", "slot"),
        expected_shard_assignments(sorted_rows, 30),
    )
    assert_rows_equal(
        written_df.select("size", "row", "part").distinct(), [("own",) * 3]
    )


def test_distributes_duplicate_rows_across_partitions_and_shards(spark, spread_out):
    duplicates_df = spark.range(0, 8000, numPartitions=8).select(lit(1).alias("doc_id"))
    sharded_df = assign_shards(duplicates_df, 4, lit(10), ["doc_id"])
    assert_rows_equal(
        sharded_df, [(1, shard, slot) for shard in range(4) for slot in range(2000)]
    )
    assert (
        sharded_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 2000
    )


def test_handles_empty_input_and_null_or_zero_sizes(spark):
    assert assign_shards(
        make_documents(spark, []), 3, text_bytes("text"), ["doc_id"]
    ).isEmpty()
    blank_docs_df = make_documents(spark, [(2, None), (1, "")])
    sharded_df = assign_shards(blank_docs_df, 3, length("text"), ["doc_id"])
    assert_rows_equal(sharded_df, [(1, "", 0, 0), (2, None, 0, 1)])
