import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import avg, col, create_map, expr, lit, size, split

from starsift.llm.mixing import (
    allocate_copies,
    mix_documents,
    assign_round_robin_weights,
)
from starsift.llm.queries import source_mix
from starsift.llm.tables import read_corpus_table
from tests.llm.support import write_corpus
from tests.support import assert_rows_equal, create_df

COLUMNS = "doc_id long, source string, text string"
WEIGHT_COLUMNS = "source string, weight double"


def expected_redistributed_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_query_meets_redistributed_targets_and_is_deterministic(
    spark, spread_out, sample_tables, tmp_path
):
    source = expr(
        "CASE WHEN doc_id % 3 = 0 THEN 'Hot' WHEN doc_id % 50 > 0 THEN source END"
    )
    skewed_df = read_corpus_table(spark, sample_tables, "documents").withColumn(
        "source", source
    )
    word_counts = {
        row.doc_id: len(row.text.encode().split()) for row in skewed_df.collect()
    }
    result_df = source_mix(spark, write_corpus(tmp_path / "one", documents=skewed_df))
    rows_by_source = defaultdict(list)
    for row in result_df.collect():
        rows_by_source[row.source].append(row)
        assert row.size == word_counts.pop(row.doc_id) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    assert not word_counts and None in sizes
    for source, target in expected_redistributed_targets(sizes).items():
        rows, expected = rows_by_source[source], (sizes[source], pytest.approx(target))
        assert all((row.source_size, row.target) == expected for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
    repartitioned_tables = write_corpus(
        tmp_path / "two", documents=skewed_df.repartition(5)
    )
    assert sorted(source_mix(spark, repartitioned_tables).collect()) == sorted(
        result_df.collect()
    )


def test_samples_documents_with_weighted_probabilities(spark, spread_out):
    rng = random.Random(1)
    rows = [
        (n, "only", (0, 1, 3, 50)[n % 4], rng.randint(1, 99)) for n in range(20_000)
    ]
    docs_df = create_df(spark, "doc_id long, source string, worth int, words int", rows)
    weights_df = create_df(spark, WEIGHT_COLUMNS, [("only", 1.0)])
    result_df = allocate_copies(
        docs_df, weights_df, col("words"), col("worth"), scale=1.5
    )
    means_df = (
        result_df.groupBy("worth")
        .agg(avg("expected_copies"), avg("copies"))
        .sort("worth")
    )
    for (_, expected_mean, sampled_mean), target in zip(
        means_df.collect(), (1, 1.25, 1.75, 2), strict=True
    ):
        assert (expected_mean, sampled_mean) == pytest.approx(
            (target, target), abs=0.02
        )


def test_samples_duplicate_and_null_id_rows_individually(spark, spread_out):
    rows = [(7, "repeated", "a b c")] * 900 + [
        (None, "unnamed", f"text {n}") for n in range(1350)
    ]
    rows += [(n, "plain", "d e f") for n in range(900)]
    docs_df = create_df(spark, COLUMNS, rows).withColumn(
        "tags", create_map("source", "text")
    )
    weights_df = docs_df.select("source", lit(1.0).alias("weight"))

    def count_allocations(df) -> Counter:
        result_df = allocate_copies(df, weights_df, size(split("text", " ")), scale=1.5)
        return Counter(result_df.select("source", "text", "size", "copies").collect())

    allocations = count_allocations(docs_df)
    size_by_source = Counter()
    for row in allocations.elements():
        size_by_source[row.source] += row.size * row.copies
    assert allocations.total() == len(rows) and set(size_by_source.values()) == {4050}
    assert count_allocations(docs_df.repartition(5)) == allocations


def test_handles_edge_cases_invalid_weights_and_column_name_collisions(spark):
    long_text = "word " * 300_000
    upsampled_rows = [
        (1, None, long_text),
        (None, "a", "x y"),
        (2, "a", None),
        (3, "a", ""),
    ]
    upsampled_rows += [(4, "a", "z")] * 2
    excluded_rows = [
        (5, "unlisted", long_text),
        (6, "null", "x"),
        (7, "nan", "x"),
        (8, "negative", "x"),
    ]
    weights = [(None, 1.0), ("a", 0.0), ("a", 2.0)]
    weights += [("null", None), ("nan", math.nan), ("negative", -1.0)]
    extra_cols = {
        name: lit("own") for name in ("size", "copies", "row", "key", "document")
    }
    docs_df = create_df(spark, COLUMNS, upsampled_rows + excluded_rows).withColumns(
        extra_cols
    )
    mixed_df = mix_documents(
        docs_df, create_df(spark, WEIGHT_COLUMNS, weights), scale=5
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(map(tuple, mixed_df.collect())) == Counter(
        (*r, *["own"] * 5) for r in upsampled_rows * 2
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, COLUMNS, [])
    assert_rows_equal(
        mix_documents(empty_df, assign_round_robin_weights(empty_df, (3, 1, 2))), []
    )
