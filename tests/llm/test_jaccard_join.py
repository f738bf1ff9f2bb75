import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit

from starsift.llm import jaccard_join
from starsift.llm.arrays import RaggedArray, counts_to_offsets
from starsift.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_documents,
)
from starsift.llm.lsh_forest import LshForest, assign_candidate_nodes
from starsift.llm.queries import text_duplicates
from starsift.llm.tables import read_corpus_table
from tests.llm.support import (
    brute_force_components,
    make_documents,
    random_words,
    random_text,
)
from tests.support import assert_rows_equal, create_df


def brute_force(rows: list[tuple]) -> list[tuple]:
    def get_shingles(text: str) -> set[bytes]:
        words = text.encode().lower().split()
        return {
            b" ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
        }

    def is_similar(a: set, b: set) -> bool:
        intersection_size = len(a & b) if 0.8 <= len(a) / len(b) <= 1.25 else 0
        return intersection_size / (len(a) + len(b) - intersection_size) >= 0.8

    return brute_force_components(
        [(doc_id, get_shingles(text)) for doc_id, text in rows], is_similar
    )


def component_labels(sets: np.ndarray) -> np.ndarray:
    offsets = np.arange(0, sets.size + 1, sets.shape[1])
    return np.array(LshForest().labels(RaggedArray(sets.ravel(), offsets)).to_pylist())


def test_query_matches_brute_force(spark, sample_tables):
    rows = (
        read_corpus_table(spark, sample_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [(*row, row[0] == row[2]) for row in brute_force(rows)]
    assert_rows_equal(text_duplicates(spark, sample_tables), expected)


def test_handles_large_cluster_chain_and_boilerplate_with_small_slices(
    spark, spread_out
):
    rng = random.Random(1)
    base_words = random_words(120, 1)
    chain_words = random_words(500, 2)
    texts = [
        " ".join(word if rng.random() > 0.012 else f"w{i}" for word in base_words)
        for i in range(300)
    ]
    texts += [" ".join(chain_words[start : start + 94]) for start in range(0, 400, 10)]
    texts += [
        f"{random_text(60, 'footer')} {random_text(rng.randint(2, 90), n)}"
        for n in range(300)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force(rows)
    options = {"forest": LshForest(crowd=8), "slice_bytes": 80_000}
    assert_rows_equal(
        find_near_duplicate_documents(make_documents(spark, rows), **options).drop(
            "kept"
        ),
        expected,
    )
    deduplicated_df = drop_near_duplicates(make_documents(spark, rows), **options)
    assert_rows_equal(
        deduplicated_df,
        [rows[doc_id] for doc_id, _, cluster_id in expected if doc_id == cluster_id],
    )


def test_deduplicating_large_cluster_has_linear_shuffle_volume(spark, monkeypatch):
    rows = [(i, f"{random_text(40, 1)} {i}") for i in range(3000)]
    original_verify = jaccard_join._verify
    shuffled_counts = []

    def spy_verify(items_df, assignments_df, *args):
        shuffled_counts.append(assignments_df.select(explode("partners")).count())
        return original_verify(items_df, assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", spy_verify)
    assert_rows_equal(
        drop_near_duplicates(make_documents(spark, rows), slice_bytes=50_000), rows[:1]
    )
    assert sum(shuffled_counts) < 4 * len(rows)


def test_counting_matches_in_large_cluster_scales_linearly(spark, monkeypatch):
    rows = [(i, f"{random_text(40, 1)} {i % 2900}") for i in range(3000)]
    original_tiles = jaccard_join._tiles
    shuffled_counts = []

    def spy_tiles(items_df, assignments_df):
        shuffled_counts.append(assignments_df.select(explode("partners")).count())
        return original_tiles(items_df, assignments_df)

    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    result_df = find_near_duplicate_documents(
        make_documents(spark, rows), slice_bytes=50_000
    )
    assert_rows_equal(result_df, [(i, 2999, 0, i == 0) for i in range(3000)])
    assert sum(shuffled_counts) < 4 * len(rows)


@given(
    edits=st.lists(st.sets(st.integers(0, 60), max_size=12), min_size=4, max_size=12),
    split=st.integers(0, 3),
    threshold=st.sampled_from([0.5, 0.8, 1.0]),
)
def test_core_sets_are_pairwise_similar(edits, split, threshold):
    sets = [set(range(40)) ^ edit for edit in edits]
    values = np.array(
        [shingle for shingles in sets for shingle in [*shingles, *shingles]], np.uint64
    )
    offsets = counts_to_offsets([2 * len(shingles) for shingles in sets])
    core_indices = jaccard_join.find_core_sets(
        RaggedArray(values, offsets), split, threshold
    )
    assert all(i >= split for i in core_indices)
    for a, b in combinations(core_indices, 2):
        assert len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold


def test_matches_are_counted_once_for_texts_exceeding_slice_size(spark):
    rows = [(i, f"{random_text(300, 1)} {i}") for i in range(12)]
    result_df = find_near_duplicate_documents(
        make_documents(spark, rows), slice_bytes=2000
    )
    assert_rows_equal(result_df, [(i, 11, 0, i == 0) for i in range(12)])


def test_lsh_meets_target_recall_at_similarity_threshold():
    forest = LshForest()
    shingles = np.random.default_rng(1).integers(0, 2**63, (20_000, 50), np.uint64)
    label_xor = component_labels(shingles[:, :45]) ^ component_labels(shingles[:, 5:])
    collision_counts = np.column_stack(
        [(label_xor >> 8 * level == 0).sum(axis=1) for level in range(3)]
    )
    assert (
        forest.depths == [6, 5, 4]
        and (collision_counts >= forest.meetings).all(axis=1).mean() >= 0.999
    )


def test_shorter_prefixes_prune_candidates_from_oversized_buckets(spark):
    shingles = np.random.default_rng(2).integers(0, 2**63, (3000, 200), np.uint64)
    shingles[:, :70] = shingles[0, :70]
    labels = component_labels(shingles)
    _, leaf_indices, leaf_sizes = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    rows = [
        (i.to_bytes(2, "big"), 1, doc_labels)
        for i, doc_labels in enumerate(labels.tolist())
    ]
    signatures_df = create_df(
        spark, "digest binary, weight long, labels array<long>", rows
    )
    assert (
        assign_candidate_nodes(signatures_df, LshForest(crowd=1)).count()
        < (leaf_sizes[leaf_indices] > 1).any(axis=1).sum() / 10
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.1, trees=4)


def test_handles_edge_cases_and_column_name_collisions(spark):
    long_text = random_text(150_000, 1)
    cases = [
        ((5, long_text), (1, 5, True)),
        ((None, f"{long_text} and more"), (1, 5, False)),
        ((6, f"{long_text[:200_000]} {random_text(100_000, 2)}"), (0, 6, True)),
        ((2, "Two  words"), (2, 2, True)),
        ((2, "Two  words"), (2, 2, True)),
        ((3, "two\nwords"), (2, 2, False)),
        ((3, "words two"), (0, 3, True)),
        ((7, ""), (1, 7, True)),
        ((8, ""), (1, 7, False)),
        ((9, " "), (0, 9, True)),
        ((10, None), (0, 10, True)),
        ((None, None), (0, None, True)),
    ]
    extra_cols = {name: lit("own") for name in ("id", "digest", "row", "position")}
    docs_df = make_documents(spark, [row for row, _ in cases]).withColumns(extra_cols)
    assert_rows_equal(
        find_near_duplicate_documents(docs_df),
        [(row[0], *expected) for row, expected in cases],
    )
    deduplicated_rows = {
        (*row, *["own"] * 4) for row, expected in cases if expected[-1]
    }
    assert_rows_equal(drop_near_duplicates(docs_df), deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_documents(make_documents(spark, [])).isEmpty()
