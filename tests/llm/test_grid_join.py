import math

import numpy as np
from pyspark.sql.functions import lit

from starsift.llm import grid_join
from starsift.llm.grid_join import find_near_duplicate_vectors
from starsift.llm.queries import embedding_duplicates
from tests.llm.support import (
    assert_matches_reference_sql,
    brute_force_components,
    write_corpus,
)
from tests.support import assert_rows_equal, create_df

COLUMNS = "vec_id long, embedding array<double>"


def test_query_matches_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(150, 64))[np.maximum(rng.integers(-75, 150, 900), 0)]
    vectors = (centroids + rng.normal(size=centroids.shape) * 0.22).tolist()
    embeddings_df = create_df(
        spark,
        "vec_id long, embedding array<float>",
        enumerate([*vectors, *vectors[:50]]),
    )
    tables = write_corpus(tmp_path, embeddings=embeddings_df)
    assert_matches_reference_sql(
        embedding_duplicates(spark, tables), "embedding_duplicates", tables
    )


def test_prunes_distant_blocks_without_missing_matches(spark, spread_out, monkeypatch):
    rng = np.random.default_rng(2)
    angles = rng.uniform(0, 2 * math.pi, 400)
    plane_basis = np.linalg.qr(rng.random((5, 2)))[0].T
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)]) @ plane_basis
    original_close_blocks = grid_join.close_blocks
    block_pair_dfs = []

    def spy_close_blocks(*args):
        block_pair_dfs.append(original_close_blocks(*args))
        return block_pair_dfs[0]

    monkeypatch.setattr(grid_join, "close_blocks", spy_close_blocks)
    embeddings_df = create_df(spark, COLUMNS, enumerate(unit_vectors.tolist()))
    result_df = find_near_duplicate_vectors(
        embeddings_df, threshold=0.999, block_rows=10
    )
    expected = brute_force_components(
        list(enumerate(unit_vectors)), lambda a, b: a @ b >= 0.999
    )
    assert_rows_equal(result_df.drop("kept"), expected)
    assert block_pair_dfs[0].count() < 40 * 41 / 2 / 4


def test_handles_edge_cases_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(10 + i, vector) for i, vector in enumerate(invalid_vectors * 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (3, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (2, [1e-300, 0.0]),
        (None, [1.0, 0.1]),
    ]
    expected += [
        (3, 3, 2, False),
        (2, 3, 2, True),
        (2, 3, 2, True),
        (None, 3, 2, False),
    ]
    rows += [
        (1, [1.0, 0.0, 0.0]),
        (4, [1.0, 0.0, 0.1]),
        (None, [0.0, 1.0]),
        (3, [-1.0] * 5000),
    ]
    expected += [
        (1, 1, 1, True),
        (4, 1, 1, False),
        (None, 0, None, True),
        (3, 0, 3, True),
    ]
    extra_cols = {name: lit("own") for name in ("id", "digest", "kept", "vector")}
    assert_rows_equal(
        find_near_duplicate_vectors(
            create_df(spark, COLUMNS, rows).withColumns(extra_cols)
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_df(spark, COLUMNS, [])).isEmpty()
