"""Synthetic corpora and reference implementations of the operators."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from starsift.definitions import load_definition
from starsift.sources.tables import table_path
from tests.support import SPARK_TYPES, assert_rows_equal, create_df

DOCUMENT_COLUMNS = "doc_id long, text string"


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, DOCUMENT_COLUMNS, rows).repartition(3)


def random_words(
    count: int, seed: object, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]


def random_text(count: int, seed: object) -> str:
    """Generate random text in which every third word is a stop word."""
    rng = random.Random(str(seed))
    words = random_words(count, seed)
    stop_words = ("the", "of", "and", "to", "in")
    return " ".join(
        rng.choice(stop_words) if i % 3 == 1 else word for i, word in enumerate(words)
    )


def brute_force_components(
    rows: Sequence[tuple], has_edge: Callable[..., bool]
) -> list[tuple]:
    """Return (id, degree, minimum id in component) per (id, content) row by comparing all pairs."""
    neighbors = [set() for _ in rows]
    for a, b in combinations(range(len(rows)), 2):
        if has_edge(rows[a][1], rows[b][1]):
            neighbors[a].add(b)
            neighbors[b].add(a)
    component_ids = {}
    for start in range(len(rows)):
        visited, frontier = set(), {start} - component_ids.keys()
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - visited
        ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        component_ids |= dict.fromkeys(visited, min(ids, default=None))
    return [(row[0], len(neighbors[i]), component_ids[i]) for i, row in enumerate(rows)]


def assert_matches_reference_sql(
    actual: DataFrame, query_name: str, tables_path: str
) -> None:
    with duckdb.connect() as connection:
        for path in Path(tables_path).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        expected = connection.sql(load_definition(query_name))
        expected_types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert actual.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(actual, expected.fetchall())


def write_corpus(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(table_path(str(folder), name))
    return str(folder)
