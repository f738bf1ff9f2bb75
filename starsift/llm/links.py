"""Per-row link counts and cluster assignments from links between similar rows.

Rows with identical content form one *item*, identified by their smallest id and the content digest.
A group of near-duplicates has quadratically many links, so links are aggregated within the task
that finds them. Each task emits *partial counts*: for every linked item, the number of rows it
links to and its ``leader``, the smallest item in its connected component within that task.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    greatest,
    isnull,
    least,
    lit,
    struct,
)

from starsift.llm.tables import settle
from starsift.operators.reshape import union_all
from starsift.operators.skew import forget_partitioning, lookup_join


def deduplicate_by_digest(df: DataFrame, *content_columns: str) -> DataFrame:
    """Return one row per non-null ``digest`` with its ``item``, ``copies`` and content columns.

    Items sort by their smallest ``id``, nulls last, and then by digest.
    """
    min_id = F.min("id")
    item = struct(min_id.isNull().alias("unnamed"), min_id.alias("id"), "digest").alias(
        "item"
    )
    content_aggs = (first(name).alias(name) for name in content_columns)
    with_digest = df.filter(col("digest").isNotNull())
    return with_digest.groupBy("digest").agg(
        item, count("*").alias("copies"), *content_aggs
    )


def link_count_schema(items: DataFrame) -> str:
    item_type = items.schema["item"].dataType.simpleString()
    return f"item {item_type}, links long, leader {item_type}"


class LinkCounter:
    """Aggregates links between items within one task, using memory linear in the item count."""

    def __init__(self, items: pa.StructArray, copies: pa.Array):
        self._items = items
        self._copies = copies.to_numpy()
        self._links = np.zeros(len(items), np.int64)
        self._roots = np.arange(len(items))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the items at these indices. Each link must be added only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def rows(self) -> pa.RecordBatch:
        linked = np.flatnonzero(self._links)
        sort_keys = [(field.name, "ascending") for field in self._items.type]
        linked = linked[pc.sort_indices(self._items.take(linked), sort_keys).to_numpy()]
        _, leader_indices, component_ids = np.unique(
            self._roots[linked], return_index=True, return_inverse=True
        )
        items = self._items.take(linked)
        columns = [
            items,
            self._links[linked],
            items.take(leader_indices[component_ids]),
        ]
        return pa.record_batch(columns, ["item", "links", "leader"])


def _replace_with_roots(edges: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the items in ``column`` with their leaders and flag updated rows as ``moved``."""
    joined = edges.join(
        leaders.select("item", "leader").toDF(column, "next"), column, "left"
    )
    replaced = joined.withColumn(column, coalesce("next", column))
    return replaced.select("item", "leader", col("next").isNotNull().alias("moved"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(greatest("item", "leader"), least("item", "leader"))
    return endpoints.toDF("item", "leader").filter("item != leader")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``item`` to its ``leader``, the smallest item in its connected component.

    Each iteration points every item at its smallest neighbour, flattens the resulting trees by
    pointer jumping, and contracts the edges onto the roots. Every two iterations at least halve the
    number of items that still have edges. The per-task results are mostly star graphs already, so
    this usually converges in one or two iterations.
    """
    edges, roots = _orient_edges(edges), None
    while not edges.isEmpty():
        parents = edges.groupBy("item").agg(F.min("leader").alias("leader"))
        parents = parents if roots is None else parents.union(roots)
        while True:
            parents = settle(
                _replace_with_roots(parents, "leader", forget_partitioning(parents)),
                "hooks",
            )
            if parents.filter("moved").isEmpty():
                break
        roots = parents.drop("moved")
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "item", roots), "leader", roots
        )
        edges = settle(_orient_edges(contracted), "edges")
    return edges if roots is None else roots


def cluster_items(df: DataFrame, partial_counts: DataFrame) -> DataFrame:
    """Return each ``digest`` with its number of ``links`` per row and its cluster's ``leader``."""
    partial_counts = settle(partial_counts, "tallies")
    duplicate_counts = deduplicate_by_digest(df).selectExpr(
        "item", "copies - 1 AS links", "item AS leader"
    )
    combined = union_all(
        [
            duplicate_counts,
            partial_counts.drop("leader"),
            find_component_roots(partial_counts),
        ]
    )
    return combined.groupBy(col("item.digest").alias("digest")).agg(
        F.sum("links").alias("links"), F.min("leader").alias("leader")
    )


def assign_row_clusters(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``id``, ``n_links``, ``class_id`` and ``kept`` for each row.

    A row with a null digest forms a singleton cluster.
    """
    is_leader = col("leader.id").eqNullSafe(col("id")) & (
        col("leader.digest") == col("digest")
    )
    return lookup_join(df, clusters, "digest", "left").select(
        "id",
        coalesce("links", lit(0)).alias("n_links"),
        coalesce("leader.id", "id").alias("class_id"),
        (isnull("digest") | is_leader).alias("kept"),
    )
