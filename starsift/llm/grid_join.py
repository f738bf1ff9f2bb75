"""Find near-duplicate embeddings with an epsilon grid order join.

Unit vectors with cosine similarity of at least ``t`` are within ``epsilon = sqrt(2 - 2t)`` of each
other. Vectors are sorted by their cell in an epsilon-wide grid over the top principal components,
then self-joined by recursively splitting intervals. Projection never increases distance, so
interval pairs whose bounding boxes are more than epsilon apart can be safely pruned (Böhm et al.,
"Epsilon grid order", 2001). Spark runs the recursion down to block level, and it continues inside
a task for each block pair.

The result is exact. The cost is near linear when the top components span many cells, and
quadratic, though evenly distributed across tasks, for isotropic vectors.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lit,
    mode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starsift.llm.arrays import counts_to_offsets, offsets_to_row_indices
from starsift.llm.links import (
    LinkCounter,
    deduplicate_by_digest,
    cluster_items,
    assign_row_clusters,
    link_count_schema,
)
from starsift.llm.tables import settle
from starsift.operators.dedupe import digest
from starsift.operators.ordered import RunningAggregate, with_running_aggregates

_FAN_OUT = 8
_LEAF_ROWS = 256
# Tolerance added to the squared epsilon so rounding cannot prune a pair exactly at the threshold.
_EPSILON = 1e-9


def _normalize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize vectors in double precision, then truncate or zero-pad them to ``width``."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    lengths = pc.list_value_length(vectors).to_numpy()
    offsets = counts_to_offsets(lengths)
    # Scale by the largest component first so the squares do not overflow or underflow.
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    values /= np.repeat(
        np.sqrt(np.add.reduceat(values * values, offsets[:-1])), lengths
    )
    if (lengths == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(vectors), width))
    in_bounds = (
        np.arange(len(values)) - offsets[offsets_to_row_indices(offsets)] < width
    )
    matrix[np.arange(width) < lengths[:, None]] = values[in_bounds]
    return matrix


def _compute_principal_axes(items: DataFrame, width: int, count: int) -> np.ndarray:
    """Return the top principal axes as columns, using second moments aggregated in Spark."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), _normalize_vectors(batch["vector"], width)]
            )
            gram += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.tril(gram))
        yield pa.record_batch(
            [flat_indices, gram.flat[flat_indices]], ["cell", "value"]
        )

    partial_sums = items.select("vector").mapInArrow(
        compute_moments, "cell long, value double"
    )
    flat_indices, values = (
        partial_sums.groupBy("cell").agg(F.sum("value")).toArrow().columns
    )
    lower = np.zeros((width + 1, width + 1))
    lower.flat[flat_indices.to_numpy()] = values.to_numpy()
    scatter = lower[1:, 1:] - np.outer(lower[1:, 0], lower[1:, 0]) / max(lower[0, 0], 1)
    return np.linalg.eigh(scatter, "L")[1][:, ::-1][:, :count]


class _Grid(NamedTuple):
    axes: np.ndarray
    threshold: float

    @property
    def squared_epsilon(self) -> float:
        return 2 - 2 * self.threshold + _EPSILON

    def project(self, vectors: pa.ListArray) -> np.ndarray:
        return _normalize_vectors(vectors, len(self.axes)) @ self.axes

    def close_leaves(
        self, points: np.ndarray, a: slice, b: slice
    ) -> Iterator[tuple[slice, slice]]:
        """Yield leaf interval pairs from ``a`` and ``b`` with bounding boxes within epsilon."""
        if a.stop - a.start < b.stop - b.start:
            a, b = b, a
        gaps = np.maximum(
            points[a].min(0) - points[b].max(0), points[b].min(0) - points[a].max(0)
        )
        if np.square(gaps.clip(0)).sum() > self.squared_epsilon:
            return
        if a.stop - a.start <= _LEAF_ROWS:
            yield a, b
            return
        middle = (a.start + a.stop) // 2
        low = slice(a.start, middle)
        high = slice(middle, a.stop)
        pairs = (
            [(low, low), (low, high), (high, high)] if a == b else [(low, b), (high, b)]
        )
        for pair in pairs:
            yield from self.close_leaves(points, *pair)

    def join_blocks(self, blocks: list[pa.StructArray]) -> pa.RecordBatch:
        """Count the links between two blocks, or within a single block."""
        items, copies, vectors = pa.concat_arrays(blocks).flatten()
        normalized = _normalize_vectors(vectors, len(vectors[0]))
        counter = LinkCounter(items, copies)
        first = slice(0, len(blocks[0]))
        last = slice(len(normalized) - len(blocks[-1]), len(normalized))
        for a, b in self.close_leaves(
            np.asfortranarray(self.project(vectors)), first, last
        ):
            is_similar = normalized[a] @ normalized[b].T >= self.threshold
            if is_similar.any():
                left, right = np.nonzero(
                    np.triu(is_similar, 1) if a == b else is_similar
                )
                counter.add(left + a.start, right + b.start)
        return counter.rows()


def _bounding_box(low: str, high: str, grid: _Grid) -> list[Column]:
    axes = range(grid.axes.shape[1])
    return [
        array(*(F.min(col(low)[axis]) for axis in axes)).alias("low"),
        array(*(F.max(col(high)[axis]) for axis in axes)).alias("high"),
    ]


def _build_blocks(items: DataFrame, grid: _Grid, block_rows: int) -> DataFrame:
    """Split items in grid order into numbered blocks, each with its members and bounding box."""

    @arrow_udf("array<double>")
    def project_vectors(vectors: pa.Array) -> pa.Array:
        points = grid.project(vectors)
        offsets = np.arange(0, points.size + 1, points.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, points.ravel())

    cell = transform("point", lambda x: floor(x / math.sqrt(grid.squared_epsilon)))
    projected = items.withColumns(
        {"width": size("vector"), "point": project_vectors("vector")}
    )
    ordered = with_running_aggregates(
        projected.withColumn("cell", cell),
        ["width"],
        ["cell", "digest"],
        place=RunningAggregate("sum", lit(1)),
    )
    members = collect_list(struct("place", "item", "copies", "vector"))
    sorted_members = transform(
        sort_array(members), lambda member: member.dropFields("place")
    )
    grouped = ordered.groupBy(
        "width", expr(f"place div {int(block_rows)}").alias("block")
    )
    blocks = grouped.agg(
        sorted_members.alias("members"), *_bounding_box("point", "point", grid)
    )
    return settle(blocks, "blocks")


def close_blocks(blocks: DataFrame, grid: _Grid, count: int) -> DataFrame:
    """Return the candidate block pairs ``a <= b`` that remain after bounding box pruning."""
    num_levels = next(level for level in range(1, 64) if _FAN_OUT**level >= count)
    pairs = blocks.filter("block = 0").selectExpr("width", "block AS a", "block AS b")
    for level in reversed(range(num_levels)):
        interval = expr(f"block div {_FAN_OUT**level}")
        boxes = blocks.groupBy("width", interval).agg(
            *_bounding_box("low", "high", grid)
        )
        for side in "ab":
            children = sequence(
                col(side) * _FAN_OUT, col(side) * _FAN_OUT + (_FAN_OUT - 1)
            )
            side_boxes = boxes.toDF("width", side, f"low_{side}", f"high_{side}")
            pairs = pairs.withColumn(side, explode(children)).join(
                side_boxes, ["width", side]
            )
        gaps = transform(
            arrays_zip("low_a", "high_a", "low_b", "high_b"),
            lambda axis: greatest(
                axis.low_a - axis.high_b, axis.low_b - axis.high_a, lit(0.0)
            ),
        )
        squared_distance = aggregate(gaps, lit(0.0), lambda acc, gap: acc + gap * gap)
        pairs = (
            pairs.filter("a <= b")
            .filter(squared_distance <= grid.squared_epsilon)
            .select("width", "a", "b")
        )
    return pairs


def _compute_link_counts(
    items: DataFrame, threshold: float, dimensions: int, block_rows: int
) -> DataFrame:
    count, width = items.agg(F.count("*"), mode(size("vector"), True)).first()
    grid = _Grid(_compute_principal_axes(items, width or 1, dimensions), threshold)
    blocks = _build_blocks(items, grid, block_rows)
    pairs = close_blocks(blocks, grid, math.ceil(count / block_rows))
    for side in "ab":
        members = blocks.select("width", "block", "members").toDF(
            "width", side, f"of_{side}"
        )
        # Force a sort-merge join: compressed blocks can wrongly appear small enough to broadcast.
        pairs = pairs.join(members.hint("merge"), ["width", side])

    def join_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(*batch.columns):
                yield grid.join_blocks(
                    [block.values for block in pair if block.is_valid]
                )

    block_pairs = pairs.selectExpr("of_a", "if(a = b, NULL, of_b) AS of_b")
    return block_pairs.mapInArrow(join_pairs, link_count_schema(items))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    dimensions: int = 16,
    block_rows: int = 4096,
) -> DataFrame:
    """Link all rows whose ``embedding`` values have cosine similarity of at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of other rows directly
    linked), ``component_id`` (smallest ID in its connected component, including its own) and
    ``kept`` (whether the row has that ID). The grid uses the top ``dimensions`` principal
    components, and each task joins pairs of blocks of up to ``block_rows`` rows.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked.
    Vectors of different lengths are not linked to each other. IDs need not be unique: duplicate
    rows link to each other and get the same result, and null IDs sort last. Other columns are
    ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, unlike {threshold}")
    df = embeddings.selectExpr("vec_id AS id", "embedding AS vector")
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists("vector", lambda x: x != 0)
    df = settle(
        df.withColumn("digest", when(is_valid, digest(df, ["vector"]))), "vectors"
    )
    items = settle(deduplicate_by_digest(df, "vector"), "items")
    clusters = cluster_items(
        df, _compute_link_counts(items, threshold, dimensions, block_rows)
    )
    return assign_row_clusters(df, clusters).toDF(
        "vec_id", "n_links", "component_id", "kept"
    )
