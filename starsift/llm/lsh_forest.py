"""Candidate generation for a Jaccard similarity join using a MinHash LSH forest.

Each tree is a trie over a few MinHash values per text, stored as sorted labels, in which a node is
a run of labels with a common prefix (Bawa, Condie and Ganesan, "LSH Forest", 2005). Two texts with
similarity ``s`` collide at depth ``d`` of a tree with probability ``s ** d``.

Each text starts at its leaves and shortens its prefixes only as far as the target recall requires.
Shared boilerplate produces oversized nodes of unrelated texts. However, shorter prefixes make
similar texts collide in more trees, so more oversized nodes can be skipped. The search stops at the
first depth where all of them can be skipped. Only a text with no such depth, such as one of
thousands of near-duplicates, also probes its oversized leaves. Nodes are never truncated.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from starsift.llm.arrays import RaggedArray, list_array, mix64
from starsift.llm.tables import settle
from starsift.operators.skew import lookup_join

# A label is 64 bits: a hash of the tree and the shortest prefix, then a byte per deeper level.
_LEVELS = 3
_LEVEL_BITS = 8
_MAX_DEPTH = 16


class LshForest:
    """Finds each pair with similarity ``threshold`` with probability at least ``recall``.

    The false negative rate is much lower for more similar pairs. A node with more than ``crowd``
    texts is considered oversized.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        recall: float = 0.999,
        trees: int = 32,
        crowd: int = 64,
    ):
        self.threshold = threshold
        self.trees = trees
        self.crowd = crowd
        min_collisions = {
            depth: self._sure_meetings(threshold**depth, (1 - recall) / _LEVELS)
            for depth in range(_MAX_DEPTH, 0, -1)
        }
        self.depths = [depth for depth, count in min_collisions.items() if count][
            :_LEVELS
        ]
        if not self.depths or threshold > 1:
            raise ValueError(
                f"{trees} trees cannot reach recall {recall} at {threshold}"
            )
        self.meetings = [min_collisions[depth] for depth in self.depths]

    def _sure_meetings(self, collision_prob: float, failure_prob: float) -> int:
        """Return a lower bound on the number of trees in which a pair collides.

        The bound holds with probability at least ``1 - failure_prob``.
        """
        binomial_pmf = (
            math.comb(self.trees, k)
            * collision_prob**k
            * (1 - collision_prob) ** (self.trees - k)
            for k in range(self.trees)
        )
        return sum(cdf <= failure_prob for cdf in accumulate(binomial_pmf))

    def labels(self, hash_sets: RaggedArray) -> pa.ListArray:
        """Compute one label per tree for each set of 64-bit hashes. Empty sets get no labels."""
        non_empty = np.flatnonzero(hash_sets.counts)
        hashes = hash_sets.values.astype(np.uint32)
        starts = hash_sets.offsets[non_empty]
        seeds = mix64(np.arange(1, self.depths[0] * self.trees + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        minhashes = np.array(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        digits = mix64(minhashes + seeds[:, None]).reshape(
            self.depths[0], self.trees, len(non_empty)
        )
        labels = digits[: self.depths[-1]].sum(axis=0)
        for digit in digits[self.depths[-1] :]:
            labels = labels << _LEVEL_BITS | digit >> (64 - _LEVEL_BITS)
        flat_labels = pa.array(labels.T.ravel().view(np.int64))
        return list_array(
            np.repeat(non_empty, self.trees), flat_labels, len(hash_sets.counts)
        )


def _find_colliding_leaves(texts: DataFrame, forest: LshForest) -> DataFrame:
    """Find leaves that share a node with another leaf; ``climb`` is the lowest shared level."""
    num_levels = len(forest.depths)

    def compare_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            diff_bits = labels[1:] ^ labels[:-1]
            distances = sum(
                diff_bits >> (_LEVEL_BITS * level) != 0 for level in range(num_levels)
            )
            # Assume a collision at batch boundaries; the node size filter drops false positives.
            distances = np.pad(distances, 1).astype(np.int32)
            min_level = np.minimum(distances[:-1], distances[1:])
            yield batch.append_column("climb", pa.array(min_level)).filter(
                min_level < num_levels
            )

    leaves = texts.select("digest", "weight", explode("labels").alias("label"))
    sorted_leaves = leaves.repartitionByRange("label", "digest").sortWithinPartitions(
        "label"
    )
    schema = "digest binary, weight long, label long, climb int"
    return settle(sorted_leaves.mapInArrow(compare_neighbours, schema), "leaves")


def assign_candidate_nodes(texts: DataFrame, forest: LshForest) -> DataFrame:
    """Select the nodes to probe for each text, given its ``digest``, ``weight`` and ``labels``.

    Two texts are a candidate pair if their ``nodes`` overlap. ``home`` is the minimum digest hash
    among the members of a text's nodes, so near-duplicates usually share the same value. Texts
    that share no node with another text are omitted.
    """
    max_level = len(forest.depths) - 1
    level = explode(sequence("climb", lit(max_level))).alias("level")
    node_id = xxhash64("level", expr(f"shiftright(label, level * {_LEVEL_BITS})"))
    paths = _find_colliding_leaves(texts, forest).select(
        "digest", "weight", "label", level
    )
    paths = paths.withColumn("node", node_id).drop("label")
    nodes = (
        paths.groupBy("node")
        .agg(F.count("*").alias("size"), F.min(xxhash64("digest")).alias("first"))
        .filter("size > 1")
        .select("node", "first", (col("size") > forest.crowd).alias("crowded"))
    )
    stop_levels = (
        when(count_if(col("crowded") & (col("level") == level)) < min_collisions, level)
        for level, min_collisions in enumerate(forest.meetings)
    )
    paths_by_text = (
        lookup_join(paths, nodes, "node")
        .groupBy("digest", "weight")
        .agg(
            collect_list(struct("node", "level", "first", "crowded")).alias("path"),
            coalesce(*stop_levels).alias("stop"),
        )
    )
    probed_nodes = F.filter(
        "path",
        lambda node: when(node.crowded, isnull("stop") & (node.level == 0)).otherwise(
            node.level <= coalesce("stop", lit(max_level))
        ),
    )
    candidates = paths_by_text.withColumn("path", probed_nodes).filter(size("path") > 0)
    locality_key = array_min("path.first").alias("home")
    nodes = col("path.node").alias("nodes")
    return settle(candidates.select("digest", "weight", locality_key, nodes), "visits")
