"""Find near-duplicate documents by the Jaccard similarity of their word shingles.

Identical texts are deduplicated before comparison. An LSH forest generates candidates, which are
verified by exact comparison of their shingle sets. Candidate pairs are never materialized. Instead,
texts are grouped by their ``home`` in the forest, and each group is compared with itself and with
every smaller group (by weight) that shares one of its nodes. The texts involved are split into
size-bounded slices, and tasks compare pairs of slices (*tiles*). This avoids skew even when one
group of near duplicates makes up much of the corpus.

A self-join of such a group would still be quadratic, so a large group is first compared with just
one of its slices, in linear time. Jaccard distance satisfies the triangle inequality, so texts
within half the maximum distance of that slice's consensus set form a *core* in which all pairs are
linked. These links are counted without pairwise comparison. Deduplication only needs the clusters,
so in that case it is enough for texts to be connected through the slice.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    shiftleft,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from starsift.llm.arrays import (
    RaggedArray,
    chunk_batches,
    align_batches_to_groups,
    counts_to_offsets,
    concat_ranges,
    find_run_offsets,
    make_text_udf,
)
from starsift.llm.links import (
    LinkCounter,
    deduplicate_by_digest,
    cluster_items,
    assign_row_clusters,
    find_component_roots,
    link_count_schema,
)
from starsift.llm.lsh_forest import LshForest, assign_candidate_nodes
from starsift.llm.tables import pack_row, settle
from starsift.llm.words import Page, Words, hash_ngrams
from starsift.operators.dedupe import DIGEST_BYTES
from starsift.operators.skew import lookup_join, top_n_per_group, with_group_totals

SHINGLE_WORDS = 5
SLICE_BYTES = 2**21
# Fixed weight added to each text's byte size, so the number of pairs per task is also bounded.
_TEXT_OVERHEAD = 2**10
# Shingles in more than this many texts on both sides are counted by matrix multiplication.
_FREQUENT_SHINGLE_THRESHOLD = 8
_MATRIX_COLUMNS = 2**10
_STRIP_ROWS = 2**8
# Tolerance subtracted from the core radius so rounding cannot link a pair below the threshold.
_EPSILON = 1e-9


def hash_shingles(texts: pa.Array, size: int) -> RaggedArray:
    """Return 64-bit hashes of each text's ``size``-word shingles. A shorter text is one shingle."""
    words = Words(Page.of(texts).lower())
    has_words = words.counts > 0
    padded_counts = np.where(has_words, np.maximum(words.counts, size), 0)
    hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], padded_counts - words.counts), 0
    )
    shingle_counts = np.where(has_words, padded_counts - size + 1, 0)
    starts = concat_ranges(counts_to_offsets(padded_counts)[:-1], shingle_counts)
    return RaggedArray(
        hash_ngrams(hashes, size)[starts], counts_to_offsets(shingle_counts)
    )


def _build_incidence_matrix(
    postings: RaggedArray, shingle_ids: np.ndarray, num_sets: int
) -> np.ndarray:
    """Build a binary set-by-shingle matrix, with a 1 where the set contains the shingle."""
    starts = postings.offsets[shingle_ids]
    counts = postings.offsets[shingle_ids + 1] - starts
    matrix = np.zeros((num_sets, len(shingle_ids)), np.float32)
    matrix[
        postings.values[concat_ranges(starts, counts)],
        np.repeat(np.arange(len(shingle_ids)), counts),
    ] = 1
    return matrix


def _count_intersections(
    left: RaggedArray, right: RaggedArray, shape: tuple[int, int]
) -> np.ndarray:
    """Compute the intersection size of each left/right set pair from both sides' posting lists."""
    is_frequent = np.minimum(left.counts, right.counts) > _FREQUENT_SHINGLE_THRESHOLD
    shingle_ids = left.owners
    match_counts = np.where(is_frequent, 0, right.counts)[shingle_ids]
    flat_indices = np.repeat(left.values * shape[1], match_counts)
    flat_indices += right.values[
        concat_ranges(right.offsets[shingle_ids], match_counts)
    ]
    intersections = np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(
        shape
    )
    frequent_ids = np.flatnonzero(is_frequent)
    for start in range(0, len(frequent_ids), _MATRIX_COLUMNS):
        chunk = frequent_ids[start : start + _MATRIX_COLUMNS]
        product = (
            _build_incidence_matrix(left, chunk, shape[0])
            @ _build_incidence_matrix(right, chunk, shape[1]).T
        )
        intersections += product.astype(np.int16)
    return intersections


def _build_inverted_index(sets: RaggedArray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the shingle IDs and set IDs of all unique postings, and the distinct shingle count."""
    codes, uniques = pd.factorize(sets.values)
    postings = np.sort(codes << 32 | sets.owners)
    return *np.divmod(postings[find_run_offsets(postings)[:-1]], 2**32), len(uniques)


def find_core_sets(sets: RaggedArray, split: int, threshold: float) -> np.ndarray:
    """Return the indices of sets close enough to the consensus set to be pairwise similar.

    Only sets from ``split`` onward are returned. The consensus set contains the shingles found in
    a majority of the sets before ``split``, or of all sets if ``split`` is 0.
    """
    num_sets = len(sets.counts)
    shingle_ids, set_ids, num_shingles = _build_inverted_index(sets)
    num_reference = split or num_sets
    consensus = (
        np.bincount(shingle_ids[set_ids < num_reference], minlength=num_shingles)
        > num_reference / 2
    )
    intersections = np.bincount(set_ids[consensus[shingle_ids]], minlength=num_sets)
    distances = 1 - intersections / (
        np.bincount(set_ids, minlength=num_sets) + consensus.sum() - intersections
    )
    return split + np.flatnonzero(
        distances[split:] <= max((1 - threshold) / 2 - _EPSILON, 0)
    )


def find_similar_sets(
    sets: RaggedArray, split: int, threshold: float
) -> Iterator[np.ndarray]:
    """Yield 2 x N index arrays of similar pairs across ``split``, or among all sets if it is 0."""
    num_sets = len(sets.counts)
    shingle_ids, set_ids, num_shingles = _build_inverted_index(sets)
    sizes = np.bincount(set_ids, minlength=num_sets)

    def build_postings(start: int, stop: int) -> RaggedArray:
        in_range = (set_ids >= start) & (set_ids < stop)
        counts = np.bincount(shingle_ids[in_range], minlength=num_shingles)
        return RaggedArray(set_ids[in_range] - start, counts_to_offsets(counts))

    num_left = split or num_sets
    right = build_postings(split, num_sets)
    intersections = _count_intersections(
        build_postings(0, split) if split else right,
        right,
        (num_left, num_sets - split),
    )
    for start in range(0, num_left, _STRIP_ROWS):
        overlaps = intersections[start : start + _STRIP_ROWS]
        union_sizes = (
            sizes[start : start + len(overlaps), None] + sizes[split:] - overlaps
        )
        pairs = np.stack(np.nonzero(overlaps / union_sizes >= threshold)) + [
            [start],
            [split],
        ]
        yield pairs[:, pairs[0] < pairs[1]]


def _assign_slices(candidate_nodes: DataFrame, slice_bytes: int) -> DataFrame:
    """Assign each text a ``slice`` and the ``partners`` to compare it with, per ``host`` group.

    The host group's texts fill the first slices, followed by texts from smaller neighboring groups.
    Host slices are compared with the neighbor slices, and with each other unless their texts are
    already ``connected``.
    """
    needs_self_join = (count_if(~col("connected")) > 1).alias("is_open")
    groups = candidate_nodes.groupBy("home").agg(
        F.sum("weight").alias("weight"), needs_self_join
    )
    group_nodes = candidate_nodes.select(
        "home", explode("nodes").alias("node")
    ).distinct()
    group_nodes = lookup_join(group_nodes, groups, "home").select(
        "node", struct("weight", "home")
    )
    neighbors = (
        group_nodes.toDF("node", "host")
        .join(group_nodes.toDF("node", "guest"), "node")
        .where("guest < host")
        .selectExpr("guest.home", "guest.weight", "host.home AS host")
        .distinct()
    )
    group_pairs = neighbors.unionByName(
        groups.withColumn("host", col("home")), allowMissingColumns=True
    )
    group_pairs = settle(group_pairs, "parties")
    is_host = col("home") == col("host")

    def count_slices(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("weight")).otherwise(0)) / slice_bytes)

    slice_counts = group_pairs.groupBy("host").agg(
        count_slices(is_host), count_slices(~is_host)
    )
    group_pairs = lookup_join(
        group_pairs, slice_counts.toDF("host", "own", "foreign"), "host"
    )
    salt = xxhash64("digest", "host")
    host_slices = col("own")
    neighbor_slices = col("foreign")
    host_partners = sequence(
        when(col("is_open"), 0).otherwise(host_slices),
        host_slices + neighbor_slices - 1,
    )
    return lookup_join(
        candidate_nodes, group_pairs.where("is_open OR foreign > 0"), "home"
    ).select(
        "digest",
        "host",
        when(is_host, pmod(salt, host_slices))
        .otherwise(host_slices + pmod(salt, neighbor_slices))
        .alias("slice"),
        when(is_host, host_partners)
        .otherwise(sequence(lit(0), host_slices - 1))
        .alias("partners"),
    )


def _assign_first_slice_pairs(
    candidate_nodes: DataFrame, slice_bytes: int
) -> DataFrame:
    """Like ``_assign_slices``, but only pair each slice of a large group with its first slice."""
    num_slices = ceil(F.sum("weight") / slice_bytes).alias("slices")
    large_groups = candidate_nodes.groupBy("home").agg(num_slices).where("slices > 2")
    return lookup_join(candidate_nodes, large_groups, "home").selectExpr(
        "digest",
        "home AS host",
        "pmod(xxhash64(digest, home), slices) AS slice",
        "sequence(0, if(slice = 0, slices - 1, 0)) AS partners",
    )


def _regroup_by_cluster(candidate_nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Move each cluster's texts into their own ``home`` group and mark them ``connected``."""
    members = clusters.selectExpr(
        "explode(array(item.digest, leader.digest)) AS digest",
        "xxhash64(leader) AS class",
    )
    return candidate_nodes.join(members.distinct(), "digest", "left").withColumns(
        {"home": coalesce("class", "home"), "connected": isnotnull("class")}
    )


def _tiles(items: DataFrame, seats: DataFrame) -> DataFrame:
    """Repartition and sort texts so each tile (slice pair) is contiguous within one partition."""
    pair_key = shiftleft(least("slice", "partner"), 32) + greatest("slice", "partner")
    exploded = items.join(seats, "digest").withColumn("partner", explode("partners"))
    tile = pair_key.bitwiseXOR(col("host"))
    side = expr("int(sign(slice - partner))")
    tiled = exploded.select(
        tile.alias("tile"), "host", side.alias("side"), "item", "copies", "text"
    )
    return tiled.repartition("tile").sortWithinPartitions("tile", "host", "side")


def _iter_tiles(
    batch: pa.RecordBatch, size: int
) -> Iterator[tuple[int, RaggedArray, int]]:
    """Yield each complete tile's start row, shingle sets and second slice offset (0 if none)."""
    sets = hash_shingles(batch["text"], size)
    tiles, hosts, sides = (batch[name].to_numpy() for name in ("tile", "host", "side"))
    for start, stop in pairwise(find_run_offsets(tiles, hosts)):
        # Sides are -1 and 1, or 0 for a self-join. Skip tiles where hashing left one side empty.
        if sides[start] + sides[stop - 1] == 0:
            offsets = sets.offsets[start : stop + 1]
            tile_sets = RaggedArray(
                sets.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            yield start, tile_sets, np.searchsorted(sides[start:stop], 0)


def _count_core_links(
    items: DataFrame, seats: DataFrame, threshold: float, size: int
) -> DataFrame:
    """Count the links within each core, given the first-slice assignments in ``seats``."""

    def find_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(chunk_batches(batches, "text"), "tile"):
            for start, sets, split in _iter_tiles(batch, size):
                yield batch.select(columns).take(
                    start + find_core_sets(sets, split, threshold)
                )

    tiles = _tiles(items, seats)
    columns = ["host", "item", "copies"]
    members = settle(
        tiles.mapInArrow(
            find_core_members, tiles.select(columns).schema.simpleString()
        ),
        "cores",
    )
    cores = with_group_totals(
        members, ["host"], total=F.sum("copies"), leader=F.min("item")
    )
    return cores.selectExpr("item", "total - copies AS links", "leader")


def _verify(
    items: DataFrame, seats: DataFrame, threshold: float, size: int
) -> DataFrame:
    """Compare the assigned slice pairs by exact Jaccard similarity and return link counts."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(chunk_batches(batches, "text"), "tile"):
            counter = LinkCounter(batch["item"], batch["copies"])
            for start, sets, split in _iter_tiles(batch, size):
                for pairs in find_similar_sets(sets, split, threshold):
                    counter.add(*(pairs + start))
            yield counter.rows()

    return _tiles(items, seats).mapInArrow(compare_tiles, link_count_schema(items))


def _text_digest() -> Column:
    return unhex(substring(sha2("text", 256), 1, 2 * DIGEST_BYTES)).alias("digest")


def _with_digest(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").alias("id"), _text_digest(), "text")


def _compute_signatures(
    documents: DataFrame, forest: LshForest, size: int
) -> DataFrame:
    labels_udf = make_text_udf(
        lambda texts: forest.labels(hash_shingles(texts, size)), "array<long>"
    )
    weight = octet_length("text").cast("long") + _TEXT_OVERHEAD
    signatures = _with_digest(documents).withColumns(
        {"weight": weight, "labels": labels_udf("text")}
    )
    return settle(signatures.drop("text"), "signatures")


def _select_candidates(documents: DataFrame, candidate_nodes: DataFrame) -> DataFrame:
    items = deduplicate_by_digest(_with_digest(documents), "text")
    return settle(items.join(candidate_nodes, "digest", "left_semi"), "candidates")


def find_near_duplicate_documents(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    shingle_words: int = SHINGLE_WORDS,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Link documents whose Jaccard similarity over the full ``text`` meets the forest's threshold.

    Pairs below the threshold are never linked. Returns one row per input row with ``doc_id``,
    ``n_links`` (number of other rows directly linked), ``class_id`` (smallest ID in its connected
    component, including its own) and ``kept`` (whether the row has that ID).

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words is a single shingle, a text without words links only to exact duplicates, and null text
    is never linked. IDs need not be unique: duplicate rows link to each other and get the same
    result, and null IDs sort last. Other columns are ignored, and empty input returns no rows.
    """
    signatures = _compute_signatures(documents, forest, shingle_words)
    candidate_nodes = assign_candidate_nodes(signatures.drop("id").distinct(), forest)
    items = _select_candidates(documents, candidate_nodes)
    first_slice_pairs = _assign_first_slice_pairs(candidate_nodes, slice_bytes)
    core_links = _count_core_links(
        items, first_slice_pairs, forest.threshold, shingle_words
    )
    assignments = _assign_slices(
        settle(_regroup_by_cluster(candidate_nodes, core_links), "visits"), slice_bytes
    )
    link_counts = core_links.union(
        _verify(items, assignments, forest.threshold, shingle_words)
    )
    return assign_row_clusters(
        signatures, cluster_items(signatures, link_counts)
    ).withColumnRenamed("id", "doc_id")


def drop_near_duplicates(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    shingle_words: int = SHINGLE_WORDS,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Keep one full row with the smallest ID per ``find_near_duplicate_documents`` cluster.

    Rows with null text are deduplicated by ID.
    """
    signatures = _compute_signatures(documents, forest, shingle_words)
    candidate_nodes = assign_candidate_nodes(signatures.drop("id").distinct(), forest)
    items = _select_candidates(documents, candidate_nodes)

    def find_edges(seats: DataFrame) -> DataFrame:
        return settle(
            _verify(items, seats, forest.threshold, shingle_words).drop("links"),
            "edges",
        )

    initial_roots = find_component_roots(
        find_edges(_assign_first_slice_pairs(candidate_nodes, slice_bytes))
    )
    remaining_edges = find_edges(
        _assign_slices(
            settle(_regroup_by_cluster(candidate_nodes, initial_roots), "visits"),
            slice_bytes,
        )
    )
    duplicate_digests = find_component_roots(
        initial_roots.union(remaining_edges)
    ).select("item.digest")

    # Exact duplicates are also reduced to one row before the shuffle, so they cannot cause skew.
    dedup_key = coalesce(_text_digest(), unhex(sha2(col("doc_id").cast("string"), 256)))
    keyed = documents.select(pack_row(), dedup_key.alias("digest"))
    deduplicated = top_n_per_group(keyed, ["digest"], [asc_nulls_last("row.doc_id")], 1)
    return deduplicated.join(duplicate_digests, "digest", "left_anti").select("row.*")
