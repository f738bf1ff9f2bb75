"""For every set, the sets that are most like it by Jaccard similarity; exact.

Two sets are compared only if a member brings them together, so a member of n sets costs n² steps.
The few members of very many sets would cost nearly all of that, and are never expanded: each is a
bit in a mask that every set carries. Among the sets that share equally many of these bits with a
mask, the smallest are the most similar, so a few of them stand for all the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    ceil,
    col,
    desc,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starsift.operators.skew import lookup_join, top_n_per_group, with_group_totals
from starsift.session import shuffle_partitions
from starsift.sources.workspace import materialize

SETS_PER_BLOCK = 512
_MASK_BITS = 63


def _hot_member_bit(memberships: DataFrame, block_sets: int) -> Column:
    """A bit of its own for each of the busiest members, and 0 for all others."""
    busy = memberships.groupBy("member").count().filter(col("count") > block_sets)
    members = [
        row.member for row in busy.orderBy(desc("count"), "member").take(_MASK_BITS)
    ]
    bits = lit([0, *(2**place for place in range(len(members)))]).cast("array<long>")
    return bits[
        array_position(lit(members).cast("array<string>"), col("member")).cast("int")
    ]


def _cooccurrences(memberships: DataFrame, block_sets: int) -> DataFrame:
    """A row of ``set`` and ``other`` for each member that they share, each set with itself too.

    A member's sets are dealt into blocks, and each pair of blocks is a join key of its own.
    """
    sized = with_group_totals(
        memberships, ["member"], blocks=ceil(F.count("*") / block_sets)
    )
    own = pmod(xxhash64("set"), col("blocks"))
    every = explode(sequence(lit(0), col("blocks") - 1))
    tile = ["member", "row", "column"]
    partitions = shuffle_partitions(memberships.sparkSession)
    left = sized.select("member", own, every, "set").toDF(*tile, "set")
    right = sized.select("member", every, own, "set").toDF(*tile, "other")
    # A stated number of partitions is not merged by the size of the input, which is small here.
    return left.repartition(partitions, *tile).join(right, tile).select("set", "other")


def _candidates_from_masks(
    sets: DataFrame, count: int, min_shared: int, block_sets: int
) -> DataFrame:
    """Each ``set`` with every ``other`` that busy members alone could bring among its best."""
    masked = sets.filter(bit_count("mask") >= min_shared)
    places = F.filter(
        lit(list(range(_MASK_BITS))), lambda place: getbit("mask", place) == 1
    )
    bits = (
        masked.select("mask")
        .distinct()
        .select("mask", explode(places))
        .toDF("set", "member")
    )
    close_masks = (
        _cooccurrences(bits, block_sets)
        .selectExpr(
            "set AS own_mask", "other AS mask", "bit_count(set & other) AS shared"
        )
        .filter(col("shared") >= min_shared)
        .distinct()
    )
    # One more than is asked for, because a set may find itself among them.
    smallest = top_n_per_group(masked, ["mask"], ["size", "set"], count + 1)
    offers = lookup_join(close_masks, smallest, "mask")
    best = top_n_per_group(offers, ["own_mask", "shared"], ["size", "set"], count + 1)
    by_mask = best.selectExpr("own_mask AS mask", "set AS other")
    return lookup_join(masked, by_mask, "mask").select("set", "other")


def find_most_similar_sets(
    memberships: DataFrame,
    count: int,
    min_shared: int,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Each set's ``count`` most similar others that share at least ``min_shared`` (≥ 1) members.

    Takes rows of non-null texts ``set`` and ``member``; repeats change nothing. Gives ``set``,
    ``position`` from 1, ``other``, ``shared`` and ``similarity``. Ties go to the smaller name.
    ``block_sets`` only shapes the work.
    """
    memberships = materialize(
        memberships.select("set", "member").distinct(), "memberships"
    )
    marked = memberships.withColumn("bit", _hot_member_bit(memberships, block_sets))
    sets = marked.groupBy("set").agg(
        F.count("*").alias("size"), bit_or("bit").alias("mask")
    )
    sets = materialize(sets, "sets")
    direct = _cooccurrences(marked.filter("bit = 0"), block_sets).withColumn(
        "met", lit(1)
    )
    indirect = _candidates_from_masks(sets, count, min_shared, block_sets).withColumn(
        "met", lit(0)
    )
    pairs = direct.union(indirect).filter("set != other").groupBy("set", "other")
    described = lookup_join(pairs.agg(F.sum("met").alias("met")), sets, "set")
    scored = (
        lookup_join(described, sets.toDF("other", "other_size", "other_mask"), "other")
        .withColumn("shared", expr("met + bit_count(mask & other_mask)"))
        .filter(col("shared") >= min_shared)
        .withColumn("similarity", expr("shared / (size + other_size - shared)"))
    )
    best = top_n_per_group(scored, ["set"], [desc("similarity"), "other"], count)
    return best.select("set", "position", "other", "shared", "similarity")
