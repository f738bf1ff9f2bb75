"""Mixing sources to target weights by Pareto order sampling.

A source's target size is its weighted share of the mix, capped at a maximum number of copies. As
many full copies of the source as fit are always included. For the remainder, each document has an
inclusion probability proportional to its priority. Documents are ranked by the odds of a uniform
random number divided by their inclusion odds, and selected in that order (Rosén, "On sampling with
probability proportional to size", 1997). The sample size is fixed in words, not documents, so that
it meets the target.

Only sizes are sorted, and the sort is partitioned, so no source has to fit in one task and any
number of sources is supported. The result is one cutoff rank per source, which is applied to the
documents in their existing partitions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from starsift.llm.sharding import assign_shards
from starsift.llm.tables import pack_row, settle, unpack_row
from starsift.llm.words import word_count
from starsift.operators.ordered import RunningAggregate, with_running_aggregates
from starsift.operators.skew import forget_partitioning


def _source_key() -> Column:
    """Build a null-safe join key by wrapping ``source`` in a struct, which is never null."""
    return struct("source").alias("key")


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = documents.select("source", isnull("source").alias("is_null")).distinct()
    ranked = with_running_aggregates(
        sources, [], ["is_null", "source"], place=RunningAggregate("sum", lit(1))
    )
    weight = lit(list(weights))[(col("place") % len(weights)).cast("int")]
    return ranked.select("source", weight.alias("weight"))


def _solve_water_filling(capacities: DataFrame, keys: list[str]) -> DataFrame:
    """Find each group's ``level`` at which ``least(room, level * slope)`` sums to its ``budget``.

    Rows, identified by ``name``, reach capacity in order of ``room / slope``. Assuming that exactly
    the rows before a given row are saturated gives a lower bound on the level. The bound is tight
    for one of the rows, so the maximum is the solution.
    """
    cumulative = with_running_aggregates(
        capacities.filter("slope > 0").withColumn(
            "full_at", col("room") / col("slope")
        ),
        keys,
        ["full_at", "name"],
        held=RunningAggregate("sum", col("room")),
        open_slope=RunningAggregate("sum", col("slope"), later=True),
    )
    return cumulative.groupBy(*keys).agg(
        expr("max((budget - held) / (slope + open_slope)) level")
    )


def _targets(
    doc_sizes: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, target, full copies (``certain``) and remaining ``budget``."""
    source_weights = weights.groupBy(_source_key()).agg(
        F.max(_positive_finite_or_zero(col("weight"))).alias("slope")
    )
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = settle(
        source_sizes.join(source_weights, "key", "left").fillna(0, "slope"), "sources"
    )
    size = col("source_size")
    capacity = col("source_size") * max_copies
    total_size = sources.agg(F.sum(size)).first()[0] or 0
    budget = lit(total_size * scale)
    capacities = sources.withColumns(
        {"name": col("key"), "room": capacity, "budget": budget}
    )
    level = _solve_water_filling(capacities, []).first()[0] or 0.0
    target = least(capacity, col("slope") * level)
    full_copies = coalesce(floor(try_divide(target, size)), lit(0))
    return sources.select(
        "key", size, target, full_copies, target - full_copies * size
    ).toDF("key", "source_size", "target", "certain", "budget")


def _positive_finite_or_zero(value: Column) -> Column:
    value = value.cast("double")
    return when((value > 0) & (value < math.inf), value).otherwise(0.0)


def _inclusion_probability() -> Column:
    return least(coalesce("level", lit(0.0)) * col("priority"), lit(1.0))


def _sampling_rank() -> Column:
    """Return random odds divided by inclusion odds: 0 at probability 1, null at probability 0."""
    uniform = (shiftrightunsigned("ticket", 12) + 0.5) / 2**52
    probability = _inclusion_probability()
    return try_divide(uniform * (1 - probability), (1 - uniform) * probability)


def _resolve_sample_key_collisions(
    df: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Rehash each duplicate sample key (``ticket``) with its row's rank among colliding rows."""
    sort_keys = ["ticket", "priority", xxhash64(col("row").cast("string"))]
    numbered = assign_shards(
        df.join(duplicate_keys, "ticket", "semi"), 1, lit(1), sort_keys
    )
    rehashed = numbered.withColumn("ticket", xxhash64("ticket", "slot")).drop(
        "shard", "slot"
    )
    return df.join(duplicate_keys, "ticket", "anti").unionByName(rehashed)


def _build_sampling_plan(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the priority-to-probability factor ``level`` and the cutoff ``last_rank`` to targets."""
    priority_sizes = doc_sizes.groupBy("key", "priority").agg(
        F.sum("size").alias("room")
    )
    capacities = priority_sizes.join(targets.filter("budget > 0"), "key").selectExpr(
        "key", "priority AS name", "room", "room * priority AS slope", "budget"
    )
    source_levels = settle(
        targets.join(_solve_water_filling(capacities, ["key"]), "key", "left"), "levels"
    )

    ranked = forget_partitioning(doc_sizes.join(source_levels, "key")).withColumn(
        "rank", _sampling_rank()
    )
    ranked = ranked.filter("rank IS NOT NULL")
    rank_sizes = ranked.groupBy("key", "budget", "rank").agg(
        F.sum("size").alias("size")
    )
    rank_sizes = with_running_aggregates(
        rank_sizes, ["key"], ["rank"], before=RunningAggregate("sum", col("size"))
    )
    selected = rank_sizes.filter("before + size / 2 <= budget")
    cutoffs = selected.groupBy("key").agg(F.max("rank").alias("last_rank"))
    return settle(source_levels.join(cutoffs, "key", "left"), "plan")


def allocate_copies(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    priority: Column | None = None,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies``, the number of times each document appears in the mix.

    The mix is ``scale`` times the total ``size``, split among sources by their ``weight`` in
    ``weights``. Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed to the other sources by weight. A source deviates from its target by at most half
    its largest document. The default ``priority`` is the logarithm of the size, since short
    fragments are the least useful to upsample. The random draw depends only on ``seed``,
    ``doc_id`` and size, so results are reproducible.

    Also adds ``size``, ``source_size``, ``target`` and ``expected_copies``. Existing columns with
    these names are overwritten; all others are preserved. Null is treated as a regular source. A
    size, weight or priority that is missing, null or not a positive number counts as 0. If a source
    has several weights, the largest is used. Rows with the same id and size, such as duplicates or
    rows with null ids, are numbered by content and sampled individually. Empty input produces
    empty output.
    """
    size = greatest(size.cast("long"), lit(0))
    packed = documents.select(
        pack_row(), _source_key(), size.alias("size"), lit(priority).alias("priority")
    )
    packed = packed.withColumns(
        {
            "priority": _positive_finite_or_zero(
                log1p("size") if priority is None else col("priority")
            ),
            "ticket": xxhash64(lit(seed), "row.doc_id", "size"),
        }
    )
    doc_sizes = settle(packed.drop("row"), "sizes")
    duplicate_keys = settle(
        doc_sizes.groupBy("ticket").count().filter("count > 1").drop("count"), "tickets"
    )
    if not duplicate_keys.isEmpty():
        packed = _resolve_sample_key_collisions(packed, duplicate_keys)
        doc_sizes = settle(packed.drop("row"), "sizes")
    plan = _build_sampling_plan(
        doc_sizes, _targets(doc_sizes, weights, scale, max_copies)
    )
    extra_copy = when(_sampling_rank() <= col("last_rank"), 1).otherwise(0)
    output_columns = {name: col(name) for name in ("size", "source_size", "target")} | {
        "expected_copies": col("certain") + _inclusion_probability(),
        "copies": (col("certain") + extra_copy).cast("int"),
    }
    return unpack_row(packed.join(plan, "key"), output_columns)


def mix_documents(
    documents: DataFrame, weights: DataFrame, **options: object
) -> DataFrame:
    """Emit each row once per copy assigned by ``allocate_copies``, using word count as the size."""
    packed = documents.select(pack_row().alias("document"), "doc_id", "source", "text")
    allocated = allocate_copies(packed, weights, word_count("text"), **options)
    repeated = allocated.select("document", explode(array_repeat(lit(0), "copies")))
    return repeated.select("document.*")
