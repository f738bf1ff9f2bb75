"""Split an ordered table into contiguous shards of similar byte size, using only Spark built-ins.

Rows are sorted once. A row's global byte offset is the total size of all preceding partitions plus
a running sum within its own, so no row-level window spans more than one partition. Offsets are
computed from sizes alone; the full rows are shuffled only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
)

from starsift.llm.tables import pack_row, settle, unpack_row
from starsift.sources.tables import write_table

ID_BYTES = 8


def text_bytes(text: Column | str) -> Column:
    """Return a text's size for sharding: its UTF-8 byte length (0 if null) plus ``ID_BYTES``."""
    return coalesce(octet_length(text), lit(0)).cast("long") + ID_BYTES


def _sort_with_positions(
    df: DataFrame, size: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows, adding a partition id (``part``) and a sequential id within it (``place``)."""
    size = greatest(size.cast("long"), lit(0))
    keyed = df.select(pack_row(), struct(*order_by).alias("key"), size.alias("size"))
    # Salt with the input partition id to spread identical rows across partitions and limit skew.
    partitioned = keyed.withColumn("origin", spark_partition_id())
    partitioned = partitioned.repartitionByRange(
        "key", "size", "origin"
    ).sortWithinPartitions("key", "size")
    position = monotonically_increasing_id().alias("place")
    # Range boundaries are sampled, so materialize the result before anything depends on them.
    return settle(
        partitioned.select("row", "size", spark_partition_id().alias("part"), position),
        "rows",
    )


def _exclusive_prefix_sum(
    column: str, order_by: str, *partition_by: Column | str
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(column).over(window) - col(column)


def _compute_shard_ranges(sorted_df: DataFrame, num_shards: int) -> DataFrame:
    """Return one position range per partition and shard; fewer than partitions + shards in all."""
    partition_sizes = sorted_df.groupBy("part").agg(F.sum("size").alias("bytes"))
    offsets = partition_sizes.select(
        "part",
        _exclusive_prefix_sum("bytes", "part").alias("offset"),
        greatest(F.sum("bytes").over(Window.partitionBy()), lit(1)).alias("total"),
    )
    start = col("offset") + _exclusive_prefix_sum("size", "place", "part")
    midpoint_shard = expr(
        f"cast(2 * start + size AS decimal(20)) * {int(num_shards)} div (2 * total)"
    )
    return (
        sorted_df.join(broadcast(offsets), "part")
        .withColumn("start", start)
        .groupBy(
            "part",
            least(midpoint_shard, lit(num_shards - 1)).cast("int").alias("shard"),
        )
        .agg(F.min("place").alias("first_place"), count("*").alias("places"))
        .withColumn("first_slot", _exclusive_prefix_sum("places", "part", "shard"))
    )


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a ``shard`` and a consecutive ``slot`` within it, both zero-based, in sort order.

    The total ``size`` is split into equal ranges, and each row is assigned to the shard containing
    its midpoint. A shard therefore differs from its target size by at most the largest row, and
    may be empty if a row exceeds the target. A null or negative size is treated as 0.

    Rows are sorted by ``order_by`` with nulls first, and ties are broken by size. Remaining ties,
    such as duplicate rows, get adjacent slots in arbitrary order. Existing ``shard`` and ``slot``
    columns are replaced and all others are preserved. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be at least 1, not {num_shards}")
    sorted_df = _sort_with_positions(df, size, order_by)
    offset_in_range = col("place") - col("first_place")
    assigned = sorted_df.join(
        broadcast(_compute_shard_ranges(sorted_df, num_shards)), "part"
    ).filter(offset_in_range.between(0, col("places") - 1))
    return unpack_row(
        assigned, {"shard": col("shard"), "slot": col("first_slot") + offset_in_range}
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one ``shard=N`` partition per shard without a shuffle. Each file is sorted by slot."""
    write_table(sharded.sortWithinPartitions("shard", "slot"), path, "shard")
