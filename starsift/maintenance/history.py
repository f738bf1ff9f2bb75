"""Business version history with validity intervals (slowly changing dimension, SCD Type 2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from starsift.operators.merge import newest_per_key
from starsift.operators.ordered import (
    RunningAggregate,
    assign_slices,
    aggregate_over_slices,
)
from starsift.plans.activity import filter_and_normalize_ids

TRACKED_COLUMNS = ("name", "stars", "is_open")


def build_business_history(
    updates: DataFrame, tracked_columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build one numbered version for each update that changes any of the ``tracked_columns``.

    A version is valid until the next one starts. Timestamp ties use the highest ``update_id``.
    """
    keys, order_by = ["business_id"], ["changed_at"]
    projected = filter_and_normalize_ids(updates, "business_id").select(
        *keys, *order_by, "update_id", *tracked_columns
    )
    snapshots = newest_per_key(projected, [*keys, *order_by], ["update_id"]).select(
        *keys, *order_by, struct(*tracked_columns).alias("state")
    )
    previous = RunningAggregate("max", struct(*order_by, "state"))
    with_previous = aggregate_over_slices(
        assign_slices(snapshots, keys, order_by), keys, order_by, previous=previous
    )
    changes = with_previous.filter(
        ~col("state").eqNullSafe(col("previous.state"))
    ).drop("previous")
    versions = aggregate_over_slices(
        changes,
        keys,
        order_by,
        earlier=RunningAggregate("sum", lit(1)),
        valid_to=RunningAggregate("min", col("changed_at"), later=True),
    )
    return versions.select(
        *keys,
        (col("earlier") + 1).cast("int").alias("version"),
        "state.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )
