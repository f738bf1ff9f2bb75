"""Repeated joins against a large table that is shuffled only once, for iterative algorithms."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from starsift.session import cached, shuffle_partitions
from starsift.sources.workspace import materialize

ROWS_PER_PARTITION = 2**18


@contextmanager
def repeated_join(
    facts: DataFrame, key: str, rows_per_part: int = ROWS_PER_PARTITION
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``facts`` with a lookup table on ``key``.

    Within the context, ``facts`` stays cached, partitioned and sorted, so only the lookup side is
    shuffled. Adaptive query execution cannot split cached partitions, so hot keys are salted up
    front. If an executor is lost, its partitions are recomputed from ``facts``.
    """
    required_salts = ceil(count("*") / rows_per_part).alias("_parts")
    hot_keys = materialize(
        facts.groupBy(key).agg(required_salts).filter("_parts > 1"), "hot_keys"
    )
    num_salts = coalesce("_parts", lit(1))
    join_keys = [key, "_part"]
    salt = pmod(xxhash64(*facts.columns), num_salts).alias("_part")
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("_part")
    salted = facts.join(hot_keys, key, "left").select(*facts.columns, salt)
    partitioned = salted.repartition(shuffle_partitions(facts.sparkSession), *join_keys)

    with cached(partitioned.sortWithinPartitions(*join_keys)) as cached_facts:
        # Spark only knows a cache's partitioning once it has been materialized.
        cached_facts.count()

        def join(lookup: DataFrame) -> DataFrame:
            replicated = lookup.join(hot_keys, key, "left").select(
                *lookup.columns, all_salts
            )
            return cached_facts.join(replicated, join_keys).drop("_part")

        yield join
