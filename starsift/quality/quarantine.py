"""Quarantine rows that fail type validation."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from starsift.operators.checks import all_of, fails_type_check
from starsift.sources.tables import store_table


class QuarantineResult(NamedTuple):
    valid: DataFrame
    quarantined: DataFrame


def quarantine_invalid_rows(
    df: DataFrame, expected_types: Mapping[str, str], path: str
) -> QuarantineResult:
    """Write each full, distinct row to the ``verdict=valid`` or ``verdict=quarantined`` partition.

    Quarantined rows list their ``failed_columns``; ``is_bad`` is true if every checked column failed.
    Both partitions come from a single write, so they are committed together and never overlap.
    """
    failures = {
        name: fails_type_check(name, expected_types[name])
        for name in df.columns
        if name in expected_types
    }
    failed_columns = concat_ws(
        ",", *(when(is_invalid, name) for name, is_invalid in failures.items())
    )
    flagged_df = df.distinct().withColumns(
        {"failed_columns": failed_columns, "is_bad": all_of(failures.values())}
    )
    status = when(col("failed_columns") == "", "valid").otherwise("quarantined")
    stored_df = store_table(flagged_df.withColumn("verdict", status), path, "verdict")
    return QuarantineResult(
        stored_df.filter(col("verdict") == "valid").select(*df.columns),
        stored_df.filter(col("verdict") == "quarantined").drop("verdict"),
    )
