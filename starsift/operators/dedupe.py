"""Detection and removal of exact duplicate rows.

Comparing whole rows would shuffle every review text. Columns needed only for the comparison are
replaced with a SHA-256 digest before the shuffle. Duplicates are collapsed map-side, however many
there are.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sha2,
    substring,
    when,
)
from pyspark.sql.types import AtomicType, DoubleType, FloatType, StructField

from starsift.operators.reshape import quoted

COPIES = "copies"
CHUNK_INDEX = "_piece"
# At this digest length, the probability of any collision among a trillion rows is about 1e-15.
DIGEST_BYTES = 16
LONG_LIST_BYTES = 2**16

_DIGEST = "_digest"
# Matches up to 1,000 items of a comma-separated list, followed by a comma.
_CHUNK_PATTERN = "([^,]*+(?:,[^,]*+(?=,)){0,999}+),"


def _length_prefixed_sql(field: StructField) -> str:
    column = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        # Adding zero normalizes -0.0 to 0.0, since grouping treats them as equal.
        string_expr = f"string({column} + 0)"
    elif isinstance(field.dataType, AtomicType):
        string_expr = f"string({column})"
    else:
        string_expr = f"to_json({column})"
    return f"coalesce(concat(string(octet_length({string_expr})), ':', {string_expr}), '-')"


def digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a binary digest of ``columns`` for null-safe row comparison."""
    encoded_fields = ", ".join(
        _length_prefixed_sql(df.schema[column]) for column in columns
    )
    return expr(f"unhex(left(sha2(concat({encoded_fields}), 256), {2 * DIGEST_BYTES}))")


def _deduplicate_within_batches(hashed: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch by digest, since streaming has no map-side deduplication."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch[_DIGEST]
            yield batch.take(pc.index_in(digests.unique(), digests))

    return hashed.mapInArrow(deduplicate_batches, hashed.schema)


def drop_repeats(df: DataFrame, keep_columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate on all columns and return only ``keep_columns`` (default: all).

    Rows that differ only outside ``keep_columns`` are all retained. In streaming, the state holds
    one digest per distinct row and never expires, because a duplicate may arrive arbitrarily late.
    """
    keep_columns = list(keep_columns or df.columns)
    if df.isStreaming:
        hashed = df.select(*keep_columns, digest(df, df.columns).alias(_DIGEST))
        return (
            _deduplicate_within_batches(hashed).dropDuplicates([_DIGEST]).drop(_DIGEST)
        )
    hash_columns = [column for column in df.columns if column not in keep_columns]
    if not hash_columns:
        return df.select(*map(quoted, keep_columns)).distinct()
    return (
        df.select(*keep_columns, digest(df, hash_columns).alias(_DIGEST))
        .distinct()
        .drop(_DIGEST)
    )


def chunk_long_lists(df: DataFrame, column: str) -> DataFrame:
    """Split long comma-separated lists into one row per chunk, numbered by ``CHUNK_INDEX``.

    Two chunk rows are equal only if their source rows were. The next shuffle distributes the
    chunks independently, so no single task has to explode an entire long list.
    """
    is_long = octet_length(column) > LONG_LIST_BYTES
    chunks = regexp_extract_all(concat(column, lit(",")), lit(_CHUNK_PATTERN))
    # Hash before exploding; in the same select, the full list would be rehashed for every chunk.
    return df.withColumn("_list", when(is_long, sha2(column, 256))).select(
        *(quoted(name) for name in df.columns if name != column),
        "_list",
        posexplode(when(is_long, chunks).otherwise(array(column))).alias(
            CHUNK_INDEX, column
        ),
    )


def deduplicate_list_rows(df: DataFrame, column: str) -> DataFrame:
    """Deduplicate rows, splitting long lists across several rows; see ``chunk_long_lists``."""
    return drop_repeats(chunk_long_lists(df, column)).select(*map(quoted, df.columns))


def hash_text_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Replace the given text columns, if present, with digests that preserve equality and nulls."""
    present_columns = (name for name in columns if name in df.columns)
    return df.withColumns(
        {
            name: substring(sha2(name, 256), 1, 2 * DIGEST_BYTES)
            for name in present_columns
        }
    )


def count_copies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count the rows per distinct combination of ``columns`` (default: all) as ``copies``."""
    return df.groupBy(*(columns or df.columns)).agg(count("*").alias(COPIES))


def duplicate_groups(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the combinations of ``columns`` (default: all) that occur more than once."""
    return count_copies(df, columns).filter(col(COPIES) > 1)
