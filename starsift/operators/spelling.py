"""Fuzzy matching of strings with an edit distance of one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    bit_xor,
    col,
    expr,
    greatest,
    length,
    lit,
    overlay,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from starsift.operators.dedupe import digest


def _prefix_suffix_hashes(texts: DataFrame) -> DataFrame:
    """Hash the prefix and suffix at every split of a string, skipping zero or one character.

    Characters are hashed with their offset from the start or the end, so a running XOR gives all
    prefix (``head``) and suffix (``tail``) hashes in linear time.
    """
    chars_with_sentinel = array_append(array_remove(split("text", ""), ""), "")
    with_length = texts.select("id", "scope", "text", length("text").alias("length"))
    # Repartition first to shuffle one row per string and avoid recomputing its digest per character.
    characters = with_length.repartition("id").select(
        "id",
        "scope",
        "length",
        posexplode(chars_with_sentinel).alias("at", "character"),
    )
    forward_hash = xxhash64("character", "at")
    backward_hash = expr("xxhash64(character, length - at)")
    full_window = Window.partitionBy("id")
    running_window = full_window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hashed = characters.select(
        "id",
        "scope",
        "at",
        bit_xor(forward_hash)
        .over(running_window)
        .bitwiseXOR(forward_hash)
        .alias("head"),
        bit_xor(backward_hash)
        .over(running_window)
        .bitwiseXOR(bit_xor(backward_hash).over(full_window))
        .alias("rest"),
        backward_hash.alias("own"),
    )
    return hashed.selectExpr(
        "id", "scope", "at", "head", "explode(array(rest, rest ^ own)) tail"
    )


def find_one_edit_pairs(
    df: DataFrame, keys: Sequence[str], text_column: str
) -> DataFrame:
    """Find row pairs, as structs ``a`` and ``b``, with equal keys and strings one edit apart.

    An edit inserts, deletes or replaces one character, and ``a`` holds the string that sorts first.
    Strings must be unique per key.

    There is no all-pairs comparison. Only strings that share a prefix/suffix split are joined, and
    a split matches at most one string per character of the alphabet. Strings may be of any length.
    """
    texts = df.dropna(subset=[*keys, text_column]).select(
        digest(df, [*keys, text_column]).alias("id"),
        xxhash64(lit(0), *keys).alias("scope"),
        col(text_column).alias("text"),
        struct(*df.columns).alias("row"),
    )
    splits = _prefix_suffix_hashes(texts)
    candidates = splits.join(
        splits.withColumnRenamed("id", "other"), ["scope", "at", "head", "tail"]
    )
    candidates = (
        candidates.filter("id != other")
        .groupBy("id", "other")
        .agg(F.min("at").alias("at"))
    )
    for id_column, side in (("id", "a"), ("other", "b")):
        candidates = candidates.join(
            texts.select("id", "row").toDF(id_column, side), id_column
        )
    a, b = col("a"), col("b")
    for key in keys:
        candidates = candidates.filter(a[key] == b[key])
    # Hashes can collide, so verify each candidate: the strings must be equal once the edited
    # character is removed from the longer one (or from both, if they have the same length).
    max_length = greatest(length(a[text_column]), length(b[text_column]))
    edit_position = col("at") + 1
    shortened_a, shortened_b = (
        when(
            length(text) == max_length, overlay(text, lit(""), edit_position, 1)
        ).otherwise(text)
        for text in (a[text_column], b[text_column])
    )
    return candidates.filter(
        (a[text_column] < b[text_column]) & (shortened_a == shortened_b)
    ).select("a", "b")
