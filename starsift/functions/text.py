"""Column expressions for comma-separated lists, tokenization and null placeholders."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    when,
)

from starsift.schemas import MISSING_TEXT, NULL_PLACEHOLDER


def split_list_items(packed: Column | str) -> Column:
    """Split a comma-separated string, trimming spaces and dropping empty items."""
    return array_remove(split(trim(packed), " *, *"), "")


def list_labels(packed: Column | str) -> Column:
    """Split a comma-separated string into distinct lowercase items, dropping the null placeholder."""
    return array_distinct(
        array_remove(split_list_items(lower(packed)), NULL_PLACEHOLDER.lower())
    )


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase words of consecutive Unicode letters, preserving order."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def normalize_alphanumeric(text: Column | str) -> Column:
    """Lowercase the text and keep only Unicode letters and the digits 0 to 9."""
    return regexp_replace(lower(text), r"[^\p{L}0-9]+", "")


def or_missing(text: Column) -> Column:
    """Replace nulls and the source's null placeholder with ``NA``."""
    return when(text != NULL_PLACEHOLDER, text).otherwise(MISSING_TEXT)
