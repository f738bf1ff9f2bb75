"""Date parsing helpers. Invalid strings return null, and results are time zone independent."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    extract,
    lit,
    ltrim,
    month,
    substring,
    trim,
    when,
    year,
)

_DATE_PATTERN = r"^\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d\z"


def day_of(text: Column | str) -> Column:
    """Parse the ``yyyy-MM-dd`` date at the start of the string, ignoring leading spaces."""
    trimmed = ltrim(text)
    return when(
        trimmed.rlike(_DATE_PATTERN), substring(trimmed, 1, 10).try_cast("date")
    )


def time_of(text: Column | str) -> Column:
    """Parse a local timestamp that exactly matches ``yyyy-MM-dd HH:mm:ss`` after trimming spaces."""
    trimmed = trim(text)
    return when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def epoch_seconds(local_time: Column) -> Column:
    """Return whole seconds since 1970-01-01, treating every day as 86,400 seconds."""
    return (local_time - lit("1970-01-01").cast("timestamp_ntz")).cast("long")


def iso_year(date: Column | str) -> Column:
    """Return the ISO week-numbering year, e.g. 2020 for 2021-01-01."""
    return extract(lit("YEAROFWEEK"), date)


def month_number(date: Column | str) -> Column:
    """Return a month index that increases by one each calendar month."""
    return year(date) * 12 + month(date)
