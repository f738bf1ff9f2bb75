"""Column expressions for validating and aggregating star ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, try_divide, when

MIN_STARS = 1.0
MAX_STARS = 5.0
NEUTRAL_STARS = 3.0


def is_valid_rating(stars: str = "stars") -> Column:
    """Return whether the rating is within the valid range. NaN is invalid."""
    return col(stars).between(MIN_STARS, MAX_STARS)


def rating_or_null(stars: str = "stars") -> Column:
    """Return the rating if it is valid, otherwise null so that aggregates ignore it."""
    return when(is_valid_rating(stars), col(stars))


def rating_totals() -> list[Column]:
    """Return the ``ratings`` and ``star_sum`` aggregates, which unlike a mean can be rolled up."""
    return [
        count(rating_or_null()).alias("ratings"),
        F.sum(rating_or_null()).alias("star_sum"),
    ]


def mean_rating(
    star_sum: Column | str = "star_sum", rating_count: Column | str = "ratings"
) -> Column:
    """Compute the mean rating from a sum and a count, or null if there are no ratings."""
    return try_divide(star_sum, rating_count)


def clip_to_scale(estimate: Column) -> Column:
    """Clip an estimate to the valid rating range."""
    return greatest(lit(MIN_STARS), least(lit(MAX_STARS), estimate))
