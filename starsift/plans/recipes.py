"""Cleaning recipes for each dataset.

Deduplication runs first, so rows that only become identical through cleaning are all kept. No row
is dropped for being invalid. The ``tidy_*`` functions are the row-level transforms that follow.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import methodcaller

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.functions.places import normalize_city, repair_state
from starsift.operators.cleaning import (
    explode_list,
    fill_missing_texts,
    keep_first_item,
    lowercase_ids,
    round_columns,
    to_days,
)
from starsift.operators.dedupe import deduplicate_list_rows
from starsift.operators.nested import flatten_structs
from starsift.operators.reshape import quoted
from starsift.schemas import MISSING_CATEGORY, NESTED_COLUMNS


def normalize_businesses(businesses: DataFrame) -> DataFrame:
    """Repair states, normalise cities and ids, round coordinates and fill missing categories."""
    return (
        businesses.withColumns(
            {"state": repair_state(col("state")), "city": normalize_city("city")}
        )
        .transform(lowercase_ids)
        .transform(round_columns, "latitude", "longitude")
        .fillna({"categories": MISSING_CATEGORY})
    )


def tidy_businesses(businesses: DataFrame) -> DataFrame:
    """Normalise, sort columns by name, flatten attributes and hours, and fill missing strings."""
    return (
        normalize_businesses(businesses)
        .select(*map(quoted, sorted(businesses.columns)))
        .transform(flatten_structs, *NESTED_COLUMNS)
        .transform(fill_missing_texts)
    )


def tidy_checkins(checkins: DataFrame) -> DataFrame:
    """Explode each check-in list into one dated row per visit."""
    return (
        lowercase_ids(checkins)
        .transform(explode_list, "date")
        .transform(to_days, "date")
    )


def tidy_reviews(reviews: DataFrame) -> DataFrame:
    """Lowercase ids and truncate timestamps to dates. Nulls are not filled."""
    return to_days(lowercase_ids(reviews), "date")


def tidy_ids_and_texts(rows: DataFrame) -> DataFrame:
    """Lowercase ids, then fill missing strings. Dates remain strings."""
    return fill_missing_texts(lowercase_ids(rows))


@dataclass(frozen=True)
class CleaningRecipe:
    """The deduplication and cleaning steps for one dataset; call it with the raw DataFrame."""

    tidy: Callable[[DataFrame], DataFrame]
    drop_repeats: Callable[[DataFrame], DataFrame] = methodcaller("distinct")

    def __call__(self, raw_df: DataFrame) -> DataFrame:
        return self.tidy(self.drop_repeats(raw_df))


RECIPES = {
    "business": CleaningRecipe(tidy_businesses),
    "checkin": CleaningRecipe(
        tidy_checkins, lambda checkins: deduplicate_list_rows(checkins, "date")
    ),
    "review": CleaningRecipe(tidy_reviews),
    "user": CleaningRecipe(tidy_ids_and_texts),
    "tip": CleaningRecipe(tidy_ids_and_texts),
}

# For consumers of the legacy outputs, which keep duplicate businesses, only the first visit of each
# list, and the original case of review ids and tip author ids.
COMPATIBLE_RECIPES = {
    "business": CleaningRecipe(
        tidy_businesses, drop_repeats=lambda businesses: businesses
    ),
    "checkin": CleaningRecipe(
        lambda checkins: to_days(keep_first_item(checkins, "date"), "date")
    ),
    "review": CleaningRecipe(lambda reviews: to_days(reviews, "date")),
    "user": RECIPES["user"],
    "tip": CleaningRecipe(
        lambda tips: fill_missing_texts(lowercase_ids(tips, ["business_id"]))
    ),
}
