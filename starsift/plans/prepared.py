"""Preparation of the input datasets for the reports.

Unlike in cleaning, businesses keep their duplicates and nulls, and all activity timestamps are
truncated to dates. ``columns`` projects a dataset during deduplication, which keeps long strings
out of the shuffle without merging rows that differ only in those strings.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from starsift.operators.cleaning import to_days
from starsift.operators.dedupe import drop_repeats
from starsift.plans.recipes import RECIPES, normalize_businesses, tidy_ids_and_texts
from starsift.schemas import NESTED_COLUMNS


def prepare_businesses(businesses: DataFrame) -> DataFrame:
    """Normalise every raw row and drop the attributes and hours columns."""
    return normalize_businesses(businesses).drop(*NESTED_COLUMNS)


def prepare_checkins(checkins: DataFrame) -> DataFrame:
    """Deduplicate raw check-ins and explode them into one dated row per visit."""
    return RECIPES["checkin"](checkins)


def prepare_users(users: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate users, lowercase ids and fill missing strings."""
    return tidy_ids_and_texts(drop_repeats(users, columns))


def prepare_posts(posts: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate reviews or tips, parse dates, lowercase ids and fill missing strings."""
    return tidy_ids_and_texts(to_days(drop_repeats(posts, columns), "date"))


PREPARATIONS = {
    "business": prepare_businesses,
    "checkin": prepare_checkins,
    "review": prepare_posts,
    "user": prepare_users,
    "tip": prepare_posts,
}


def register_views(
    raw_datasets: Mapping[str, DataFrame], prefix: str = "prepared_"
) -> None:
    """Prepare each dataset and register it as a temporary view, such as ``prepared_tip``."""
    for dataset, df in raw_datasets.items():
        PREPARATIONS[dataset](df).createOrReplaceTempView(prefix + dataset)
