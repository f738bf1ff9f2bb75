"""Per-business activity and rating metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trunc, zeroifnull

from starsift.functions.dates import month_number
from starsift.functions.ratings import is_valid_rating, mean_rating, rating_totals
from starsift.operators.reshape import union_all
from starsift.operators.skew import lookup_join, with_group_totals
from starsift.plans.activity import (
    dated_posts,
    dated_visits,
    filter_and_normalize_ids,
    review_totals,
)
from starsift.schemas import NULL_PLACEHOLDER

EVENT_COUNT_COLUMNS = ("checkin_count", "tip_count", "review_count")
TRAILING_MONTHS = 12

_SUM_COLUMNS = (*EVENT_COUNT_COLUMNS, "ratings", "star_sum")


def _aggregate_events_by_type(
    visits: DataFrame, tips: DataFrame, reviews: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate each type of dated event by the keys it has, then union to avoid join fan-out."""

    def aggregate_events(
        events: DataFrame, count_column: str, *extra_aggs: Column
    ) -> DataFrame:
        dated_events = events.dropna(subset=["business_id", "day"])
        return dated_events.groupBy(
            *(key for key in keys if key in events.columns)
        ).agg(
            count("*").alias(count_column),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            *extra_aggs,
        )

    review_stats = aggregate_events(reviews, "review_count", *rating_totals())
    return union_all(
        [
            aggregate_events(visits, "checkin_count"),
            aggregate_events(tips, "tip_count"),
            review_stats,
        ]
    )


def _build_sum_exprs() -> list[Column]:
    return [F.sum(zeroifnull(name)).alias(name) for name in _SUM_COLUMNS]


def compute_daily_activity(
    checkins: DataFrame, tips: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute visit, tip and review counts and the mean rating per business and day."""
    keys = ["business_id", "day"]
    totals_by_type = _aggregate_events_by_type(
        dated_visits(checkins),
        dated_posts(tips, "business_id"),
        dated_posts(reviews, "business_id", "stars"),
        keys,
    )
    daily_totals = totals_by_type.groupBy(*keys).agg(*_build_sum_exprs())
    return daily_totals.select(
        *keys, *EVENT_COUNT_COLUMNS, mean_rating().alias("mean_stars")
    )


def build_scorecard(
    businesses: DataFrame, checkins: DataFrame, tips: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Summarise all dated activity in one row per listed business."""
    totals_by_author = _aggregate_events_by_type(
        dated_visits(checkins),
        dated_posts(tips, "business_id", "user_id"),
        dated_posts(reviews, "business_id", "user_id", "stars"),
        ["business_id", "user_id"],
    )
    activity = totals_by_author.groupBy("business_id").agg(
        *_build_sum_exprs(),
        count_distinct("user_id").alias("author_count"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    businesses_by_id = filter_and_normalize_ids(businesses, "business_id").groupBy(
        "business_id"
    )
    return (
        businesses_by_id.agg(F.min("name").alias("name"))
        .join(activity, "business_id", "left")
        .select(
            "business_id",
            "name",
            *(
                zeroifnull(name).alias(name)
                for name in (*EVENT_COUNT_COLUMNS, "author_count")
            ),
            mean_rating().alias("mean_stars"),
            "first_day",
            "last_day",
        )
    )


def compute_rating_trend(reviews: DataFrame) -> DataFrame:
    """Compute monthly, trailing twelve-month and cumulative mean ratings per business.

    The windows run over monthly totals, so partition size is bounded by the number of months.
    """
    monthly_totals = (
        dated_posts(reviews.filter(is_valid_rating()), "business_id", "stars")
        .dropna()
        .groupBy("business_id", trunc("day", "month").alias("month"))
        .agg(*rating_totals())
    )
    month_window = Window.partitionBy("business_id").orderBy(month_number("month"))

    def mean_since(offset: int) -> Column:
        frame = month_window.rangeBetween(offset, Window.currentRow)
        return mean_rating(F.sum("star_sum").over(frame), F.sum("ratings").over(frame))

    return monthly_totals.select(
        "business_id",
        "month",
        col("ratings").alias("rating_count"),
        mean_rating().alias("month_stars"),
        mean_since(1 - TRAILING_MONTHS).alias("trailing_stars"),
        mean_since(Window.unboundedPreceding).alias("running_stars"),
    )


def compare_branch_ratings(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each branch's rating with the rest of its chain (business ids that share a name).

    Subtracting the branch's totals from the chain's avoids a self-join of the branches.
    """
    named_rows = filter_and_normalize_ids(businesses, "business_id").filter(
        ~col("name").isin("", NULL_PLACEHOLDER)
    )
    branches = lookup_join(
        named_rows.select("name", "business_id").distinct(),
        review_totals(reviews),
        "business_id",
        "left",
    ).fillna(0)
    chains = with_group_totals(
        branches,
        ["name"],
        branches=count("*"),
        chain_ratings=F.sum("ratings"),
        chain_star_sum=F.sum("star_sum"),
    )
    other_branches_mean = mean_rating(
        col("chain_star_sum") - col("star_sum"), col("chain_ratings") - col("ratings")
    )
    return chains.filter(col("branches") > 1).select(
        "name",
        "business_id",
        "branches",
        col("ratings").alias("rating_count"),
        mean_rating().alias("branch_stars"),
        other_branches_mean.alias("others_stars"),
    )
