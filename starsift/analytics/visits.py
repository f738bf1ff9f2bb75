"""Visit timing analytics: hourly profiles, visits outside opening hours and before reviews."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    inline,
    isnotnull,
    minute,
    pmod,
    posexplode,
    split,
    struct,
    when,
)

from starsift.functions.dates import epoch_seconds, time_of
from starsift.operators.ordered import RunningAggregate, with_running_aggregates
from starsift.operators.reshape import union_all
from starsift.operators.skew import forget_partitioning, lookup_join
from starsift.plans.activity import (
    deduplicate_posts,
    filter_and_normalize_ids,
    explode_timed_visits,
    visit_lists,
)
from starsift.schemas import WEEKDAYS

MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY
SECONDS_PER_WEEK = 60 * MINUTES_PER_WEEK

_TIME_PATTERN = r"([01]?\d|2[0-3]):[0-5]?\d"
_TIME_RANGE_PATTERN = rf"^{_TIME_PATTERN}-{_TIME_PATTERN}\z"


def compute_hourly_profile(checkins: DataFrame) -> DataFrame:
    """Compute each business's timestamped visit count and share by weekday (Monday=1) and hour."""
    weekday = (F.weekday("time") + 1).alias("weekday")
    hour = F.hour("time").alias("hour")
    hourly_counts = (
        explode_timed_visits(visit_lists(checkins))
        .groupBy("business_id", weekday, hour)
        .agg(F.count("*").alias("checkin_count"))
    )
    # After aggregation, each window partition has at most 168 rows (7 days x 24 hours).
    total = F.sum("checkin_count").over(Window.partitionBy("business_id"))
    return hourly_counts.withColumn("share", col("checkin_count") / total)


def _parse_opening_hours(businesses: DataFrame) -> DataFrame:
    """Parse each business's valid hours into ``spans`` of ``opens`` (minute of week) and ``length``.

    Only the longest span per start minute is kept, so a business has at most 10,080 spans,
    regardless of how many versions of its hours exist.
    """

    def parse_minute_of_day(index: int) -> Column:
        parts = split("span", "[:-]")
        return parts[index].cast("int") * 60 + parts[index + 1].cast("int")

    open_minute = parse_minute_of_day(0)
    close_minute = parse_minute_of_day(2)
    daily_hours = posexplode(array(*(col("hours")[day] for day in WEEKDAYS)))
    return (
        filter_and_normalize_ids(businesses, "business_id")
        .select("business_id", daily_hours.alias("day", "span"))
        .filter(col("span").rlike(_TIME_RANGE_PATTERN))
        .groupBy(
            "business_id", (col("day") * MINUTES_PER_DAY + open_minute).alias("opens")
        )
        .agg(
            F.max(pmod(close_minute - open_minute - 1, MINUTES_PER_DAY) + 1).alias(
                "length"
            )
        )
        .groupBy("business_id")
        .agg(collect_list(struct("opens", "length")).alias("spans"))
    )


def count_visits_outside_hours(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Count total and out-of-hours timestamped visits for each business with opening hours.

    A closing time at or before the opening time falls on the next day. Hours are joined before the
    visit lists are exploded, to avoid shuffling individual visits.
    """
    lists_with_hours = lookup_join(
        visit_lists(checkins), _parse_opening_hours(businesses), "business_id"
    )
    minute_of_week = (
        F.weekday("time") * MINUTES_PER_DAY + F.hour("time") * 60 + minute("time")
    )
    is_open = exists(
        "spans",
        lambda span: pmod(col("minute") - span["opens"], MINUTES_PER_WEEK)
        < span["length"],
    )
    return (
        explode_timed_visits(forget_partitioning(lists_with_hours))
        # Wrap the expression in a generator so it is evaluated once per row, not once per span.
        .withColumn("minute", explode(array(minute_of_week)))
        .groupBy("business_id")
        .agg(
            F.count("*").alias("checkin_count"),
            count_if(~is_open).alias("outside_count"),
        )
    )


def summarize_visits_before_reviews(
    reviews: DataFrame, checkins: DataFrame
) -> DataFrame:
    """Compute seconds since the last visit and the past week's visit count per timestamped review.

    To avoid a range join, reviews are unioned into a timeline where each visit adds one at its
    timestamp and subtracts one a week later. A running sum then gives the trailing-week count.
    """
    second, count = col("second"), col("count")
    increment = struct(second, count.alias("change"))
    decrement = struct(
        (second + SECONDS_PER_WEEK + 1).alias("second"), (-count).alias("change")
    )
    visit_deltas = (
        explode_timed_visits(visit_lists(checkins))
        .groupBy("business_id", epoch_seconds(col("time")).alias("second"))
        .count()
        .select("business_id", inline(array(increment, decrement)))
    )
    review_events = (
        deduplicate_posts(reviews, "review_id", "business_id", "date")
        .select("review_id", "business_id", time_of("date").alias("reviewed_at"))
        .dropna(subset=["business_id", "reviewed_at"])
        .withColumn("second", epoch_seconds(col("reviewed_at")))
    )
    # Within the same second, deltas sort before reviews because their reviewed_at is null.
    timeline = with_running_aggregates(
        union_all([visit_deltas, review_events]),
        ["business_id"],
        ["second", "reviewed_at"],
        last_visit=RunningAggregate("max", when(col("change") > 0, second)),
        week_checkins=RunningAggregate("sum", col("change")),
    )
    return timeline.filter(isnotnull("reviewed_at")).select(
        "review_id",
        "business_id",
        "reviewed_at",
        (second - col("last_visit")).alias("seconds_since_checkin"),
        "week_checkins",
    )
