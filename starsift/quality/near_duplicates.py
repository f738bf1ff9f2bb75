"""Detect near-duplicate business listings, city names and tips that exact deduplication misses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    lag,
    lit,
    lower,
    stack,
)

from starsift.functions.dates import epoch_seconds, time_of
from starsift.functions.text import normalize_alphanumeric
from starsift.operators.checks import all_of
from starsift.operators.skew import top_n_per_group, with_group_totals
from starsift.operators.spelling import find_one_edit_pairs
from starsift.plans.activity import filter_and_normalize_ids
from starsift.plans.recipes import normalize_businesses
from starsift.schemas import NULL_PLACEHOLDER

PLACE_KEYS = ["name_key", "address_key", "postal_code"]


def find_duplicate_listings(businesses: DataFrame) -> DataFrame:
    """Return one row per id for places with multiple business ids, with the smallest as ``kept_id``.

    Places are matched on name and address (ignoring case and punctuation) and on postal code.
    """
    has_required_fields = all_of(
        col(name) != NULL_PLACEHOLDER for name in ("name", "address", "postal_code")
    )
    listings = (
        filter_and_normalize_ids(businesses.filter(has_required_fields), "business_id")
        .select(
            normalize_alphanumeric("name").alias("name_key"),
            normalize_alphanumeric("address").alias("address_key"),
            "postal_code",
            "business_id",
        )
        .filter(all_of(col(key) != "" for key in PLACE_KEYS))
        .distinct()
    )
    places = with_group_totals(
        listings, PLACE_KEYS, listings=count("*"), kept_id=F.min("business_id")
    )
    return places.filter(col("listings") > 1)


def city_typo_pairs(businesses: DataFrame) -> DataFrame:
    """Find normalised city pairs at edit distance 1 within a state, with their business counts."""
    cities = (
        normalize_businesses(businesses.dropna(subset=["business_id", "state"]))
        .groupBy("state", lower("city").alias("city"))
        .agg(count_distinct("business_id").alias("businesses"))
        .filter(col("city") != "")
    )
    return find_one_edit_pairs(cities, ["state"], "city").select(
        "a.state",
        col("a.city").alias("city_a"),
        col("b.city").alias("city_b"),
        col("a.businesses").alias("businesses_a"),
        col("b.businesses").alias("businesses_b"),
    )


def suggest_city_corrections(businesses: DataFrame, min_ratio: int = 3) -> DataFrame:
    """Suggest the most frequent city name at edit distance 1 as the correction for each city.

    A candidate must have at least ``min_ratio`` times as many businesses as the city it corrects.
    """
    a = ("city_a", "businesses_a")
    b = ("city_b", "businesses_b")
    symmetric_pairs = stack(lit(2), *a, *b, *b, *a).alias(
        "city", "businesses", "corrected_city", "corrected_businesses"
    )
    candidates = city_typo_pairs(businesses).select("state", symmetric_pairs)
    likely_corrections = candidates.filter(
        col("corrected_businesses") >= min_ratio * col("businesses")
    )
    order_by = [desc("corrected_businesses"), "corrected_city"]
    return top_n_per_group(likely_corrections, ["state", "city"], order_by, 1).drop(
        "position"
    )


def find_resent_tips(tips: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Find tips sent at most ``max_gap_seconds`` after one with the same user, business and text.

    Timestamps are bucketed by ``max_gap_seconds``, and each tip is replicated into the next bucket.
    This bounds each window partition to two buckets, however often a tip is resent.
    """
    tip_keys = ["user_id", "business_id", "text"]
    epoch_second = col("second")
    time_bucket = floor(epoch_second / max_gap_seconds)
    previous_second = lag(epoch_second).over(
        Window.partitionBy(*tip_keys, "slot").orderBy(epoch_second)
    )
    return (
        filter_and_normalize_ids(tips, "user_id", "business_id")
        .select(*tip_keys, time_of("date").alias("sent_at"))
        .dropna()
        .distinct()
        .withColumn("second", epoch_seconds(col("sent_at")))
        .withColumn("slot", explode(array(time_bucket, time_bucket + 1)))
        .withColumn("seconds_later", epoch_second - previous_second)
        .filter(
            (col("slot") == time_bucket) & (col("seconds_later") <= max_gap_seconds)
        )
        .drop("second", "slot")
    )
