"""Business metrics by category, attribute and location.

Reviews and visits are pre-aggregated per business before joining to the listings, so popular
businesses do not skew the joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    year,
    zeroifnull,
)

from starsift.functions.dates import day_of
from starsift.functions.places import is_valid_coordinate
from starsift.functions.ratings import mean_rating, rating_or_null
from starsift.functions.text import split_list_items, list_labels, or_missing
from starsift.operators.dedupe import drop_repeats
from starsift.operators.proximity import count_neighbours
from starsift.operators.sketches import distinct_sketch
from starsift.operators.skew import lookup_join, top_n_per_group
from starsift.plans.activity import (
    business_states,
    filter_and_normalize_ids,
    review_totals,
    visit_totals,
)
from starsift.plans.recipes import normalize_businesses
from starsift.schemas import OPEN_FLAGS

COMPETITOR_RADIUS_METRES = 500.0


def _prepare_businesses(businesses: DataFrame) -> DataFrame:
    return normalize_businesses(businesses.filter(isnotnull("business_id")))


def compute_category_ratings(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute business and review counts and the mean rating per normalised state and category."""
    business_categories = _prepare_businesses(businesses).select(
        or_missing(col("state")).alias("state"),
        explode(split_list_items(or_missing(col("categories")))).alias("category"),
        "business_id",
    )
    return (
        lookup_join(
            business_categories.distinct(),
            review_totals(reviews),
            "business_id",
            "left",
        )
        .groupBy("state", "category")
        .agg(
            F.count("*").alias("business_count"),
            F.sum(zeroifnull("reviews")).alias("review_count"),
            mean_rating(F.sum("star_sum"), F.sum("ratings")).alias("mean_stars"),
        )
    )


def compute_attribute_ratings(businesses: DataFrame) -> DataFrame:
    """Compute the distinct business row count, mean rating and open share per attribute value."""
    deduplicated = drop_repeats(businesses, ["stars", "is_open", "attributes"])
    is_open = when(col("is_open").isin(*OPEN_FLAGS), col("is_open"))
    return (
        deduplicated.select(
            rating_or_null().alias("_stars"), is_open.alias("_open"), "attributes.*"
        )
        .unpivot(["_stars", "_open"], None, "attribute", "value")
        .groupBy("attribute", or_missing(col("value")).alias("value"))
        .agg(
            F.count("*").alias("business_rows"),
            avg("_stars").alias("mean_stars"),
            avg("_open").alias("open_share"),
        )
    )


def rank_most_visited(
    businesses: DataFrame, checkins: DataFrame, count: int = 5
) -> DataFrame:
    """Return the ``count`` most visited open businesses per state and normalised city."""
    is_eligible = (col("is_open") == 1) & isnotnull("state") & (col("city") != "")
    candidates = (
        _prepare_businesses(businesses)
        .filter(is_eligible)
        .select("state", "city", "business_id")
        .distinct()
    )
    visit_counts = lookup_join(candidates, visit_totals(checkins), "business_id")
    ranked = top_n_per_group(
        visit_counts, ["state", "city"], [desc("checkin_count"), "business_id"], count
    )
    return ranked.select("state", "city", "position", "business_id", "checkin_count")


def aggregate_grid_cells(businesses: DataFrame, checkins: DataFrame) -> DataFrame:
    """Count businesses and visits per grid cell, as defined by the normalised coordinates."""
    geolocated = _prepare_businesses(
        businesses.filter(is_valid_coordinate(col("latitude"), col("longitude")))
    )
    business_cells = geolocated.select(
        "latitude", "longitude", "business_id"
    ).distinct()
    return (
        lookup_join(business_cells, visit_totals(checkins), "business_id", "left")
        .groupBy("latitude", "longitude")
        .agg(
            F.count("*").alias("business_count"),
            F.sum(zeroifnull("checkin_count")).alias("checkin_count"),
        )
    )


def find_competitors(
    businesses: DataFrame, radius_metres: float = COMPETITOR_RADIUS_METRES
) -> DataFrame:
    """Return each open business's competitor count and the distance to its nearest competitor.

    A competitor is another open business within the radius that shares a category.
    """
    is_eligible = (col("is_open") == 1) & is_valid_coordinate(
        col("latitude"), col("longitude")
    )
    locations = filter_and_normalize_ids(
        businesses.filter(is_eligible), "business_id"
    ).select(
        col("business_id").alias("id"),
        "latitude",
        "longitude",
        list_labels(coalesce("categories", lit(""))).alias("labels"),
    )
    return count_neighbours(locations, radius_metres).toDF(
        "business_id", "competitors", "nearest_metres"
    )


def build_author_sketches(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of review authors per state and year.

    Sketches can be merged across states, years or deliveries without double-counting authors.
    """
    valid_reviews = filter_and_normalize_ids(reviews, "user_id", "business_id")
    business_sketches = (
        valid_reviews.groupBy("business_id", year(day_of("date")).alias("year"))
        .agg(distinct_sketch("user_id").alias("sketch"))
        .filter(isnotnull("year"))
    )
    return (
        business_sketches.join(business_states(businesses), "business_id")
        .groupBy("state", "year")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per state and year. A null year marks the all-years rollup."""
    grouped = sketches.groupingSets([["state", "year"], ["state"]], "state", "year")
    return grouped.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_reviewers")
    )
