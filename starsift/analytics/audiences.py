"""Audience overlap between businesses, and user ratings compared with prior friend ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lower, struct, try_divide, zeroifnull

from starsift.analytics.friends import build_friend_edges
from starsift.functions.ratings import is_valid_rating
from starsift.operators.overlap import find_most_similar_sets
from starsift.operators.reshape import union_all
from starsift.operators.skew import lookup_join
from starsift.plans.activity import dated_posts
from starsift.schemas import NULL_PLACEHOLDER
from starsift.sources.workspace import materialize

MAX_SIMILAR_BUSINESSES = 10
MIN_SHARED_USERS = 2


def similar_businesses(
    reviews: DataFrame,
    tips: DataFrame,
    count: int = MAX_SIMILAR_BUSINESSES,
    min_shared: int = MIN_SHARED_USERS,
) -> DataFrame:
    """Return the top matches for each business by Jaccard similarity of their author sets.

    Authors are included regardless of activity level. Null, empty and placeholder ids are ignored.
    """
    id_columns = (lower("business_id").alias("set"), lower("user_id").alias("member"))
    memberships = union_all(posts.select(*id_columns) for posts in (reviews, tips))
    for column in memberships.columns:
        memberships = memberships.filter(
            ~col(column).isin("", NULL_PLACEHOLDER.lower())
        )
    return find_most_similar_sets(memberships, count, min_shared).toDF(
        "business_id", "position", "similar_id", "shared_users", "similarity"
    )


def _get_first_ratings(reviews: DataFrame) -> DataFrame:
    return (
        dated_posts(
            reviews.filter(is_valid_rating()), "user_id", "business_id", "stars"
        )
        .dropna()
        .groupBy("user_id", "business_id", col("day").alias("first_day"))
        .agg(avg("stars").alias("first_stars"))
        .groupBy("user_id", "business_id")
        .agg(F.min(struct("first_day", "first_stars")).alias("first"))
        .select("user_id", "business_id", "first.*")
    )


def _aggregate_prior_ratings(first_ratings: DataFrame) -> DataFrame:
    """Count and sum prior first ratings per business and day, windowing over daily totals only."""
    prior_window = Window.partitionBy("business_id").orderBy("first_day")
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    return first_ratings.groupBy("business_id", "first_day").agg(
        F.sum(F.count("*")).over(prior_window).alias("earlier"),
        F.sum(F.sum("first_stars")).over(prior_window).alias("earlier_sum"),
    )


def _aggregate_prior_friend_ratings(
    first_ratings: DataFrame, edges: DataFrame
) -> DataFrame:
    """Count and sum friends' prior first ratings per user and business.

    Each edge is joined to the less active user's ratings first, then matched against the other
    user's. This avoids fanning out a very active user's ratings to each of their friends.
    """
    rating_counts = first_ratings.groupBy("user_id").count()
    for side in ("user", "friend"):
        edges = lookup_join(
            edges, rating_counts.toDF(f"{side}_id", f"{side}_count"), f"{side}_id"
        )
    oriented_edges = edges.withColumn(
        "is_own", expr("user_count <= friend_count")
    ).selectExpr(
        "user_id",
        "is_own",
        "if(is_own, user_id, friend_id) AS quiet_id",
        "if(is_own, friend_id, user_id) AS busy_id",
    )
    ratings = first_ratings.select(
        "user_id", "business_id", struct("first_day", "first_stars")
    )
    candidates = lookup_join(
        oriented_edges, ratings.toDF("quiet_id", "business_id", "quiet"), "quiet_id"
    )
    matches = candidates.join(
        ratings.toDF("busy_id", "business_id", "busy"), ["busy_id", "business_id"]
    )
    return (
        matches.selectExpr(
            "*", "if(is_own, quiet, busy) AS own", "if(is_own, busy, quiet) AS friend"
        )
        .filter("friend.first_day < own.first_day")
        .groupBy("user_id", "business_id")
        .agg(
            F.count("*").alias("friends"),
            F.sum("friend.first_stars").alias("friend_sum"),
        )
    )


def ratings_after_friends(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Compare each user's first rating of a business with prior ones by friends and non-friends.

    A first rating is the mean of the user's ratings on the first day they rated that business. Only
    strictly earlier days count, and the mean is null when there are no prior ratings.
    """
    first_ratings = materialize(_get_first_ratings(reviews), "first_ratings")
    friend_totals = _aggregate_prior_friend_ratings(
        first_ratings, build_friend_edges(users).distinct()
    )
    with_prior = lookup_join(
        first_ratings,
        _aggregate_prior_ratings(first_ratings),
        ["business_id", "first_day"],
    )
    friend_count = zeroifnull("friends")
    friend_sum = zeroifnull("friend_sum")
    other_count = col("earlier") - friend_count
    other_sum = col("earlier_sum") - friend_sum
    return with_prior.join(friend_totals, ["user_id", "business_id"], "left").select(
        *first_ratings.columns,
        friend_count.alias("earlier_friends"),
        try_divide(friend_sum, friend_count).alias("friends_stars"),
        try_divide(other_sum, other_count).alias("others_stars"),
    )
