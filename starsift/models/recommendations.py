"""Recommend businesses that are popular among users with overlapping review histories.

Community detection on the user-business review graph groups users, mostly by city. Candidates are
ranked by popularity in the user's community, with global popularity as a fallback. No user-user or
business-business pairs are generated, so the cost is linear in the size of the review history.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, lit, substr, when

from starsift.functions.dates import day_of
from starsift.models.holdout import CUTOFF
from starsift.operators import graph
from starsift.operators.ordered import RunningAggregate, with_running_aggregates
from starsift.operators.skew import (
    COPY_NUMBER,
    lookup_join,
    repeat_rows,
    top_n_per_group,
)
from starsift.plans.activity import filter_and_normalize_ids
from starsift.sources.workspace import materialize

_GLOBAL_AUDIENCE = "everyone"


def _assign_audiences(history: DataFrame) -> DataFrame:
    """Return two ``audience`` rows per user: their community and the global audience."""
    # Prefix vertex IDs so that a user and a business with the same ID do not collide.
    edges = history.select(
        concat(lit("u"), "user_id").alias("src"),
        concat(lit("b"), "business_id").alias("dst"),
    )
    vertices = edges.select(explode(array("src", "dst")).alias("id"))
    communities = graph.communities(graph.build_indexed_graph(vertices, edges))
    return communities.filter(col("id").startswith("u")).select(
        substr("id", lit(2)).alias("user_id"),
        explode(array(col("group").cast("string"), lit(_GLOBAL_AUDIENCE))).alias(
            "audience"
        ),
    )


def recommend(reviews: DataFrame, cutoff: date = CUTOFF, count: int = 10) -> DataFrame:
    """Return each reviewer's top ``count`` unseen businesses, using reviews before ``cutoff``."""
    train_df = filter_and_normalize_ids(
        reviews.filter(day_of("date") < cutoff), "user_id", "business_id"
    )
    history = materialize(
        train_df.select("user_id", "business_id").distinct(), "history"
    )
    audiences = materialize(_assign_audiences(history), "audiences")

    grouped = history.join(audiences, "user_id").groupBy("audience", "business_id")
    rankings = with_running_aggregates(
        grouped.agg((-F.count("*")).alias("unpopularity")),
        ["audience"],
        ["unpopularity", "business_id"],
        rank=RunningAggregate("sum", lit(1)),
    )
    # Over-fetch so that enough candidates remain after excluding businesses the user has reviewed.
    depths = history.groupBy("user_id").agg((F.count("*") + count).alias("depth"))
    audience_depths = audiences.join(depths, "user_id").withColumn(
        "places", col("depth")
    )
    user_ranks = repeat_rows(audience_depths, "places").withColumn(
        "rank", col(COPY_NUMBER) - 1
    )
    priority = col("rank") + when(
        col("audience") == _GLOBAL_AUDIENCE, col("depth")
    ).otherwise(0)
    candidates = (
        lookup_join(user_ranks, rankings, ["audience", "rank"])
        .groupBy("user_id", "business_id")
        .agg(F.min(priority).alias("priority"))
        .join(history, ["user_id", "business_id"], "anti")
    )
    recommendations = top_n_per_group(candidates, ["user_id"], ["priority"], count)
    return recommendations.select("user_id", "position", "business_id")
