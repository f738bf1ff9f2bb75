"""Friend graph analytics. Friend lists from rows with the same user id are merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    stack,
)

from starsift.functions.text import list_labels
from starsift.operators import graph
from starsift.operators.dedupe import deduplicate_list_rows
from starsift.operators.skew import lookup_join, with_group_totals
from starsift.plans.activity import filter_and_normalize_ids
from starsift.sources.workspace import materialize

INFLUENCE_ITERATIONS = 10


def _select_user_ids(users: DataFrame) -> DataFrame:
    return filter_and_normalize_ids(users, "user_id").select("user_id")


def build_friend_edges(users: DataFrame) -> DataFrame:
    """Return ``(user_id, friend_id)`` edges without self-loops. May contain duplicates."""
    friend_lists = deduplicate_list_rows(
        filter_and_normalize_ids(users, "user_id").select("user_id", "friends"),
        "friends",
    )
    edges = friend_lists.select(
        "user_id", explode(list_labels("friends")).alias("friend_id")
    )
    return edges.filter(col("user_id") != col("friend_id"))


def _build_friend_graph(users: DataFrame) -> graph.Graph:
    return graph.build_indexed_graph(
        _select_user_ids(users).toDF("id"), build_friend_edges(users).toDF("src", "dst")
    )


def _label_groups(members: DataFrame, group_type: str) -> DataFrame:
    aggregates = {f"{group_type}_id": F.min("id"), f"{group_type}_size": count("*")}
    labelled = with_group_totals(
        materialize(members, group_type), ["group"], **aggregates
    )
    return labelled.select(col("id").alias("user_id"), *aggregates)


def links(users: DataFrame) -> DataFrame:
    """Return distinct directed edges, flagging friends who are known users and mutual edges."""
    user = col("user_id")
    friend = col("friend_id")
    # Grouping by the unordered pair deduplicates edges and finds both directions in one shuffle.
    directions = stack(lit(2), "a", "b", "by_a", "by_b", "b", "a", "by_b", "by_a")
    edges = (
        build_friend_edges(users)
        .groupBy(least(user, friend).alias("a"), greatest(user, friend).alias("b"))
        .agg(F.max(user < friend).alias("by_a"), F.max(user > friend).alias("by_b"))
        .select(directions.alias("user_id", "friend_id", "is_stated", "is_mutual"))
        .filter("is_stated")
    )
    known_ids = _select_user_ids(users).distinct().toDF("known_id")
    return lookup_join(edges, known_ids, friend == col("known_id"), "left").select(
        user, friend, isnotnull("known_id").alias("is_known"), "is_mutual"
    )


def find_components(users: DataFrame) -> DataFrame:
    """Return each user's connected component, labelled by its smallest user id, and its size."""
    return _label_groups(
        graph.connected_components(_build_friend_graph(users)), "component"
    )


def detect_communities(users: DataFrame) -> DataFrame:
    """Return each user's community, labelled by its smallest user id, and its size."""
    return _label_groups(graph.communities(_build_friend_graph(users)), "community")


def compute_influence(
    users: DataFrame, iterations: int = INFLUENCE_ITERATIONS
) -> DataFrame:
    """Compute each user's PageRank and in-degree in the directed friend graph."""
    return graph.page_rank(_build_friend_graph(users), iterations).select(
        col("id").alias("user_id"), "score", col("in_degree").alias("named_by")
    )
