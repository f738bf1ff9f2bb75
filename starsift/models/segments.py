"""Segment users by their activity and the engagement they receive."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    greatest,
    lit,
    log1p,
)

from starsift.plans.activity import filter_and_normalize_ids
from starsift.schemas import USER_COUNTERS
from starsift.sources.workspace import materialize

SEED = 1


def _cluster(points: DataFrame, num_segments: int) -> DataFrame:
    # Spark's k-means fails with fewer than two distinct points.
    (has_distinct_points,) = points.agg(F.min("point") < F.max("point")).first()
    if not has_distinct_points:
        return points.withColumn("segment", lit(1))
    vectors = points.withColumn("features", array_to_vector("point"))
    model = KMeans(k=num_segments, seed=SEED, tol=0.01).fit(vectors)
    activity = [centroid.sum() for centroid in model.clusterCenters()]
    clusters_by_activity = lit(sorted(range(len(activity)), key=activity.__getitem__))
    segment = array_position(clusters_by_activity, col("prediction")).cast("int")
    return model.transform(vectors).withColumn("segment", segment)


def segment_users(users: DataFrame, num_segments: int = 6) -> DataFrame:
    """Cluster users with k-means on log-transformed counters. Segment 1 is the least active."""
    features = (log1p(greatest(F.max(counter), lit(0))) for counter in USER_COUNTERS)
    per_user = filter_and_normalize_ids(users, "user_id").groupBy("user_id")
    points = materialize(per_user.agg(array(*features).alias("point")), "points")
    assignments = _cluster(points, num_segments)
    # Safe to broadcast: there is only one row per segment.
    sizes = broadcast(
        assignments.groupBy("segment").agg(count("*").alias("segment_size"))
    )
    return assignments.join(sizes, "segment").select(
        "user_id", "segment", "segment_size"
    )
