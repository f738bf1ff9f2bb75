"""Estimate the probability that a business is closed from its inactivity."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    greatest,
    isnotnull,
    lit,
    log1p,
    percentile,
    sign,
    unix_date,
    when,
    zeroifnull,
)

from starsift.analytics.businesses import EVENT_COUNT_COLUMNS, build_scorecard
from starsift.functions.ratings import NEUTRAL_STARS
from starsift.models.holdout import FOLDS, UNBOUNDED_MAX_ITER, assign_fold
from starsift.operators.reshape import union_all
from starsift.parallel import run_in_parallel
from starsift.plans.activity import filter_and_normalize_ids
from starsift.schemas import OPEN_FLAGS
from starsift.sources.workspace import materialize

# The reference date is a high quantile of the last activity dates, so outliers cannot shift it.
REFERENCE_DATE_QUANTILE = 0.99
# Added to a business's active period, so that a single burst does not inflate its event rate.
GRACE_PERIOD_DAYS = 90


def _with_features(scorecards: DataFrame) -> DataFrame:
    last_day = unix_date("last_day")
    (reference_day,) = scorecards.agg(
        percentile(last_day, REFERENCE_DATE_QUANTILE)
    ).first()
    events = sum(map(col, EVENT_COUNT_COLUMNS))
    inactive_days = greatest(lit(reference_day) - last_day, lit(0.0))
    missed_events = (
        inactive_days * events / (datediff("last_day", "first_day") + GRACE_PERIOD_DAYS)
    )
    features = (
        inactive_days,
        log1p(missed_events),
        log1p(events),
        sign(events),
        col("mean_stars") - NEUTRAL_STARS,
    )
    return scorecards.withColumn(
        "features", array_to_vector(array(*map(zeroifnull, features)))
    )


def compute_closure_scores(
    businesses: DataFrame,
    checkins: DataFrame,
    tips: DataFrame,
    reviews: DataFrame,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Return each listed business's closed label (from ``is_open``) and closure score in [0, 1].

    Each fold's model is trained until it converges within ``tolerance``.
    """
    is_closed = when(col("is_open").isin(*OPEN_FLAGS), col("is_open") == 0)
    per_business = filter_and_normalize_ids(businesses, "business_id").groupBy(
        "business_id"
    )
    labels = per_business.agg(F.max(is_closed).alias("is_closed"))
    scorecards = (
        build_scorecard(businesses, checkins, tips, reviews)
        .drop("name")
        .join(labels, "business_id")
    )
    dataset = _with_features(materialize(scorecards, "scorecards")).withColumns(
        {"fold": assign_fold("business_id"), "label": col("is_closed").cast("double")}
    )
    fold_labels = dataset.select("fold", "label").dropna().distinct().collect()

    def score_fold(fold: int) -> DataFrame:
        test_df = dataset.filter(col("fold") == fold)
        if len({row.label for row in fold_labels if row.fold != fold}) < 2:
            return test_df.withColumn("closed_score", lit(0.5))
        train_df = dataset.filter((col("fold") != fold) & isnotnull("label"))
        regression = LogisticRegression(
            maxIter=UNBOUNDED_MAX_ITER, tol=tolerance, regParam=0.01
        )
        model = regression.fit(train_df)
        return model.transform(test_df).withColumn(
            "closed_score", vector_to_array("probability")[1]
        )

    scored_folds = run_in_parallel(
        dataset.sparkSession, range(FOLDS), score_fold
    ).values()
    return union_all(
        df.select("business_id", "is_closed", "closed_score") for df in scored_folds
    )
