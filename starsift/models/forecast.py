"""Forecast weekly check-ins per state as the recent level times a seasonal factor.

A week's seasonal factor is the ratio of its check-ins to the preceding level in previous years.
Factors for states with little history are shrunk towards the factors pooled across all states.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    floor,
    inline,
    least,
    lit,
    pmod,
    struct,
)

from starsift.operators.checks import count_where
from starsift.plans.activity import business_states, dated_visits
from starsift.sources.workspace import materialize

FIRST_WEEK = date(2022, 10, 3)
HORIZON_WEEKS = 12
LEVEL_WEEKS = 26
YEAR_WEEKS = 52
# Weight of the pooled seasonal factors, as a pseudo-count of visits.
SHRINKAGE_VISITS = 200


def _state_histories(
    checkins: DataFrame, businesses: DataFrame, first_week: date
) -> DataFrame:
    """Return each state's level and horizon counts, for this season and summed over past years."""
    week = col("week")
    visits = col("visits")
    min_week = col("since")
    weekly = (
        dated_visits(checkins)
        .groupBy(
            "business_id", floor(datediff("day", lit(first_week)) / 7).alias("week")
        )
        .count()
        .join(business_states(businesses), "business_id")
        .groupBy("state", "week")
        .agg(F.sum("count").alias("visits"))
        .withColumn("since", F.min("week").over(Window.partitionBy("state")))
    )
    offset = pmod(week + LEVEL_WEEKS, YEAR_WEEKS) - LEVEL_WEEKS
    # Include a past year only if the history covers the full lookback window for its level.
    is_past = (week - offset).between(min_week + LEVEL_WEEKS, -1)
    recent_visits = count_where(week.between(-LEVEL_WEEKS, -1), visits)
    steps = range(HORIZON_WEEKS)
    return (
        weekly.filter(min_week < 0)
        .groupBy("state")
        .agg(
            (recent_visits / least(-F.min(min_week), lit(LEVEL_WEEKS))).alias("level"),
            (count_where(is_past & (offset < 0), visits) / LEVEL_WEEKS).alias(
                "past_level"
            ),
            *(
                count_where(is_past & (offset == n), visits).alias(f"past_{n}")
                for n in steps
            ),
            *(count_where(week == n, visits).alias(f"actual_{n}") for n in steps),
        )
    )


def forecast_checkins(
    checkins: DataFrame, businesses: DataFrame, first_week: date = FIRST_WEEK
) -> DataFrame:
    """Return actuals and out-of-sample forecasts per state for twelve weeks from ``first_week``."""
    histories = materialize(
        _state_histories(checkins, businesses, first_week), "histories"
    )
    past_cols = [name for name in histories.columns if name.startswith("past_")]
    pooled = histories.agg(*(F.sum(name).alias(name) for name in past_cols)).first()

    def forecast_week(n: int) -> Column:
        pooled_factor = (
            pooled[f"past_{n}"] / pooled.past_level if pooled.past_level else 1.0
        )
        smoothed_visits = col(f"past_{n}") + SHRINKAGE_VISITS * pooled_factor
        seasonal_factor = smoothed_visits / (col("past_level") + SHRINKAGE_VISITS)
        return struct(
            lit(first_week + timedelta(weeks=n)).alias("week_start"),
            col(f"actual_{n}").alias("actual_checkins"),
            (col("level") * seasonal_factor).alias("forecast"),
        )

    return histories.select(
        "state", inline(array(*map(forecast_week, range(HORIZON_WEEKS))))
    )
