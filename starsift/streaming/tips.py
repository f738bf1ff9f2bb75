"""Streaming jobs for tips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import split, transform

from starsift.functions.dates import day_of
from starsift.operators.dedupe import deduplicate_list_rows, drop_repeats
from starsift.operators.reshape import explode_counted, create_literal_df
from starsift.operators.skew import repeat_rows, salted_join
from starsift.plans.activity import dated_posts, filter_and_normalize_ids
from starsift.plans.recipes import RECIPES
from starsift.sources.tables import write_table_if_absent
from starsift.streaming.runtime import StreamJob, append_json

SALTS = 8

_BUSINESS_DAY = ["business_id", "day"]


def clean_tips(tips: DataFrame, folder: str) -> StreamJob:
    """Deduplicate and clean incoming tips, then append them to the sink."""
    return append_json(RECIPES["tip"].tidy(drop_repeats(tips)), folder)


def _count_daily_visits_per_list(checkins: DataFrame) -> DataFrame:
    days = transform(split("date", ","), day_of).alias("day")
    visit_days = filter_and_normalize_ids(
        checkins.select("business_id", days), "business_id"
    )
    return explode_counted(visit_days, "day", "visits")


def join_tips_with_visit_counts(
    checkins: DataFrame, tips: DataFrame, num_salts: int = SALTS
) -> DataFrame:
    """Join each tip to the same-day ``visits`` count from each check-in list of its business.

    Tips for every (business, day) key are salted into ``num_salts`` buckets, and the small visit
    count rows are replicated to each. This spreads out any hot key without having to detect skew.
    """
    dated_tips = dated_posts(tips, "business_id", "user_id", "text")
    visit_counts = _count_daily_visits_per_list(deduplicate_list_rows(checkins, "date"))
    return salted_join(dated_tips, visit_counts, _BUSINESS_DAY, num_salts)


def checkin_tip_matches(
    checkins: DataFrame, tips: DataFrame, folder: str, num_salts: int = SALTS
) -> StreamJob:
    """Append one row per pair of a visit and a same-day tip, regardless of arrival order.

    ``num_salts`` determines state partitioning, so the first run's value is persisted in ``folder``.
    """
    settings = write_table_if_absent(
        create_literal_df(tips.sparkSession, [(num_salts,)], ["salts"]), folder, "salts"
    )
    pairs = repeat_rows(
        join_tips_with_visit_counts(checkins, tips, settings.first().salts), "visits"
    )
    return append_json(pairs.select(*_BUSINESS_DAY, "user_id", "text"), folder)
