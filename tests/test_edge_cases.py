"""Boundary-condition tests with hand-computed expected results."""

from datetime import date, datetime

from starsift.analytics import businesses, visits
from starsift.maintenance.history import build_business_history
from starsift.quality import near_duplicates
from tests.support import assert_rows_equal, table


def test_week_before_review_includes_both_bounds(spark, spread_out):
    times = ["01 11:59:59", "01 12:00:00", "08 12:00:00", "08 12:00:00", "08 12:00:01"]
    checkin_dates = ", ".join(f"2021-06-{time}" for time in times)
    checkins = table(spark, "checkins", [{"business_id": "b", "date": checkin_dates}])
    review_dates = {"early": "2021-06-01 00:00:00", "edge": "2021-06-08 12:00:00"}
    review_dates["late"] = "2022-06-08 12:00:01"
    reviews = [
        {"review_id": review_id, "business_id": "B", "date": ts}
        for review_id, ts in review_dates.items()
    ]
    result_df = visits.summarize_visits_before_reviews(
        table(spark, "reviews", reviews), checkins
    )
    assert_rows_equal(
        result_df.drop("business_id", "reviewed_at"),
        [("early", None, 0), ("edge", 0, 3), ("late", 365 * 86_400, 0)],
    )


def test_sunday_overnight_hours_extend_into_monday(spark):
    business_rows = [
        {"business_id": "b", "hours": {"Sunday": "22:0-2:0", "Tuesday": "0:0-0:0"}}
    ]
    open_times = ["06 22:00:00", "07 01:59:59", "08 00:00:00", "08 23:59:59"]
    closed_times = ["06 21:59:59", "07 02:00:00", "09 00:00:00"]
    checkin_dates = (
        ",".join(f"2021-06-{time}" for time in open_times + closed_times)
        + ",2021-06-07"
    )
    checkins = table(spark, "checkins", [{"business_id": "b", "date": checkin_dates}])
    assert_rows_equal(
        visits.count_visits_outside_hours(
            table(spark, "businesses", business_rows), checkins
        ),
        [("b", 7, 3)],
    )


def test_trailing_year_window_counts_months_without_reviews(spark):
    stars_by_day = {"2020-01-31": 1.0, "2020-12-01": 3.0, "2021-01-01": 5.0}
    reviews = [
        {"business_id": "b", "date": day, "stars": stars}
        for day, stars in stars_by_day.items()
    ]
    trend = businesses.compute_rating_trend(table(spark, "reviews", reviews))
    assert_rows_equal(
        trend.select("month", "trailing_stars", "running_stars"),
        [
            (date(2020, 1, 1), 1.0, 1.0),
            (date(2020, 12, 1), 2.0, 2.0),
            (date(2021, 1, 1), 4.0, 3.0),
        ],
    )


def test_reverting_to_earlier_values_creates_new_version(spark, spread_out):
    days = [datetime(2023, 1, day) for day in range(1, 6)]
    name_changes = [
        (days[0], None),
        (days[1], None),
        (days[2], "lost"),
        (days[2], "new"),
        (days[3], None),
    ]
    updates = [
        {
            "update_id": update_id,
            "changed_at": ts,
            "business_id": "b",
            "name": name,
            "city": str(ts),
        }
        for update_id, (ts, name) in enumerate(name_changes)
    ]
    history = build_business_history(
        table(spark, "business_updates", updates[::-1] * 2)
    )
    assert_rows_equal(
        history.select("version", "name", "valid_from", "valid_to"),
        [
            (1, None, days[0], days[2]),
            (2, "new", days[2], days[3]),
            (3, None, days[3], None),
        ],
    )


def test_tip_counts_as_resent_within_one_minute_of_previous_send(spark):
    tip = {"user_id": "u", "business_id": "b", "text": "try the pie"}
    times = ["10:00:59", "10:00:59", "10:01:59", "10:03:00", "10:03:05"]
    tips = [{**tip, "date": f"2021-06-01 {time}"} for time in times]
    tips.append({**tip, "date": "2021-06-01 10:03:06", "text": "another"})
    resent_df = near_duplicates.find_resent_tips(table(spark, "tips", tips))
    assert_rows_equal(
        resent_df.select("sent_at", "seconds_later"),
        [(datetime(2021, 6, 1, 10, 1, 59), 60), (datetime(2021, 6, 1, 10, 3, 5), 5)],
    )


def test_city_correction_requires_much_rarer_spelling(spark):
    cities = ["Tampa"] * 6 + ["Tompa"] * 3 + ["Tmpa", "Tmapa"]
    business_rows = [
        {"business_id": str(n), "state": "FL", "city": city}
        for n, city in enumerate(cities)
    ]
    corrections = near_duplicates.suggest_city_corrections(
        table(spark, "businesses", business_rows)
    )
    assert_rows_equal(corrections, [("FL", "tmpa", 1, "tampa", 6)])
