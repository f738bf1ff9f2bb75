"""Tests that each model recovers a known pattern from synthetic data with duplicate and invalid rows."""

from datetime import date, timedelta
from itertools import product

import pytest

from starsift.analytics import friends
from starsift.models import (
    categories,
    closure,
    forecast,
    ratings,
    recommendations,
    segments,
    sentiment,
)
from starsift.schemas import USER_COUNTERS
from tests.support import assert_rows_equal, table

INVALID_ROWS = [
    {},
    {"date": "not a date", "stars": float("nan"), "text": "None", "friends": "a0"},
]


@pytest.fixture
def dirty(spark):
    """Return a table factory that adds duplicates and invalid rows without IDs to the given rows."""
    return lambda name, rows=(): table(spark, name, [*rows, *rows[::3], *INVALID_ROWS])


def test_two_cliques_with_one_bridge_are_two_communities(dirty):
    users = [
        {
            "user_id": f"{clique}{n}",
            "friends": ", ".join(f"{clique}{m}" for m in range(6)),
        }
        for clique, n in product("aB", range(6))
    ]
    users += [
        {"user_id": "A0", "friends": "b0"},
        {"user_id": "loner", "friends": "ghost,None"},
    ]
    communities_df = friends.detect_communities(dirty("user_profiles", users))
    expected = [
        (f"{clique}{n}", f"{clique}0", 6) for clique, n in product("ab", range(6))
    ]
    assert_rows_equal(communities_df, [*expected, ("loner", "loner", 1)])


def test_top_recommendation_is_held_out_business_in_same_town(dirty):
    reviews, held_out = [], []
    for (town, num_users), shop in product({"big": 18, "small": 6}.items(), range(6)):
        for user in range(num_users):
            pair = {
                "user_id": f"{town} user {user}",
                "business_id": f"{town} shop {shop}",
            }
            is_held_out = shop == user % 6
            reviews.append(
                {**pair, "date": "2022-03-01" if is_held_out else "2021-03-01"}
            )
            held_out += [tuple(pair.values())] * is_held_out
    recommendations_df = recommendations.recommend(dirty("reviews", reviews))
    assert_rows_equal(
        recommendations_df.filter("position = 1").drop("position"), held_out
    )


def test_predicts_ratings_for_unseen_pairs_from_user_and_business_biases(dirty):
    reviews = [
        {
            "user_id": str(user),
            "business_id": str(business),
            "stars": 1.0 + user % 3 + business % 3,
            "date": "2022-03-01" if (user + business) % 7 == 0 else "2021-03-01",
        }
        for user, business in product(range(30), repeat=2)
    ]
    rows = ratings.predict_ratings(dirty("reviews", reviews)).collect()
    assert max(abs(row.predicted_stars - row.actual_stars) for row in rows) < 0.4


def test_sentiment_handles_negation_in_unseen_text(dirty):
    stars_by_phrase = {"good": 5.0, "not good": 2.0, "bad": 1.0, "not bad": 4.0}
    date_by_dish = dict.fromkeys(["soup", "pie", "tea", "rice"], "2021-03-01") | {
        "stew": "2022-03-01"
    }
    reviews = [
        {"text": f"The {dish} was {phrase}.", "stars": stars, "date": day}
        for (dish, day), (phrase, stars) in product(
            date_by_dish.items(), stars_by_phrase.items()
        )
    ]
    predictions_df = sentiment.predict_stars(dirty("reviews", reviews)).filter(
        "day IS NOT NULL"
    )
    assert [
        row.stars for row in predictions_df.orderBy("predicted_stars").collect()
    ] == [1, 2, 4, 5]


def test_inactive_business_is_predicted_closed_regardless_of_is_open(dirty):
    businesses, checkins = [], []
    for i, is_open in product(range(20), (0, 1)):
        business_id = f"{'open' if is_open else 'closed'} {i}"
        businesses.append({"business_id": business_id, "is_open": is_open if i else 2})
        years = range(2018, 2023 if is_open else 2020)
        checkin_dates = ",".join(f"{year}-12-{i + 1:02}" for year in years)
        checkins.append({"business_id": business_id, "date": checkin_dates})
    scores_df = closure.compute_closure_scores(
        dirty("businesses", businesses),
        dirty("checkins", checkins),
        dirty("tips"),
        dirty("reviews"),
    )
    predicted_closed_df = scores_df.filter("closed_score > 0.5").select("business_id")
    assert_rows_equal(predicted_closed_df, [(f"closed {i}",) for i in range(20)])


def test_imputes_category_from_name_or_review_text(dirty):
    businesses, reviews, expected = [], [], []
    for category, name, word in [
        ("bread", "Bakery", "loaf"),
        ("cars", "Garage", "brake"),
    ]:
        for i in range(10):
            business = {"business_id": f"{name} {i}"}
            businesses.append(
                {**business, "name": f"Our {name}", "categories": category.title()}
            )
            reviews.append({**business, "text": f"A fine {word}"})
        businesses += [
            {"business_id": name, "name": f"New {name}"},
            {"business_id": word},
        ]
        reviews.append({"business_id": word, "text": f"A poor {word}"})
        expected += [(name.lower(), False, category), (word, False, category)]
    imputed_df = categories.impute_categories(
        dirty("businesses", businesses), dirty("reviews", reviews)
    )
    assert_rows_equal(imputed_df.filter("NOT has_categories"), expected)


def test_six_activity_levels_form_six_segments(dirty):
    members = list(product(range(1, 7), range(5)))
    users = [
        {"user_id": f"{level} {n}", **dict.fromkeys(USER_COUNTERS, 100**level + n)}
        for level, n in members
    ]
    segments_df = segments.segment_users(dirty("user_profiles", users))
    assert_rows_equal(segments_df, [(f"{level} {n}", level, 5) for level, n in members])


def test_forecast_captures_yearly_seasonality(dirty):
    checkin_dates = []
    for weeks_ago in range(1, 200):
        monday = date(2022, 10, 3) - timedelta(weeks=weeks_ago)
        checkin_dates += [str(monday)] * (30 if -weeks_ago % 52 < 6 else 10)
    checkins_df = dirty(
        "checkins", [{"business_id": "b", "date": ",".join(checkin_dates)}]
    )
    businesses_df = dirty("businesses", [{"business_id": "B", "state": "XMS"}])
    forecast_df = forecast.forecast_checkins(checkins_df, businesses_df).filter(
        "state = 'XX'"
    )
    predicted = [row.forecast for row in forecast_df.orderBy("week_start").collect()]
    assert predicted == pytest.approx([30] * 6 + [10] * 6)
