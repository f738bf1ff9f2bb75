"""Tests for model accuracy on holdout data, target leakage and edge-case handling."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

from starsift.catalog import QUERIES
from starsift.models import (
    categories,
    closure,
    forecast,
    queries,
    ratings,
    sentiment,
    topics,
)
from starsift.models.holdout import assign_fold
from starsift.models.segments import segment_users
from starsift.sources.tables import read_tables
from tests.support import assert_rows_equal, largest_task_share, fetch_sql_rows, table

RATINGS_SQL = """
    -- uses: dated_reviews
    SELECT lower(user_id), lower(business_id), rating, day FROM dated_reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND rating IS NOT NULL
"""
CUTOFF = date(2022, 1, 1)
MODELS = [
    name for name, query in QUERIES.items() if query.__module__ == queries.__name__
]


def root_mean_square(errors) -> float:
    return math.sqrt(np.mean(np.square(list(errors))))


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.mark.parametrize("name", MODELS)
def test_empty_tables_return_no_rows(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).collect() == []


@pytest.mark.parametrize("fixture", ["sample_tables", "awkward_tables"])
def test_adjusted_ratings_match_reference_implementation(spark, request, fixture):
    tables = request.getfixturevalue(fixture)
    rating_rows = [row[:3] for row in fetch_sql_rows(RATINGS_SQL, tables)]
    mean = np.mean([stars for _, _, stars in rating_rows])
    user_bias = defaultdict(float)
    for _ in range(10):
        residuals = group_by_key(
            (b, stars - mean - user_bias[u]) for u, b, stars in rating_rows
        )
        business_bias = {
            b: sum(values) / (len(values) + 5) for b, values in residuals.items()
        }
        residuals = group_by_key(
            (u, stars - mean - business_bias[b]) for u, b, stars in rating_rows
        )
        user_bias = {
            u: sum(values) / (len(values) + 5) for u, values in residuals.items()
        }
    expected = [
        (b, len(stars), np.mean(stars), mean + business_bias[b])
        for b, stars in group_by_key((b, stars) for _, b, stars in rating_rows).items()
    ]
    assert_rows_equal(queries.bias_adjusted_ratings(spark, tables), expected)


def test_predicted_ratings_beat_training_mean_baseline(spark, sized_tables):
    mean = np.mean(
        [
            s
            for _, _, s, day in fetch_sql_rows(RATINGS_SQL, sized_tables)
            if day and day < CUTOFF
        ]
    )
    rows = queries.predict_user_ratings(spark, sized_tables).collect()
    rmse = root_mean_square(row.predicted_stars - row.actual_stars for row in rows)
    assert rmse <= 0.9 * root_mean_square(mean - row.actual_stars for row in rows)


def test_every_holdout_pair_has_predicted_rating_in_range(spark, awkward_tables):
    holdout_rows = [
        row
        for row in fetch_sql_rows(RATINGS_SQL, awkward_tables)
        if row[3] and row[3] >= CUTOFF
    ]
    stars_by_pair = group_by_key((row[:2], row[2]) for row in holdout_rows)
    predicted = queries.predict_user_ratings(spark, awkward_tables)
    in_range = predicted.filter("predicted_stars BETWEEN 1 AND 5").drop(
        "predicted_stars"
    )
    assert_rows_equal(
        in_range, [(*pair, np.mean(stars)) for pair, stars in stars_by_pair.items()]
    )


def test_predictions_default_to_neutral_without_training_data(spark):
    review = {
        "user_id": "u",
        "business_id": "b",
        "stars": 5.0,
        "date": "2022-01-01",
        "text": "ok",
    }
    reviews = table(spark, "reviews", [review])
    assert_rows_equal(ratings.predict_ratings(reviews), [("u", "b", 5.0, 3.0)])
    assert_rows_equal(sentiment.predict_stars(reviews), [(None, CUTOFF, 5.0, 3.0)])


def test_stars_from_text_beat_training_mean_baseline(spark, sized_tables):
    training_mean_sql = """
        -- uses: dated_reviews
        SELECT avg(rating) FROM dated_reviews WHERE year(day) < 2022
    """
    [(mean,)] = fetch_sql_rows(training_mean_sql, sized_tables)
    predicted = queries.predict_stars_from_text(spark, sized_tables)
    rows = predicted.filter("stars BETWEEN 1 AND 5").collect()
    rmse = root_mean_square(row.predicted_stars - row.stars for row in rows)
    assert rmse <= 0.85 * root_mean_square(mean - row.stars for row in rows)


def test_every_non_training_review_has_predicted_stars_in_range(spark, awkward_tables):
    expected_sql = """
        -- uses: dated_reviews
        SELECT lower(review_id), day, stars FROM dated_reviews
        WHERE rating IS NULL OR day IS NULL OR year(day) >= 2022
    """
    predicted = queries.predict_stars_from_text(spark, awkward_tables)
    in_range = predicted.filter("predicted_stars BETWEEN 1 AND 5").drop(
        "predicted_stars"
    )
    assert_rows_equal(in_range, fetch_sql_rows(expected_sql, awkward_tables))


@pytest.mark.parametrize("training", [("good", "bad"), (None, ""), ("good",)])
def test_predicted_stars_depend_only_on_text(spark, training):
    rows = [
        {"date": "2021-05-05", "stars": s, "text": t}
        for s, t in zip((5.0, 1.0), training)
    ]
    for stars, text in [(1.0, "good"), (5.0, "good"), (2.0, None), (4.0, "")]:
        rows.append({"date": "2022-05-05", "stars": stars, "text": text})
    predicted = sentiment.predict_stars(table(spark, "reviews", rows))
    prediction_by_stars = dict(predicted.select("stars", "predicted_stars").collect())
    assert (
        prediction_by_stars[1.0]
        == prediction_by_stars[5.0]
        >= prediction_by_stars[2.0]
        == prediction_by_stars[4.0]
    )


def get_reviewed_businesses(tables: str, year_condition: str) -> dict[str, set[str]]:
    pairs_sql = f"""
        -- uses: dated_reviews
        SELECT lower(user_id), lower(business_id) FROM dated_reviews
        WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND year(day) {year_condition}
    """
    return {
        user: set(reviewed)
        for user, reviewed in group_by_key(fetch_sql_rows(pairs_sql, tables)).items()
    }


def run_and_validate_recommendations(spark, tables: str) -> dict[str, set[str]]:
    history = get_reviewed_businesses(tables, "< 2022")
    known_ids = set().union(*history.values())
    recommendations = queries.recommend_businesses(spark, tables).collect()
    rows_by_user = group_by_key((row.user_id, row) for row in recommendations)
    assert rows_by_user.keys() == history.keys()
    for user, rows in rows_by_user.items():
        recommended_ids = {row.business_id for row in rows}
        assert len(recommended_ids) == min(10, len(known_ids) - len(history[user]))
        assert sorted(row.position for row in rows) == list(
            range(1, len(recommended_ids) + 1)
        )
        assert recommended_ids <= known_ids and not recommended_ids & history[user]
    return {
        user: {row.business_id for row in rows} for user, rows in rows_by_user.items()
    }


def test_recommendations_beat_popularity_baseline(spark, sized_tables):
    history = get_reviewed_businesses(sized_tables, "< 2022")
    holdout = get_reviewed_businesses(sized_tables, ">= 2022")
    reviewer_counts = Counter(
        business for reviewed in history.values() for business in reviewed
    )
    popular = sorted(
        reviewer_counts, key=lambda business: (-reviewer_counts[business], business)
    )
    hits = baseline_hits = 0
    for user, recommended_ids in run_and_validate_recommendations(
        spark, sized_tables
    ).items():
        if user in holdout:
            unseen = [business for business in popular if business not in history[user]]
            hits += bool(recommended_ids & holdout[user])
            baseline_hits += bool(set(unseen[:10]) & holdout[user])
    assert hits >= 1.2 * baseline_hits


def test_recommendations_are_complete_on_edge_case_data(
    spark, spread_out, awkward_tables
):
    lengths = set(
        map(len, run_and_validate_recommendations(spark, awkward_tables).values())
    )
    assert min(lengths) < max(lengths) == 10


def test_closure_scores_rank_closed_businesses_first(spark, sized_tables):
    rows = queries.predict_business_closure(spark, sized_tables).collect()
    scores = group_by_key((row.is_closed, row.closed_score) for row in rows)
    roc_auc = (np.sign(np.subtract.outer(scores[True], scores[False])).mean() + 1) / 2
    assert roc_auc >= 0.7


def test_every_business_has_closure_score(spark, awkward_tables):
    expected_sql = """
        SELECT lower(business_id), bool_or(is_open = 0) FILTER (is_open IN (0, 1))
        FROM businesses WHERE business_id IS NOT NULL GROUP BY 1
    """
    scored = queries.predict_business_closure(spark, awkward_tables)
    in_range = scored.filter("closed_score BETWEEN 0 AND 1").drop("closed_score")
    assert_rows_equal(in_range, fetch_sql_rows(expected_sql, awkward_tables))


def overwrite_fold_values(businesses, column: str, value):
    updated_col = when(assign_fold("business_id") == 0, value).otherwise(col(column))
    return businesses.withColumn("business_id", lower("business_id")).withColumn(
        column, updated_col
    )


def test_closure_scores_have_no_target_leakage(spark, sample_tables):
    businesses, *activity = read_tables(
        spark, sample_tables, "businesses", "checkins", "tips", "reviews"
    )
    before, after = (
        closure.compute_closure_scores(df, *activity)
        .filter(assign_fold("business_id") == 0)
        .drop("is_closed")
        for df in (businesses, overwrite_fold_values(businesses, "is_open", 0))
    )
    assert dict(after.collect()) == pytest.approx(dict(before.collect()))


def get_business_categories(tables: str) -> dict[str, set[str]]:
    categories_sql = """
        SELECT
            lower(business_id),
            lower(trim(unnest(string_split(coalesce(categories, ''), ',')), ' '))
        FROM businesses WHERE business_id IS NOT NULL
    """
    return {
        b: set(labels) - {"", "none"}
        for b, labels in group_by_key(fetch_sql_rows(categories_sql, tables)).items()
    }


def test_imputed_categories_meet_accuracy_threshold(spark, sized_tables):
    actual_categories = get_business_categories(sized_tables)
    rows = (
        queries.impute_categories(spark, sized_tables)
        .filter("has_categories")
        .collect()
    )
    assert (
        np.mean(
            [
                row.predicted_category in actual_categories[row.business_id]
                for row in rows
            ]
        )
        >= 0.75
    )


def test_every_business_is_assigned_known_category(spark, awkward_tables):
    actual_categories = get_business_categories(awkward_tables)
    imputed = queries.impute_categories(spark, awkward_tables)
    valid_df = imputed.filter(
        col("predicted_category").isin(set().union(*actual_categories.values()))
    )
    assert_rows_equal(
        valid_df.drop("predicted_category"),
        [(b, bool(actual_categories[b])) for b in actual_categories],
    )


def test_imputed_categories_have_no_target_leakage(spark, sample_tables):
    businesses, reviews = read_tables(spark, sample_tables, "businesses", "reviews")
    before, after = (
        categories.impute_categories(df, reviews).filter(
            assign_fold("business_id") == 0
        )
        for df in (
            businesses,
            overwrite_fold_values(businesses, "categories", "Secret"),
        )
    )
    labeled_rows = set(before.filter("has_categories").collect())
    assert labeled_rows and labeled_rows <= set(after.collect())
    assert after.filter("predicted_category = 'secret'").isEmpty()


def test_imputes_all_missing_categories_from_single_labeled_example(spark):
    business_rows = [{"business_id": str(number)} for number in range(20)]
    business_rows.append({"business_id": "example", "categories": "Cafes"})
    inputs = table(spark, "businesses", business_rows), table(spark, "reviews", [])
    imputed = categories.impute_categories(*inputs).drop("business_id")
    assert_rows_equal(imputed, [(False, "cafes")] * 20 + [(True, None)])


def test_imputes_categories_when_all_businesses_share_one_fold(spark):
    ids = spark.range(50).selectExpr("string(id) AS business_id")
    fold_rows = ids.filter(assign_fold("business_id") == 0).take(3)
    labels = ("Pizza", "Pizza", "Pizza, Zoo")
    business_rows = [
        row.asDict() | {"categories": label} for row, label in zip(fold_rows, labels)
    ]
    inputs = table(spark, "businesses", business_rows), table(spark, "reviews", [])
    assert_rows_equal(
        categories.impute_categories(*inputs).drop("business_id"), [(True, "pizza")] * 3
    )


def run_and_validate_segments(spark, tables: str) -> list[np.ndarray]:
    features_sql = """
        SELECT
            lower(user_id),
            ln(1 + greatest(max(COLUMNS(['review_count', 'useful', 'funny', 'cool', 'fans'])), 0))
        FROM user_profiles WHERE user_id IS NOT NULL GROUP BY 1
    """
    user_features = {row[0]: row[1:] for row in fetch_sql_rows(features_sql, tables)}
    rows = queries.segment_users(spark, tables).collect()
    segments = group_by_key((row.segment, user_features[row.user_id]) for row in rows)
    assert sorted(row.user_id for row in rows) == sorted(user_features)
    assert all(row.segment_size == len(segments[row.segment]) for row in rows)
    assert sum(len(set(members)) for members in segments.values()) == len(
        set(user_features.values())
    )
    assert sorted(segments) == [1, 2, 3, 4, 5, 6]
    return [np.array(segments[segment_id]) for segment_id in sorted(segments)]


def test_segments_have_low_within_cluster_variance(spark, sized_tables):
    def compute_inertia(points: np.ndarray) -> float:
        return np.square(points - points.mean(axis=0)).sum()

    segments = run_and_validate_segments(spark, sized_tables)
    assert sum(map(compute_inertia, segments)) <= 0.45 * compute_inertia(
        np.concatenate(segments)
    )


def test_segments_are_numbered_by_activity(spark, awkward_tables):
    activity = [
        members.mean() for members in run_and_validate_segments(spark, awkward_tables)
    ]
    assert activity == sorted(activity)


def test_users_with_identical_features_form_single_segment(spark):
    users = table(
        spark, "user_profiles", [{"user_id": "A", "fans": -1}, {"user_id": "b"}]
    )
    assert_rows_equal(segment_users(users), [("a", 1, 2), ("b", 1, 2)])


def run_and_validate_forecast(spark, tables: str) -> tuple[list, Counter]:
    visit_weeks_sql = """
        -- uses: visits, prepared_businesses
        SELECT state, date_trunc('week', day)::DATE
        FROM visits
        JOIN (SELECT DISTINCT business_id, state FROM prepared_businesses) USING (business_id)
        WHERE day IS NOT NULL AND state IS NOT NULL
    """
    visit_counts = Counter(fetch_sql_rows(visit_weeks_sql, tables))
    weeks = [date(2022, 10, 3) + timedelta(weeks=n) for n in range(12)]
    states = {state for state, week in visit_counts if week < weeks[0]}
    result = queries.forecast_weekly_checkins(spark, tables).filter(
        "forecast BETWEEN 0 AND 1e9"
    )
    expected = [
        (state, week, visit_counts[state, week]) for state in states for week in weeks
    ]
    assert_rows_equal(result.drop("forecast"), expected)
    return result.collect(), visit_counts


def test_forecast_beats_recent_mean_baseline(spark, sized_tables):
    rows, visit_counts = run_and_validate_forecast(spark, sized_tables)
    recent_weeks = [date(2022, 10, 3) - timedelta(weeks=n) for n in range(1, 13)]
    mean_by_state = {
        row.state: np.mean([visit_counts[row.state, week] for week in recent_weeks])
        for row in rows
    }
    baseline_error = sum(
        abs(mean_by_state[row.state] - row.actual_checkins) for row in rows
    )
    assert (
        sum(abs(row.forecast - row.actual_checkins) for row in rows)
        <= 0.9 * baseline_error
    )


def test_every_state_with_history_has_forecast(spark, awkward_tables):
    assert run_and_validate_forecast(spark, awkward_tables)[0]


def test_forecast_does_not_train_on_holdout_weeks(spark):
    visits = ["2022-09-19", "2022-10-02"] * 3 + ["2022-10-03"] * 50
    checkins = table(
        spark, "checkins", [{"business_id": "b", "date": ",".join(visits)}]
    )
    businesses = table(spark, "businesses", [{"business_id": "B", "state": "PA"}])
    assert_rows_equal(
        forecast.forecast_checkins(checkins, businesses).select("forecast"),
        [(3.0,)] * 12,
    )


def test_topics_separate_business_types_and_exclude_stop_words(spark):
    # The synthetic token "hahbfc" hashes to the same term index as the stop word "the".
    text_by_business_type = {
        "garage": "the tyre and the hahbfc",
        "bakery": "the bread and the scone",
    }
    posts = [
        {
            "business_id": f"{business_type} {number}",
            "user_id": str(author),
            "text": text,
        }
        for business_type, text in text_by_business_type.items()
        for number in range(15)
        for author in range(8)
    ]
    edge_case_rows = [{}, {"business_id": "mute", "text": "None"}, {"text": "the tyre"}]
    posts.append({"business_id": "plain", "text": "the"})
    reviews = table(spark, "reviews", posts + edge_case_rows)
    tips = table(spark, "tips", edge_case_rows)
    topic_distributions = topics.compute_business_topics(reviews, tips, topics=2)
    assert_rows_equal(
        topic_distributions.filter("business_id = 'plain'").select(F.round("share", 1)),
        [(0.5,)] * 2,
    )
    dominant_topics = topic_distributions.filter("share > 0.8").collect()
    assert len(dominant_topics) == 30
    for row in dominant_topics:
        expected_words = set(
            text_by_business_type[row.business_id.split()[0]].split()
        ) - {"the", "and"}
        assert set(row.top_words.split()[:2]) == expected_words


@pytest.mark.parametrize("count", [600, 2400])
def test_word_count_adds_partitions_as_input_grows(spark, monkeypatch, count):
    # Skewed synthetic posts: half have the same business ID and text.
    posts = [
        {
            "business_id": f"B{n % 500}" if n % 2 else "Busy",
            "date": str(n),
            "text": "Tea, tea, jam",
        }
        for n in range(count)
    ]
    edge_case_rows = [
        {},
        {"business_id": "mute", "text": "None"},
        {"business_id": "mute"},
        {"text": "tea"},
    ]
    reviews = table(spark, "reviews", posts + posts[:20] + edge_case_rows)
    tips = table(
        spark, "tips", [{"business_id": "BUSY", "text": "jam"}] * 2 + edge_case_rows
    )
    expected = Counter({("busy", "jam"): 1})
    for post in posts:
        expected.update(
            (post["business_id"].lower(), word) for word in ("tea", "tea", "jam")
        )
    count_words_spy = Mock(wraps=topics._count_words)
    monkeypatch.setattr(topics, "_count_words", count_words_spy)
    monkeypatch.setattr(topics, "TEXT_BYTES_PER_TASK", 50 * len(posts[0]["text"]))

    word_counts = topics._word_uses(reviews, tips)
    assert_rows_equal(
        word_counts, [(*pair, frequency) for pair, frequency in expected.items()]
    )
    assert word_counts.rdd.getNumPartitions() >= count / 50
    assert largest_task_share(count_words_spy.call_args.args[0]) * count <= 150


def test_topic_shares_sum_to_one_for_every_business_with_words(spark, sample_tables):
    topic_distributions = queries.review_topics(spark, sample_tables)
    totals = topic_distributions.groupBy("business_id").agg(
        F.count("*"), F.round(F.sum("share"), 6)
    )
    assert_rows_equal(totals.drop("business_id").distinct(), [(12, 1.0)])
    businesses_with_words_sql = """
        SELECT DISTINCT lower(business_id)
        FROM (FROM reviews UNION ALL BY NAME FROM tips)
        WHERE business_id IS NOT NULL AND text <> 'None' AND regexp_matches(text, '\\pL')
    """
    assert_rows_equal(
        totals.select("business_id"),
        fetch_sql_rows(businesses_with_words_sql, sample_tables),
    )
