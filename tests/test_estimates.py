"""Tests comparing sketch-based estimates with exact counts."""

import pytest
from pyspark.sql.functions import col, lit, when

from starsift.analytics import markets
from starsift.analytics.queries import approx_reviewers_by_state_year
from starsift.operators import sketches
from starsift.quality import queries
from starsift.schemas import USER_COUNTERS
from starsift.sources.tables import read_tables
from tests.support import assert_rows_equal, create_df, fetch_sql_rows

EXACT_AUTHOR_COUNTS_SQL = """
    -- uses: dated_reviews, prepared_businesses
    SELECT state, year(day), count(DISTINCT lower(user_id))
    FROM dated_reviews AS r JOIN prepared_businesses AS b ON b.business_id = lower(r.business_id)
    WHERE state IS NOT NULL AND day IS NOT NULL AND user_id IS NOT NULL
    GROUP BY state, ROLLUP (year(day))
"""


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def index_by_key_pair(rows) -> dict:
    return {(first_key, second_key): value for first_key, second_key, value in rows}


def test_key_cardinality(spark, tables):
    counts_sql = """
        -- uses: id_values
        SELECT table_name, column_name, [sum(copies), count(DISTINCT id)]
        FROM id_values WHERE id IS NOT NULL GROUP BY ALL
    """
    exact_counts = index_by_key_pair(fetch_sql_rows(counts_sql, tables))
    rows = queries.approx_key_cardinality(spark, tables).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 8
    for row in rows:
        non_null_count, distinct_count = exact_counts.get(row[:2], (0, 0))
        assert (row.filled_rows, row.approx_distinct) == (
            non_null_count,
            approx_count(distinct_count),
        )


def test_hot_keys(spark, tables):
    counts_sql = """
        -- uses: id_values
        SELECT
            table_name, column_name, lower(id), sum(copies),
            sum(sum(copies)) OVER (PARTITION BY table_name, column_name)
        FROM id_values
        WHERE id IS NOT NULL AND table_name IN ('reviews', 'tips') AND column_name <> 'review_id'
        GROUP BY 1, 2, 3
    """
    hot_keys = {
        row[:3]: row[3:] for row in queries.approx_hot_keys(spark, tables).collect()
    }
    for *key, count, non_null_count in fetch_sql_rows(counts_sql, tables):
        if stats := hot_keys.pop(tuple(key), None):
            assert count >= 0.001 * non_null_count
            assert stats == (
                non_null_count,
                pytest.approx(count, abs=0.001 * non_null_count),
            )
        else:
            assert count < 0.002 * non_null_count
    assert not hot_keys


def test_frequent_values_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_id = col("id")
    value = (
        when(row_id % 3 == 0, "third")
        .when(row_id % 300 == 1, "just enough")
        .when(row_id % 900 == 2, "too rare")
        .otherwise(row_id.cast("string"))
    )
    df = (
        spark.range(0, 900_000, numPartitions=6)
        .select(lit(0), value)
        .toDF("all", "value")
    )
    estimates = (
        sketches.frequent_values(df, ["all"], 1 / 300)
        .select("value", "estimate")
        .collect()
    )
    assert dict(estimates) == pytest.approx(
        {"third": 300_000, "just enough": 3000}, abs=3000 / 5
    )


def test_counter_quantiles(spark, tables):
    rows = queries.approx_user_counter_quantiles(spark, tables).collect()
    for counter in USER_COUNTERS:
        counter_sql = f"SELECT {counter} FROM (SELECT DISTINCT * FROM user_profiles)"
        values = [
            value
            for (value,) in fetch_sql_rows(counter_sql, tables)
            if value is not None
        ]
        quantiles = sorted(row[1:] for row in rows if row.column_name == counter)
        assert [percent for percent, _, _ in quantiles] == (
            [25, 50, 75, 90, 99] if values else []
        )
        for percent, count, quantile in quantiles:
            assert count == len(values) and quantile in values
            assert (
                100 * sum(value < quantile for value in values)
                <= (percent + 0.5) * count
            )
            assert (
                100 * sum(value <= quantile for value in values)
                >= (percent - 0.5) * count
            )


def test_quantile_rank_error_is_within_half_percent_on_large_input(spark):
    df = spark.range(0, 1_000_000, numPartitions=6).select(lit(0).alias("all"), "id")
    result_df = sketches.approx_quantiles(df.toDF("all", "value"), ["all"], [25, 99])
    expected = {25: 250_000, 99: 990_000}
    assert dict(result_df.select("percent", "value").collect()) == pytest.approx(
        expected, abs=5000
    )


def test_quantiles_preserve_integers_beyond_double_precision(spark):
    df = create_df(spark, "all int, value bigint", [(0, 2**62 + 1), (0, None)])
    assert_rows_equal(
        sketches.approx_quantiles(df, ["all"], [50]), [(0, 1, 50, 2**62 + 1)]
    )


def test_authors_by_state_and_year(spark, tables):
    estimates = index_by_key_pair(
        approx_reviewers_by_state_year(spark, tables).collect()
    )
    assert estimates == approx_count(
        index_by_key_pair(fetch_sql_rows(EXACT_AUTHOR_COUNTS_SQL, tables))
    )


def test_sketches_of_overlapping_deliveries_merge_without_double_counting(
    spark, sample_tables
):
    reviews, businesses = read_tables(spark, sample_tables, "reviews", "businesses")
    first_sketches, second_sketches = (
        markets.build_author_sketches(reviews.filter(predicate), businesses)
        for predicate in ("stars IS NULL OR stars <= 4", "stars >= 3")
    )
    estimates = index_by_key_pair(
        markets.estimate_authors(first_sketches.union(second_sketches)).collect()
    )
    assert estimates == approx_count(
        index_by_key_pair(fetch_sql_rows(EXACT_AUTHOR_COUNTS_SQL, sample_tables))
    )
