"""Tests for the generic operators, using skewed keys where relevant."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from starsift.operators import skew
from starsift.operators.cleaning import explode_list, round_columns
from starsift.operators.dedupe import deduplicate_list_rows, drop_repeats
from starsift.operators.nested import ColumnCollisionError, flatten_structs
from starsift.operators.ordered import RunningAggregate, with_running_aggregates
from starsift.operators.reshape import explode_counted
from starsift.operators.spelling import find_one_edit_pairs
from starsift.session import session_settings
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    create_df,
    largest_task_share,
)

NAN = float("nan")


def test_hash_deduplication_matches_distinct(spark):
    texts = [
        ("ab", "c"),
        ("a", "bc"),
        (None, "a"),
        ("a", None),
        ("-", "a"),
        ("", "a"),
        ("1:a", ""),
    ]
    rows = [
        (1, *pair, number, nested)
        for pair in texts
        for number in (0.0, -0.0, NAN, None)
        for nested in (None, {}, {"x": ""})
    ]
    df = create_df(
        spark, "k int, a string, b string, n double, s struct<x:string>", rows * 2
    )
    assert_rows_equal(drop_repeats(df, ["k"]), df.distinct().select("k"))


def test_long_list_is_fully_exploded_across_tasks(spark, spread_out):
    long_list = ",".join(f"item\n{i % 900}" for i in range(40_000))
    lists = [
        long_list,
        long_list + ",",
        "," + long_list + ",,last",
        long_list.replace("\n1,", "\n2,", 1),
        "a,,a",
        "",
    ]
    df = create_df(
        spark, "k int, items string", [(1, items) for items in [*lists, *lists, None]]
    )
    exploded_df = explode_list(deduplicate_list_rows(df, "items"), "items")
    assert_rows_equal(
        exploded_df.groupBy("items").count(),
        Counter(",".join(lists).split(",")).items(),
    )
    assert largest_task_share(exploded_df) < 0.25


def test_list_is_hashed_before_chunking(spark):
    df = spark.range(3).select(col("id").cast("string").alias("items"))
    above_generate, _, below_generate = get_executed_plan(
        deduplicate_list_rows(df, "items")
    ).partition("Generate")
    assert "sha2" in below_generate and "sha2" not in above_generate


def test_round_columns_uses_decimal_representation(spark):
    df = create_df(spark, "x double", zip([1.005, -75.125, 2.675, -0.001, NAN, None]))
    assert_rows_equal(round_columns(df, "x"), zip([1.01, -75.13, 2.68, 0.0, NAN, None]))


def test_flatten_structs_preserves_column_order_and_rejects_collisions(spark):
    df = create_df(
        spark, "a int, s struct<x:int,y:int>, z int", [(1, {"x": 2}, 3), (4, None, 5)]
    )
    assert_rows_equal(flatten_structs(df, "s"), [(1, 2, None, 3), (4, None, None, 5)])
    with pytest.raises(ColumnCollisionError, match="clash: x"):
        flatten_structs(df.withColumnRenamed("z", "X"), "s")


def test_explode_counted(spark):
    rows = [(1, ["b", None, "a", "b"]), (2, []), (3, None), (4, [None]), (5, ["a"])]
    counts_df = explode_counted(
        create_df(spark, "k int, item array<string>", rows), "item", "n"
    )
    assert_rows_equal(counts_df, [(1, "a", 1), (1, "b", 2), (5, "a", 1)])


def test_one_edit_pairs_match_levenshtein_self_join(spark):
    rng = random.Random(1)
    texts = {
        (n % 2, "".join(rng.choices("abé😀", k=rng.randint(0, 4)))) for n in range(300)
    }
    df = create_df(spark, "k int, text string", texts)
    expected_df = df.join(df.toDF("k", "other"), "k").filter(
        "text < other AND levenshtein(text, other) = 1"
    )
    assert_rows_equal(
        find_one_edit_pairs(df, ["k"], "text").select("a.*", "b.text"), expected_df
    )


def test_one_edit_pairs_of_very_long_texts(spark):
    long_text = "".join(random.Random(1).choices("abé", k=100_000))
    texts = [
        long_text,
        f"{long_text[:60_000]}x{long_text[60_001:]}",
        f"y{long_text}",
        f"z{long_text[1:-1]}z",
        "a" * 100_000,
    ]
    df = create_df(spark, "id int, text string", enumerate([*texts, "a" * 99_999]))
    pairs_df = find_one_edit_pairs(df, [], "text").selectExpr(
        "least(a.id, b.id)", "greatest(a.id, b.id)"
    )
    assert_rows_equal(pairs_df, [(0, 1), (0, 2), (4, 5)])


def test_running_aggregates_match_window_functions_and_distribute_hot_key(
    spark, spread_out
):
    choice = random.Random(1).choice
    rows = [
        (choice("aammmmmmmmmz"), time, choice([None, *range(900)]))
        for time in range(3000)
    ]
    events_df = create_df(spark, "k string, t int, v int", rows)
    actual_df = with_running_aggregates(
        events_df,
        ["k"],
        ["t"],
        total=RunningAggregate("sum", col("v")),
        peak=RunningAggregate("max", col("v")),
        low_ahead=RunningAggregate("min", col("v"), later=True),
    )
    preceding_window = Window.partitionBy("k").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = events_df.select(
        "*",
        coalesce(F.sum("v").over(preceding_window.orderBy("t")), lit(0)),
        F.max("v").over(preceding_window.orderBy("t")),
        F.min("v").over(preceding_window.orderBy(desc("t"))),
    )
    assert_rows_equal(actual_df, expected_df)
    assert largest_task_share(actual_df.filter("total >= 0")) < 0.6


def test_lookup_join_enables_aqe_skew_join(spark, spread_out):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    facts_df = spark.range(0, 300_000, numPartitions=8).select(
        key, xxhash64("id").alias("noise")
    )
    totals_df = spark.range(0, 2000).groupBy((col("id") % 1000).alias("key")).count()
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with session_settings(spark, skew_settings):
        plain_plan, lookup_plan = (
            get_executed_plan(joined_df.agg(F.max("noise"), F.sum("count")))
            for joined_df in (
                facts_df.join(totals_df, "key"),
                skew.lookup_join(facts_df, totals_df, "key"),
            )
        )
    assert "skew=true" in lookup_plan and "skew=true" not in plain_plan


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, spread_out):
    left_df = create_df(
        spark, "k string, a int", zip(["hot"] * 60 + ["x", "y", None], range(99))
    )
    right_df = create_df(
        spark, "k string, b int", zip(["hot"] * 50 + ["x", "x", None], range(99))
    )
    salted_df = skew.salted_join(left_df, right_df, ["k"], salts=16)
    assert_rows_equal(salted_df, left_df.join(right_df, "k"))
    assert largest_task_share(salted_df) < 0.4


def test_repeat_rows_distributes_large_count_across_tasks(spark):
    chunk_size = skew.COPIES_PER_CHUNK
    counts = [("hot", 50 * chunk_size + 1), ("single", 1), ("piece", chunk_size)]
    repeated_df = skew.repeat_rows(create_df(spark, "k string, n bigint", counts), "n")
    assert_rows_equal(repeated_df.groupBy("k").count(), counts)
    assert largest_task_share(repeated_df) < 0.4


def test_hash_tiebreak_distributes_equal_sort_keys_across_partitions(spark, spread_out):
    ties_df = spark.range(5000).withColumn("name", lit("same"))
    partition_ids = (
        skew.sort_with_hash_tiebreak(ties_df, "name")
        .select(spark_partition_id())
        .collect()
    )
    assert len(set(partition_ids)) == 8


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    top_df = skew.top_n_per_group(df, ["group"], [desc("id")], 2)
    assert_rows_equal(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
