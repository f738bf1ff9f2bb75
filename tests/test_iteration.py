"""Tests that repeated joins do not reshuffle the fact table, even with a skewed join key."""

from starsift.operators.iteration import repeated_join
from tests.support import assert_rows_equal, create_df, largest_task_share


def test_repeated_join_balances_skewed_key_and_shuffles_only_lookup(spark, spread_out):
    facts = spark.range(4000).selectExpr("if(id < 3000, 0, id % 50) AS key", "id")
    lookup = create_df(
        spark, "key bigint, name string", [(0, "hot"), (7, "cold"), (99, "unused")]
    )
    with repeated_join(facts, "key", rows_per_part=30) as join:
        joined = join(lookup)
        assert_rows_equal(joined, facts.join(lookup, "key"))
        assert largest_task_share(joined) < 0.3
        plan = joined._jdf.queryExecution().executedPlan().toString()
        plan_above_scan, scan, _ = plan.partition("InMemoryTableScan")
        assert scan and "Join" in plan_above_scan and "Exchange" not in plan_above_scan
