import pytest

from starsift.llm.buckets import read_bucketed, write_bucketed
from starsift.session import session_settings
from tests.support import assert_rows_equal


def test_join_shuffles_only_unbucketed_side(spark, spread_out, tmp_path):
    folder = str(tmp_path / "it's a folder")
    tables_before = spark.catalog.listTables()
    write_bucketed(spark.range(100).selectExpr("id", "-id AS negated"), folder, "id")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        joined = spark.range(90, 110).join(read_bucketed(spark, folder), "id")
        assert (
            joined._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 1
        )
        assert_rows_equal(joined, [(n, -n) for n in range(90, 100)])
    assert spark.catalog.listTables() == tables_before


def test_write_bucketed_does_not_overwrite_existing_folder(spark, tmp_path):
    folder = str(tmp_path / "rows")
    write_bucketed(spark.range(3), folder, "id")
    with pytest.raises(FileExistsError):
        write_bucketed(spark.range(0), folder, "id")
    assert read_bucketed(spark, folder).count() == 3
