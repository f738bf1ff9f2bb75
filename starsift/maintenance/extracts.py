"""Partition the raw datasets into per-state extracts that can be used as standalone job inputs.

Each dataset is written as JSON Lines under ``<table>/extract=<name>``, and ``manifest`` maps states
to extract names. Rows are written directly after the join without repartitioning, so a state's
data never has to fit in a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    sha2,
    struct,
    substring,
    when,
)

from starsift.operators.reshape import prepend_literal_columns, union_all
from starsift.operators.skew import lookup_join, with_group_totals
from starsift.parallel import run_in_parallel
from starsift.plans.activity import business_states, filter_and_normalize_ids
from starsift.schemas import DATASET_TABLES
from starsift.sources import files
from starsift.sources.json_lines import json_writer
from starsift.sources.raw_files import RawFiles
from starsift.sources.tables import store_table
from starsift.sources.workspace import materialize

REMAINDER = "remainder"


def _safe_extract_name(state: Column) -> Column:
    """Return a folder name that is safe on any file system, whatever the state's length or case."""
    return (
        when(state.isNull(), REMAINDER)
        .when(state.rlike(r"^[A-Z]{1,16}\z"), state)
        .otherwise(concat(lit("state-"), substring(sha2(state, 256), 1, 32)))
    )


def _extract_path(folder: str, table: str, extract: str) -> str:
    return files.join(folder, table, f"extract={extract}")


def get_extract_files(folder: str, extract: str) -> RawFiles:
    """Return an extract's dataset paths for use as job input."""
    return RawFiles(
        *(_extract_path(folder, table, extract) for table in DATASET_TABLES.values())
    )


def _build_routes(states: DataFrame) -> DataFrame:
    """Build a ``route`` per distinct (id, state) pair, flagging multi-state ids as ``shared``."""
    flagged = with_group_totals(
        states.toDF("id", "state"), ["id"], shared=count("*") > 1
    )
    return materialize(flagged, "routes").select(
        "id", struct("state", "shared").alias("route")
    )


def export_extracts(raw_tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Copy each raw row unchanged to the extract of every state it belongs to; return the manifest.

    A business belongs to every state listed in its rows. Check-ins, reviews and tips inherit the
    states of their business, and users inherit those of their reviews and tips. Ids are matched
    case-insensitively, and unmatched rows go to the ``REMAINDER`` extract. The manifest is written
    last, so it also serves as a completion marker.
    """
    spark = raw_tables["businesses"].sparkSession
    id_columns = ("user_id", "business_id")
    business_routes = _build_routes(business_states(raw_tables["businesses"]))
    posts = union_all(
        filter_and_normalize_ids(raw_tables[table].select(*id_columns), *id_columns)
        for table in ("reviews", "tips")
    )
    routed_posts = lookup_join(posts, business_routes, col("business_id") == col("id"))
    user_routes = _build_routes(
        routed_posts.select("user_id", "route.state").distinct()
    )

    def export_table(table: str) -> DataFrame:
        is_user_table = table == "user_profiles"
        join_key, routes = (
            ("user_id", user_routes)
            if is_user_table
            else ("business_id", business_routes)
        )
        routed = lookup_join(
            raw_tables[table], routes, lower(join_key) == col("id"), "left"
        )
        routed = routed.withColumn("extract", _safe_extract_name(col("route.state")))
        writer = json_writer(routed.select(*raw_tables[table].columns, "extract"))
        writer.save(
            files.join(folder, table), partitionBy="extract", ignoreNullFields=False
        )
        by_extract = prepend_literal_columns(routed, table_name=table).groupBy(
            "route.state", "extract", "table_name"
        )
        return by_extract.agg(
            count("*").alias("rows_written"),
            count_if("route.shared").alias("shared_rows"),
        )

    counts = run_in_parallel(spark, DATASET_TABLES.values(), export_table)
    manifest = materialize(union_all(counts.values()), "manifest")
    # Jobs expect all five dataset folders to exist, even if an extract has no rows for some.
    for (extract,) in manifest.select("extract").distinct().toLocalIterator():
        for table in counts:
            files.make_folder(spark, _extract_path(folder, table, extract))
    return store_table(manifest, files.join(folder, "manifest"))
