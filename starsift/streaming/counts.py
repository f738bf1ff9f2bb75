"""Running counts. Each micro-batch is aggregated independently and merged into a stored table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, weekofyear, when

from starsift.functions.dates import iso_year
from starsift.functions.json_text import is_blank, json_string, json_type, parse_object
from starsift.operators.merge import sum_per_key
from starsift.plans.activity import dated_visits
from starsift.schemas import ID_COLUMNS, MAX_ID_LENGTH
from starsift.sources.stored_table import StoredTable
from starsift.streaming.runtime import StreamJob, merge_into, output_path


def _maintain_running_sums(
    stream: DataFrame, keys: list[str], folder: str
) -> StreamJob:
    combine = partial(sum_per_key, keys=keys)
    schema = combine(stream).schema
    table = StoredTable(stream.sparkSession, output_path(folder), schema, keys, combine)
    return merge_into(stream, table, folder)


def weekly_checkins(checkins: DataFrame, folder: str) -> StreamJob:
    """Maintain visit counts per business and ISO week, counting duplicate rows once."""
    visits = dated_visits(checkins).select(
        "business_id",
        iso_year("day").alias("year"),
        weekofyear("day").alias("week"),
        lit(1).alias("checkin_count"),
    )
    return _maintain_running_sums(visits, ["business_id", "year", "week"], folder)


def line_audit(lines: DataFrame, folder: str) -> StreamJob:
    """Maintain counts of blank or malformed lines and invalid ids per dataset and day received."""
    record = col("record")
    dataset = col("dataset")
    is_blank_line = is_blank("raw_line")
    record_id = (
        when(dataset == "review", record["review_id"])
        .when(dataset == "user", record["user_id"])
        .otherwise(record["business_id"])
    )
    checks = {
        "total_lines": lit(True),
        "blank_lines": is_blank_line,
        "malformed_lines": record.isNull() & ~is_blank_line,
        "missing_ids": record.isNotNull() & json_type(record_id).isNull(),
        "overlong_ids": length(json_string(record_id)) > MAX_ID_LENGTH,
    }
    id_schema = ", ".join(f"{name} variant" for name in ID_COLUMNS)
    line_flags = lines.withColumn("record", parse_object("raw_line", id_schema)).select(
        "dataset",
        col("received_at").cast("date").alias("received_day"),
        *(
            when(condition, 1).otherwise(0).alias(name)
            for name, condition in checks.items()
        ),
    )
    return _maintain_running_sums(line_flags, ["dataset", "received_day"], folder)
