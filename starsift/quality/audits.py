"""Standard data quality audits for each dataset, returned as (check_name, value) rows.

Every audit takes the output of ``count_row_copies``: deduplicated rows with their occurrence
counts. This lets checks on raw rows and on distinct rows run in a single pass. Values are not
normalised, so checks are case- and whitespace-sensitive.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    posexplode_outer,
    split,
)

from starsift.operators.checks import (
    Checks,
    conformance_checks,
    count_where,
    is_disallowed_value,
    exceeds_max_length,
    key_uniqueness_checks,
    null_count_checks,
    run_checks,
)
from starsift.operators.dedupe import (
    COPIES,
    CHUNK_INDEX,
    count_copies,
    digest,
    hash_text_columns,
    chunk_long_lists,
)
from starsift.schemas import (
    BUSINESS_SCHEMA,
    COMPLIMENTS,
    DATASET_SCHEMAS,
    ID_COLUMNS,
    LONG_TEXT_COLUMNS,
    MAX_ID_LENGTH,
    MAX_STATE_LENGTH,
    OPEN_FLAGS,
    SIGNUP_COLUMN,
    USER_COUNTERS,
    VOTES,
)

# Columns to validate in each dataset, mapped to the SQL type their values must be castable to.
BUSINESS_TYPES = {
    **dict.fromkeys(
        ("business_id", "name", "address", "city", "state", "postal_code"), "string"
    ),
    **dict.fromkeys(("latitude", "longitude", "stars"), "float"),
    **dict.fromkeys(("review_count", "is_open"), "int"),
}
VISIT_TYPES = {"business_id": "string", "visit": "date"}
REVIEW_TYPES = {
    **dict.fromkeys(ID_COLUMNS, "string"),
    "stars": "int",
    "date": "date",
    "text": "string",
    **dict.fromkeys(VOTES, "int"),
}
USER_TYPES = {
    **dict.fromkeys(("user_id", "name"), "string"),
    SIGNUP_COLUMN: "date",
    "average_stars": "float",
    **{
        name: "int" for name in USER_COUNTERS + COMPLIMENTS if name != "compliment_note"
    },
}
TIP_TYPES = {
    **dict.fromkeys(("user_id", "business_id", "text"), "string"),
    "date": "date",
    "compliment_count": "int",
}


def _duplicate_checks() -> Checks:
    return {"duplicate_groups": count_where(col(COPIES) > 1)}


def _id_length_checks(*id_columns: str) -> Checks:
    return {"overlong_ids": count_where(exceeds_max_length(id_columns, MAX_ID_LENGTH))}


def count_row_copies(dataset: str, raw_df: DataFrame) -> DataFrame:
    """Deduplicate rows and count their ``copies``, keeping only the data the audits need.

    Long text columns and undeclared fields are hashed, and long visit lists are split into chunks.
    """
    declared_columns = DATASET_SCHEMAS[dataset].names
    if extra_columns := [
        name for name in raw_df.columns if name not in declared_columns
    ]:
        raw_df = raw_df.select(
            *declared_columns, digest(raw_df, extra_columns).alias("undeclared")
        )
    hashed_df = hash_text_columns(raw_df, *LONG_TEXT_COLUMNS)
    return count_copies(
        chunk_long_lists(hashed_df, "date") if dataset == "checkin" else hashed_df
    )


def row_counts(counted: DataFrame) -> DataFrame:
    """Return the raw and distinct row counts for any dataset."""
    is_first_chunk = (
        col(CHUNK_INDEX) == 0 if CHUNK_INDEX in counted.columns else lit(True)
    )
    checks = {
        "rows_read": count_where(is_first_chunk, col(COPIES)),
        "rows_distinct": count_where(is_first_chunk),
    }
    return run_checks(counted, checks)


def audit_businesses(counted: DataFrame) -> DataFrame:
    """Check types and nulls on raw rows; open flags, lengths and key uniqueness on distinct rows."""
    type_checks = conformance_checks(BUSINESS_TYPES, weight=col(COPIES))
    checks = {
        **type_checks,
        "types_conform": type_checks["invalid_rows"] == 0,
        **null_count_checks(BUSINESS_SCHEMA.names, weight=col(COPIES)),
        "is_open_violations": count_where(is_disallowed_value("is_open", OPEN_FLAGS)),
        **_id_length_checks("business_id"),
        "overlong_states": count_where(exceeds_max_length(["state"], MAX_STATE_LENGTH)),
        **key_uniqueness_checks("business_id"),
    }
    return run_checks(counted, checks)


def audit_checkins(counted: DataFrame) -> DataFrame:
    """Check duplicates, id lengths and that every visit parses, and count distinct businesses."""
    exploded_dates = posexplode_outer(split("date", ",")).alias("item", "visit")
    visits = counted.select("business_id", COPIES, CHUNK_INDEX, exploded_dates)
    # Row-level checks count only the first item of each list; a null list yields one null item.
    row_weight = ((col(CHUNK_INDEX) == 0) & (coalesce("item", lit(0)) == 0)).cast("int")
    visit_weight = isnotnull("item").cast("int")
    checks = {
        "duplicate_groups": count_where(col(COPIES) > 1, row_weight),
        "total_rows": count_where(lit(True), row_weight),
        "overlong_ids": count_where(
            exceeds_max_length(["business_id"], MAX_ID_LENGTH), row_weight
        ),
        "distinct_businesses": count_distinct("business_id"),
        **conformance_checks(VISIT_TYPES, "visits", visit_weight),
    }
    return run_checks(visits, checks)


def audit_reviews(counted: DataFrame) -> DataFrame:
    """Check duplicates, types, id lengths and key uniqueness, and count businesses and users."""
    checks = {
        **_duplicate_checks(),
        **conformance_checks(REVIEW_TYPES),
        **_id_length_checks(*ID_COLUMNS),
        **key_uniqueness_checks("review_id"),
        "distinct_businesses": count_distinct("business_id"),
        "distinct_users": count_distinct("user_id"),
    }
    return run_checks(counted, checks)


def audit_users(counted: DataFrame) -> DataFrame:
    """Check duplicates, types, id lengths and key uniqueness."""
    checks = {
        **_duplicate_checks(),
        **conformance_checks(USER_TYPES),
        **_id_length_checks("user_id"),
        **key_uniqueness_checks("user_id"),
    }
    return run_checks(counted, checks)


def audit_tips(counted: DataFrame, users: DataFrame) -> DataFrame:
    """Check duplicates and types, and count the authors with an exact id match in ``users``."""
    known_users = users.select("user_id").distinct().withColumn("listed", lit(True))
    authors = counted.select("user_id").distinct().join(known_users, "user_id", "left")
    coverage_checks = {
        "distinct_users": count("user_id"),
        "known_users": count("listed"),
    }
    row_results = run_checks(
        counted, {**_duplicate_checks(), **conformance_checks(TIP_TYPES)}
    )
    return row_results.unionByName(run_checks(authors, coverage_checks))
