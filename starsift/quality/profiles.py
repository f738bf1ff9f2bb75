"""Column-level profiling of missing values and rule violations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from starsift.operators.checks import any_of, is_disallowed_value, exceeds_max_length
from starsift.operators.dedupe import drop_repeats
from starsift.operators.reshape import prepend_literal_columns, union_all
from starsift.schemas import (
    ID_COLUMNS,
    MAX_ID_LENGTH,
    MAX_STATE_LENGTH,
    NULL_PLACEHOLDER,
    OPEN_FLAGS,
)


def profile_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls, placeholders and empty strings per top-level column, in one pass per table."""

    def build_profile_expr(column: str, dtype: str) -> str:
        string_expr = column if dtype == "string" else "NULL"
        return f"""struct(
            '{column}' AS column_name,
            count(*) AS total_rows,
            count(*) - count({column}) AS null_count,
            count_if({string_expr} = '{NULL_PLACEHOLDER}') AS none_count,
            count_if({string_expr} = '') AS empty_count
        )"""

    def profile_table(df: DataFrame) -> DataFrame:
        profile_exprs = ", ".join(
            build_profile_expr(column, dtype) for column, dtype in df.dtypes
        )
        return df.selectExpr(f"array({profile_exprs}) AS profiles").select(
            inline("profiles")
        )

    return union_all(
        prepend_literal_columns(profile_table(df), table_name=name)
        for name, df in tables.items()
    )


def find_rule_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each value that violates a validation rule, with its distinct row count."""
    rules = {
        **{
            name: ("overlong_id", exceeds_max_length([name], MAX_ID_LENGTH))
            for name in ID_COLUMNS
        },
        "state": ("overlong_state", exceeds_max_length(["state"], MAX_STATE_LENGTH)),
        "is_open": ("is_open_domain", is_disallowed_value("is_open", OPEN_FLAGS)),
    }

    def build_violation(column: str) -> Column:
        rule, is_violated = rules[column]
        violation = struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            col(column).cast("string").alias("value"),
        )
        return when(is_violated, violation)

    def find_violations(df: DataFrame) -> DataFrame:
        rule_columns = [column for column in df.columns if column in rules]
        invalid_df = drop_repeats(
            df.filter(any_of(rules[column][1] for column in rule_columns)), rule_columns
        )
        return invalid_df.select(
            inline(array_compact(array(*map(build_violation, rule_columns))))
        )

    violations = union_all(
        prepend_literal_columns(find_violations(df), table_name=name)
        for name, df in tables.items()
    )
    return violations.groupBy(*violations.columns).agg(count("*").alias("row_count"))


def rows_with_overlong_ids(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with all columns, in which any id exceeds the maximum length."""
    id_columns = [name for name in ID_COLUMNS if name in df.columns]
    return df.filter(exceeds_max_length(id_columns, MAX_ID_LENGTH)).distinct()
