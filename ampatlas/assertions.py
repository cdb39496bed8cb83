"""Data quality assertions that fail a job before invalid data reaches downstream steps."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ampatlas.errors import DataQualityError


def require_unique(key: Sequence[str], *tables: DataFrame) -> None:
    """Fail if any of the tables contains duplicate keys."""
    key_dfs = [
        table.selectExpr(f"{index} AS table_no", *key)
        for index, table in enumerate(tables)
    ]
    duplicates = (
        reduce(DataFrame.union, key_dfs)
        .groupBy("table_no", *key)
        .count()
        .filter("count > 1")
    )
    example = duplicates.orderBy(*key).first()
    if example:
        key_values = ", ".join(f"{name} = {example[name]!r}" for name in key)
        raise DataQualityError(f"{key_values} occurs {example['count']} times")


def require_complete(
    df: DataFrame, columns: Sequence[str], rows: int | None = None
) -> None:
    """Fail if any of the columns contains nulls, or if the row count differs from ``rows`` when given."""
    row_count, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count({name})" for name in columns)
    ).first()
    if rows is not None:
        require_equal("rows", row_count, rows)
    violations = [
        f"{name} ({row_count - count})"
        for name, count in zip(columns, non_null_counts)
        if count < row_count
    ]
    if violations:
        raise DataQualityError(f"missing values in {', '.join(violations)}")


def require_equal(label: str, actual, expected) -> None:
    """Fail if two totals do not reconcile."""
    if actual != expected:
        raise DataQualityError(f"{label}: found {actual}, expected {expected}")


def require_columns(
    table_name: str, actual_schema: StructType, expected_ddl: str
) -> None:
    """Fail if an expected column is missing from the schema or has the wrong type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(expected_ddl)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise DataQualityError(f"{table_name}: {'; '.join(mismatches)}")
