"""Filters that define the geographic scope and date range of an analysis."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, upper

from ampatlas.functions.labels import MAINLAND
from ampatlas.settings import DEFAULTS

ON_MAINLAND = f"trim(nuts_1) = '{MAINLAND}'"


def filter_mainland(df: DataFrame) -> DataFrame:
    """Keep mainland rows. Rows with a null region are also dropped."""
    return df.filter(ON_MAINLAND)


def in_window_sql(time_col: str, window: tuple[date, date] = DEFAULTS.window) -> str:
    """Return a SQL predicate for a date or timestamp within the inclusive window, in a form that allows pushdown."""
    start_date, end_date = window
    return f"({time_col} >= TIMESTAMP_NTZ'{start_date}' AND {time_col} < TIMESTAMP_NTZ'{end_date + timedelta(days=1)}')"


def filter_study_window(
    sessions: DataFrame, window: tuple[date, date] = DEFAULTS.window
) -> DataFrame:
    """Keep the sessions that start in the window."""
    return sessions.filter(in_window_sql("start_time", window))


def is_outside_districts(districts: Sequence[str], column: str = "district") -> Column:
    """Return a predicate for rows whose district is non-null and not in ``districts`` (case-insensitive)."""
    return col(column).isNotNull() & ~upper(column).isin(
        [upper(lit(name)) for name in districts]
    )


def exclude_districts(
    df: DataFrame, districts: Sequence[str] = DEFAULTS.excluded_districts
) -> DataFrame:
    """Drop rows whose district is null or in ``districts`` (case-insensitive)."""
    return df.filter(is_outside_districts(districts))


def filter_district(
    df: DataFrame, district: str = DEFAULTS.district, column: str = "district"
) -> DataFrame:
    """Keep rows in the given district (case-insensitive)."""
    return df.filter(upper(column) == upper(lit(district)))


def filter_categories(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Keep rows where ``column`` exactly matches one of ``values``."""
    return df.filter(col(column).isin(list(values)))


def complete_case_sql(*columns: str) -> str:
    """Return a SQL predicate that is true when all the given columns are non-null."""
    return f"({' AND '.join(f'{name} IS NOT NULL' for name in columns)})"
