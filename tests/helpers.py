"""Helpers for building test DataFrames, comparing results and running the DuckDB reference queries."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from ampatlas.plans import sql
from ampatlas.schemas import SCHEMAS


class StagedTable(NamedTuple):
    """The physical plan, columns and row count of an intermediate table."""

    plan: str
    columns: list[str]
    rows: int


def data_files(table_dir: Path | str) -> set[str]:
    """Return the data files visible when reading a stored table directly, relative to its directory."""
    names = (
        str(file.relative_to(table_dir)) for file in Path(table_dir).rglob("part-*")
    )
    return {name for name in names if not name.startswith("_")}


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts (missing keys become null). ``schema`` is DDL or an input table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    rows = [
        (
            dict(row)
            if isinstance(row, dict)
            else dict(zip(struct.names, row, strict=True))
        )
        for row in rows
    ]
    for row in rows:
        assert set(row) <= set(struct.names), row
        for field in struct:
            if (
                isinstance(field.dataType, DecimalType)
                and row.get(field.name) is not None
            ):
                row[field.name] = Decimal(str(row[field.name]))
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def record(
    record_id: int, start=datetime(2024, 1, 8, 10), lasts=timedelta(hours=1), **changes
) -> dict:
    """Build a valid charge record for station A, with ``changes`` overriding the default fields."""
    return {
        "record_id": record_id,
        "source_month": date(2024, 1, 1),
        "id_session": record_id,
        "id_charging_station": "A",
        "connector_id": "A-01-01",
        "start_date_time": start,
        "end_date_time": start + lasts,
        "total_energy": 20,
        "total_duration": 1,
        "energia_total_periodo": 20,
    } | changes


def path(*coordinates: float) -> list[dict]:
    """Build a line or ring from flat coordinates: x, y, x, y, ..."""
    return [
        {"x": float(x), "y": float(y)}
        for x, y in zip(coordinates[::2], coordinates[1::2], strict=True)
    ]


def box(west: float, south: float, east: float, north: float) -> list[dict]:
    return path(west, south, east, south, east, north, west, north, west, south)


def rows_of(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else result


def by_key(result, *keys: str) -> dict:
    """Index rows by the given columns, which must form a unique key."""
    rows = rows_of(result)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[name] for name in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def column(result, key: str, name: str) -> dict:
    return {value: row[name] for value, row in by_key(result, key).items()}


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert equal columns (in order) and equal rows (in any order), comparing floats within a tolerance."""
    actual, expected = rows_of(actual), rows_of(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_cols = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> tuple:
        exact_key = [
            repr(value) for name, value in row.items() if name not in float_cols
        ]
        return exact_key, [
            (value is None, round(value or 0, 5))
            for name, value in row.items()
            if name in float_cols
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        for name, value in actual_row.items():
            if name in float_cols and None not in (value, expected_row[name]):
                matches = math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=tolerance
                )
            else:
                matches = value == expected_row[name]
            assert (
                matches
            ), f"{name}: {value!r} instead of {expected_row[name]!r} in {actual_row}"


class SqlTables:
    """DuckDB views over a directory's input tables, with SQL-defined tables materialized on first access."""

    def __init__(self, data_dir):
        self.connection = duckdb.connect()
        for name in SCHEMAS:
            self.connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

    def provide(self, name: str, table: pa.Table) -> None:
        """Register a job result that cannot be expressed in SQL, for use by downstream queries."""
        self.connection.register(name, table)

    def __getitem__(self, name: str) -> pa.Table:
        for table in sql.resolve_dependencies(name):
            self.connection.execute(
                f"CREATE TABLE IF NOT EXISTS {table} AS {sql.definitions()[table]}"
            )
        return pa.table(self.connection.table(name))
