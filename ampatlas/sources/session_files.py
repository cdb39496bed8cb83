"""Read charging session records from monthly CSV deliveries.

Column order varies between files, and a single invalid amount must reject the whole file. Spark's CSV reader
applies one header to all files and validates row by row, so this module splits the files into records, parses
each record with ``from_csv``, and maps the fields to columns using each file's own header.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ampatlas.functions import parsing
from ampatlas.functions.calendar import time_of_day
from ampatlas.operators.joins import lookup_join, repartition_if_needed, total_bytes_sql
from ampatlas.operators.summaries import aggregate
from ampatlas.schemas import AMOUNT, SESSION_AMOUNTS, SESSION_TIMES
from ampatlas.sources.csv_blocks import read_records
from ampatlas.sources.deliveries import Delivery
from ampatlas.sources.tables import UNREAD_REASON, extension_glob, list_files
from ampatlas.storage.scratch import stage, stage_observed

# Files with more columns are pruned to the required ones first, so they do not widen the schema for all other files.
_MAX_NARROW_COLUMNS = 64

_STRING_COLUMNS = (
    "cdr_id",
    "id_charging_station",
    "evse_id",
    "connector_id",
    "party_id",
    "token_uid",
    "nivel_tensao_transacao",
)

# Session table columns whose CSV header differs from the column name.
_HEADER_OVERRIDES = {
    "id_charging_station": "location_uid",
    "connector_id": "connector_uid",
    "token_uid": "cdr_token_uid",
    "total_duration": "total_time",
    "energia_total_periodo": "total_energia_total_periodo",
}
COLUMN_HEADERS = {
    name: _HEADER_OVERRIDES.get(name, name)
    for name in (*_STRING_COLUMNS, *SESSION_TIMES, *SESSION_AMOUNTS)
}

# Prefix of the date and time-of-day columns derived from each timestamp.
_TIME_PARTS = dict(zip(SESSION_TIMES, ("start", "end", "created", "updated")))

# record_id = month number * _IDS_PER_MONTH + the record's position within that month's files.
_IDS_PER_MONTH = 2**44


class SplitFiles(NamedTuple):
    """Each file's ``header`` or ``fault``, and each ``record`` with its zero-based ``record_no`` within the file."""

    headers: DataFrame
    records: DataFrame


def split_records(files: DataFrame) -> SplitFiles:
    """Split files into headers and records. Expects ``file_name``, ``source_month`` and ``file_bytes`` columns."""
    text_expr = "try_validate_utf8(string(file_bytes)) AS text"
    text_without_bom = parsing.strip_bom("text")
    error_expr = f"CASE WHEN file_bytes IS NULL THEN {UNREAD_REASON} WHEN text IS NULL THEN 'not UTF-8' END AS fault"
    header_expr = f"{parsing.first_csv_record(text_without_bom)} AS header"
    records = (
        repartition_if_needed(files, "file_name")
        .selectExpr("file_name", text_expr)
        .selectExpr(
            "file_name",
            f"posexplode({parsing.csv_records(text_without_bom)}) AS (place, record)",
        )
        .filter("place > 0")
        .selectExpr("file_name", "bigint(place - 1) AS record_no", "record")
    )
    headers = files.selectExpr("*", text_expr).selectExpr(
        "file_name", "source_month", header_expr, error_expr
    )
    return SplitFiles(headers, repartition_if_needed(records, "record"))


def with_source_month(files: DataFrame, month: date | None = None) -> DataFrame:
    """Add ``source_month`` from the given month, defaulting to the ``yyyy-MM`` in each file name."""
    month_from_name = expr(
        r"try_cast(regexp_extract(file_name, r'(?<!\d)\d{4}-\d\d(?!\d)', 0) AS date)"
    )
    return files.withColumn(
        "source_month", month_from_name if month is None else lit(month.replace(day=1))
    )


def split_folder(
    spark: SparkSession, folder: str, month: date | None = None
) -> SplitFiles:
    """Like ``split_records``, but read the CSV files from a folder, using one task per file block."""
    headers, records = read_records(spark, folder, extension_glob("csv"))
    all_files = list_files(spark, folder, extension_glob("csv")).join(
        headers, "file_name", "left"
    )
    error_expr = expr(
        f"if(file_name RLIKE '^[_.]' AND header IS NULL, {UNREAD_REASON}, fault)"
    )
    return SplitFiles(
        with_source_month(all_files.withColumn("fault", error_expr), month), records
    )


def _resolve_layouts(headers: DataFrame) -> DataFrame:
    """Return each file's error (``fault``), column count (``width``) and required column indexes (``places``).

    For a wide file, the count and indexes refer to the columns left after pruning (``picked``).
    """
    required_headers = f"array({', '.join(map(repr, COLUMN_HEADERS.values()))})"
    trimmed_name = parsing.strip_whitespace(
        f"""btrim({parsing.strip_whitespace("field")}, '"')"""
    )
    error_expr = f"""CASE WHEN fault IS NOT NULL THEN fault WHEN header IS NULL THEN 'no header'
        WHEN source_month IS NULL THEN 'no month in the file name'
        ELSE 'no column ' || get(array_except({required_headers}, names), 0) END AS fault"""
    return (
        headers.selectExpr(
            "*",
            f"transform({parsing.raw_csv_fields('header')}, field -> {trimmed_name}) AS names",
        )
        .selectExpr(
            "*",
            f"transform({required_headers}, name -> int(array_position(names, name)) - 1) AS found",
        )
        .selectExpr(
            "*",
            f"if(size(names) > {_MAX_NARROW_COLUMNS}, sort_array(found), NULL) AS picked",
        )
        .selectExpr(
            "file_name",
            "source_month",
            "picked",
            "transform(found, place -> coalesce(int(array_position(picked, place)) - 1, place)) AS places",
            "coalesce(array_size(picked), array_size(names)) AS width",
            error_expr,
        )
    )


def _parse_records(split: SplitFiles) -> DataFrame:
    """Parse records into typed columns, flag invalid amounts in ``fault``, and append one status row per file."""
    layouts = _resolve_layouts(split.headers)
    size_expr = f"{total_bytes_sql(layouts)} + {16 * len(COLUMN_HEADERS)} * count(*)"
    layouts, metrics = stage_observed(
        layouts, size=size_expr, widest="greatest(max(width), 1)"
    )
    valid_layouts = layouts.filter("fault IS NULL")
    max_width = metrics["widest"]
    records = lookup_join(
        split.records,
        valid_layouts,
        ["file_name"],
        ["record_no"],
        lookup_bytes=metrics["size"],
    )
    field_exprs = {
        name: f"get(fields, places[{index}])"
        for index, name in enumerate(COLUMN_HEADERS)
    }
    pruned_record = f"array_join(filter({parsing.raw_csv_fields('record')}, (field, i) -> array_contains(picked, i)), ',')"
    records = records.withColumn(
        "record", expr(f"if(picked IS NULL, record, {pruned_record})")
    )
    parsed = records.selectExpr(
        "*", f"{parsing.csv_fields('record', max_width, usual='width')} AS fields"
    ).selectExpr(
        "file_name",
        "source_month",
        "record_no",
        *(f"{field_exprs[name]} AS {name}" for name in _STRING_COLUMNS),
        *(
            f"{parsing.to_timestamp_ntz(field_exprs[name])} AS {name}"
            for name in SESSION_TIMES
        ),
        *(
            f"{parsing.to_number(field_exprs[name], AMOUNT)} AS {name}"
            for name in SESSION_AMOUNTS
        ),
    )
    amount_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'bad amount in {COLUMN_HEADERS[name]}'"
        for name in SESSION_AMOUNTS
    )
    file_status = layouts.select("file_name", "source_month", "fault")
    return parsed.selectExpr("*", f"CASE {amount_checks} END AS fault").unionByName(
        file_status, allowMissingColumns=True
    )


def _audit_files(parsed: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Build one audit row per file and reserve the id range [``first_id``, ``next_id``) for its records."""
    file_audit = aggregate(
        parsed,
        ["file_name", "source_month"],
        outcome="if(min(fault) IS NULL, 'loaded', 'refused')",
        records="if(min(fault) IS NULL, count(record_no), 0)",
        null_starts="if(min(fault) IS NULL, count(record_no) - count(start_date_time), 0)",
        metered_kwh="if(min(fault) IS NULL, double(sum(energia_total_periodo)), NULL)",
        skipped="0L",
        reason="min(fault)",
    )
    audit_columns = file_audit.columns
    base_id = f"(12L * year(source_month) + month(source_month)) * {_IDS_PER_MONTH}L"
    if earlier is not None:
        file_audit = file_audit.join(
            aggregate(earlier, ["source_month"], taken="max(next_id)"),
            "source_month",
            "left",
        )
        base_id = f"coalesce(taken, {base_id})"
    next_id = (
        f"{base_id} + sum(records) OVER (PARTITION BY source_month ORDER BY file_name)"
    )
    return file_audit.selectExpr(
        *audit_columns, f"{next_id} - records AS first_id", f"{next_id} AS next_id"
    )


def read_sessions(split: SplitFiles, earlier: DataFrame | None = None) -> Delivery:
    """Parse each record once and reject any file with a missing column or an invalid amount.

    The output has the session table columns, ``file_name``, and the date and time of day of each timestamp.
    ``record_id`` is assigned in file and line order, continuing from the ids in the ``earlier`` file audit.
    """
    parsed = stage(_parse_records(split))
    file_audit = _audit_files(parsed, earlier)
    file_audit, metrics = stage_observed(file_audit, size=total_bytes_sql(file_audit))
    valid_files = file_audit.filter("reason IS NULL").select("file_name", "first_id")
    records = parsed.filter("record_no IS NOT NULL")
    rows = lookup_join(
        records, valid_files, ["file_name"], ["record_no"], lookup_bytes=metrics["size"]
    ).selectExpr(
        "first_id + record_no AS record_id",
        "source_month",
        "bigint(NULL) AS id_session",
        *COLUMN_HEADERS,
        *(f"date({name}) AS {prefix}_date" for name, prefix in _TIME_PARTS.items()),
        *(
            f"{time_of_day(name)} AS {prefix}_clock"
            for name, prefix in _TIME_PARTS.items()
        ),
        "file_name",
    )
    return Delivery(rows, file_audit)
