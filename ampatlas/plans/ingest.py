"""Ingest folders of delivered files into stored tables, and keep those tables up to date.

Each loader writes two tables under ``target``: the data table and ``<table>_deliveries``, an audit log of every
file with its rejection reason, if any. Writes are atomic, so a rerun or restart never duplicates or loses rows.
``target`` can then be used as the ``data_dir`` of any job.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ampatlas.functions.projection import project_points
from ampatlas.operators.joins import lookup_join
from ampatlas.operators.ranking import rank_rows
from ampatlas.operators.sessions import clean_in_place
from ampatlas.operators.summaries import aggregate
from ampatlas.session import side_by_side
from ampatlas.settings import DEFAULTS, Settings
from ampatlas.sources import geopackages, session_files, shapefile_source, shapefiles
from ampatlas.sources.census_files import read_census
from ampatlas.sources.deliveries import Delivery
from ampatlas.sources.tables import (
    extension_glob,
    folder_fingerprint,
    list_files,
    read_files,
)
from ampatlas.sources.workbooks import read_registry
from ampatlas.storage.folders import Folder
from ampatlas.storage.scratch import stage
from ampatlas.storage.store import MonthlyTransform, StoredTable

log = logging.getLogger(__name__)

# The target table and the reader for each delivery kind. Readers take a DataFrame of files.
TABLES = {
    "sessions": "charge_sessions",
    "registry": "asset_registry",
    "census": "census",
    "boundaries": "municipalities",
    "land_cover": "land_cover",
    "roads": "roads",
}
READERS: dict[str, Callable[..., Delivery]] = {
    "sessions": lambda files: session_files.read_sessions(
        session_files.split_records(files)
    ),
    "registry": read_registry,
    "census": read_census,
    "boundaries": geopackages.read_boundaries,
    "land_cover": geopackages.read_land_cover,
    "roads": shapefiles.read_roads,
}
NO_LOADER_REASON = "no loader for this kind"

# Supported file extensions per kind. A Shapefile's component files share one audit log entry, under its ``.shp``.
_EXTENSIONS = {
    "sessions": ("csv",),
    "registry": ("xlsx",),
    "census": ("csv",),
    "boundaries": ("gpkg",),
    "land_cover": ("gpkg",),
    "roads": ("zip", *shapefiles.PARTS, shapefile_source.INDEX_EXTENSION),
}

# The surrogate key of each table, and the column that orders rows within a file.
_SURROGATE_KEYS = {
    "asset_registry": ("asset_id", "sheet_row"),
    "census": ("census_id", "line_no"),
    "land_cover": ("cover_id", "fid"),
    "roads": ("road_id", "record_no"),
}


def raw_sessions_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of raw charge records, as delivered."""
    return StoredTable(spark, f"{target}/charge_sessions", month="source_month")


def cleaned_sessions_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the cleaned table, which holds the final records of plausible sessions."""
    return StoredTable(spark, f"{target}/clean_session_months", month="source_month")


def _audit_table(spark: SparkSession, target: str, table: str) -> StoredTable:
    return StoredTable(spark, f"{target}/{table}_deliveries")


def _write_audit_log(files: DataFrame, target: str, table: str) -> None:
    files = _audit_table(files.sparkSession, target, table).replace(files)
    agg_exprs = (
        "coalesce(sum(records), 0)",
        "coalesce(sum(skipped), 0)",
        "count(reason)",
        "count(*)",
    )
    log.info(
        "%s: %d rows loaded, %d skipped; %d of %d files refused",
        table,
        *files.selectExpr(*agg_exprs).first(),
    )


def _write_with_audit_log(
    files: DataFrame, target: str, table: str, write_rows: Callable[[], DataFrame]
) -> DataFrame:
    """Write the rows and the file audit log concurrently, and return the written rows."""
    return side_by_side(
        files.sparkSession, write_rows, partial(_write_audit_log, files, target, table)
    )[0]


def _add_surrogate_key(delivery: Delivery, table: str, after: int = 0) -> DataFrame:
    """Add the table's surrogate key. Each file gets an id range, in file name order, to avoid shuffling the rows."""
    key_column, position_column = _SURROGATE_KEYS[table]
    files = delivery.files.filter("records > 0").selectExpr(
        "file_name", "last_no", "last_no - first_no + 1 AS ids"
    )
    offsets = rank_rows(files, ["file_name"], running="ids").selectExpr(
        "file_name", "running_total - last_no AS shift"
    )
    with_offsets = lookup_join(delivery.rows, offsets, ["file_name"], [position_column])
    return with_offsets.selectExpr(
        f"{after} + shift + {position_column} AS {key_column}", *delivery.rows.columns
    )


def store_delivery(delivery: Delivery, target: str, table: str) -> DataFrame:
    """Overwrite one of the study's input tables with a delivery."""

    def write_rows() -> DataFrame:
        df = (
            _add_surrogate_key(delivery, table)
            if table in _SURROGATE_KEYS
            else delivery.rows
        )
        return StoredTable(df.sparkSession, f"{target}/{table}").replace(df)

    return _write_with_audit_log(delivery.files, target, table, write_rows)


def store_session_months(delivery: Delivery, target: str) -> list[date]:
    """Overwrite or add only the month partitions that have records in the delivery, and return those months."""
    records, files = delivery
    months = (
        files.filter("records > 0")
        .selectExpr("sort_array(collect_set(source_month))")
        .first()[0]
    )
    audit_table = _audit_table(files.sparkSession, target, "charge_sessions")
    if audit_table.exists():
        # Retain the audit entries of unaffected months, including the ids assigned to their files.
        retained_files = (
            audit_table.read()
            .filter("records > 0")
            .filter(~col("source_month").isin(months))
        )
        files = files.unionByName(retained_files)
    table = raw_sessions_table(records.sparkSession, target)
    _write_with_audit_log(
        files, target, "charge_sessions", partial(table.replace_months, records, months)
    )
    return months


def backfill_missing_months(history: DataFrame, target: str) -> None:
    """Backfill the months in ``history`` that are missing from the raw sessions table."""
    table = raw_sessions_table(history.sparkSession, target)
    missing_months = {
        row[0] for row in history.select("source_month").distinct().collect()
    } - table.months()
    if missing_months or not table.exists():
        table.replace_months(
            MonthlyTransform(history.filter(col("source_month").isin(missing_months))),
            missing_months,
        )


def clean_stored_months(
    records: DataFrame,
    target: str,
    months: Collection[date] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the cleaned table from the raw ``records``, either in full or for the given source months."""
    table = cleaned_sessions_table(records.sparkSession, target)
    clean_fn = partial(clean_in_place, settings=settings)
    if months is None:
        return table.replace(MonthlyTransform(records, clean_fn))
    month_records = records.filter(col("source_month").isin(list(months)))
    return table.replace_months(MonthlyTransform(month_records, clean_fn), months)


def upsert_stations(delivery: Delivery, target: str) -> DataFrame:
    """Upsert each delivered station, replacing its stored rows with those of the latest workbook that lists it.

    Rows with a null station id are dropped. New surrogate keys start after the highest retained key, so
    reapplying the same workbooks is idempotent.
    """
    table = StoredTable(delivery.rows.sparkSession, f"{target}/asset_registry")
    join_keys = ["id_charging_station"]

    def write_rows() -> DataFrame:
        latest_files = stage(
            aggregate(
                delivery.rows.dropna(subset=join_keys),
                join_keys,
                latest="max(file_name)",
            )
        )
        join_latest = partial(
            lookup_join, lookup=latest_files, on=join_keys, spread_by=["asset_id"]
        )
        unchanged = join_latest(table.read().dropna(subset=join_keys), how="left_anti")
        max_id = unchanged.selectExpr("coalesce(max(asset_id), 0)").first()[0]
        updates = join_latest(
            _add_surrogate_key(delivery, "asset_registry", after=max_id)
        ).filter("file_name = latest")
        return table.replace(
            unchanged.unionByName(updates.drop("latest"), allowMissingColumns=True)
        )

    return _write_with_audit_log(delivery.files, target, "asset_registry", write_rows)


def reload_months(
    history: DataFrame, delivery: Delivery, target: str, settings: Settings = DEFAULTS
) -> list[date]:
    """Load the delivered months into the stored copy of ``history`` and its cleaned table, and return those months.

    Other months in the session history are backfilled and cleaned only if they are missing.
    """
    raw = raw_sessions_table(history.sparkSession, target)
    cleaned = cleaned_sessions_table(history.sparkSession, target)
    months = store_session_months(delivery, target)
    backfill_missing_months(history, target)
    clean_stored_months(
        raw.read(), target, (raw.months() - cleaned.months()).union(months), settings
    )
    return months


def refresh_stations(registry: DataFrame, delivery: Delivery, target: str) -> DataFrame:
    """Run ``upsert_stations``, first initialising the stored table from ``registry`` if it does not exist."""
    registry_table = StoredTable(registry.sparkSession, f"{target}/asset_registry")
    if not registry_table.exists():
        registry_table.replace(project_points(registry))
    return upsert_stations(delivery, target)


def _read_supported_files(
    spark: SparkSession, kind: str, folder: str, **options
) -> Delivery:
    match kind:
        case "sessions":
            return session_files.read_sessions(
                session_files.split_folder(spark, folder, **options)
            )
        case "boundaries":
            return geopackages.read_boundary_folder(spark, folder, **options)
        case "land_cover":
            return geopackages.read_land_cover_folder(spark, folder, **options)
        case "roads":
            return shapefile_source.read_road_folder(spark, folder)
    return READERS[kind](
        read_files(spark, folder, extension_glob(*_EXTENSIONS[kind])), **options
    )


def read_folder(spark: SparkSession, kind: str, folder: str, **options) -> Delivery:
    """Read a folder of delivered files for one of the kinds in ``TABLES``, passing ``options`` to its reader.

    Extensions are case-insensitive. Files with an unsupported extension are not opened and appear in the
    audit log as rejected.
    """
    records, audit_log = _read_supported_files(spark, kind, folder, **options)
    unsupported_files = list_files(spark, folder).filter(
        rf"NOT file_name RLIKE r'(?i)\.({'|'.join(_EXTENSIONS[kind])})\z'"
    )
    reason = f"'the name does not end in .{' or .'.join(_EXTENSIONS[kind])}'"
    rejection_values = {
        "outcome": "'refused'",
        "records": "0L",
        "null_starts": "0L",
        "skipped": "0L",
        "reason": reason,
    }
    rejection_exprs = (
        f"{value} AS {name}"
        for name, value in rejection_values.items()
        if name in audit_log.columns
    )
    return Delivery(
        records,
        audit_log.unionByName(
            unsupported_files.selectExpr("file_name", *rejection_exprs),
            allowMissingColumns=True,
        ),
    )


def load_sessions(
    spark: SparkSession, folder: str, target: str, month: date | None = None
) -> DataFrame:
    """Load a folder of CSV deliveries into ``charge_sessions``, overwriting the month partitions they cover.

    The source month is ``month`` if given; otherwise it is parsed from the ``yyyy-MM`` in each file name.
    """
    store_session_months(read_folder(spark, "sessions", folder, month=month), target)
    return raw_sessions_table(spark, target).read()


def load_registry(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load a folder of XLSX workbooks as ``asset_registry``."""
    return store_delivery(
        read_folder(spark, "registry", folder), target, "asset_registry"
    )


def update_registry(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Upsert a folder of XLSX workbooks into an existing ``asset_registry``, keyed by station."""
    return upsert_stations(read_folder(spark, "registry", folder), target)


def load_census(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load a folder of census extracts as ``census``."""
    return store_delivery(read_folder(spark, "census", folder), target, "census")


def load_boundaries(
    spark: SparkSession, folder: str, target: str, layer: str | None = None
) -> DataFrame:
    """Load a folder of GeoPackage files as ``municipalities``. ``layer`` is required for multi-layer files."""
    return store_delivery(
        read_folder(spark, "boundaries", folder, layer=layer), target, "municipalities"
    )


def load_land_cover(
    spark: SparkSession,
    folder: str,
    target: str,
    layer: str = geopackages.LAND_COVER_LAYER,
) -> DataFrame:
    """Load the named layer of a folder of GeoPackage files as ``land_cover``."""
    return store_delivery(
        read_folder(spark, "land_cover", folder, layer=layer), target, "land_cover"
    )


def load_roads(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load a folder of zipped or unzipped Shapefiles as ``roads``."""
    return store_delivery(read_folder(spark, "roads", folder), target, "roads")


class PendingDelivery(NamedTuple):
    """Pending deliveries of one kind: a fingerprint for change detection and a callable that reads them."""

    fingerprint: str
    read: Callable[[], Delivery]


def _load_if_changed(
    spark: SparkSession, target: str, kind: str, waiting: PendingDelivery
) -> DataFrame:
    progress_table = StoredTable(spark, f"{target}/load_progress/{kind}")
    table = TABLES[kind]
    if progress_table.tag() == waiting.fingerprint:
        log.info("%s is loaded already", table)
        return progress_table.read()
    delivery = waiting.read()
    if kind == "sessions":
        store_session_months(delivery, target)
    else:
        store_delivery(delivery, target, table)
    row_counts = aggregate(
        StoredTable(spark, f"{target}/{table}").read(),
        ["file_name"],
        stored_rows="count(*)",
    )
    audit_log = delivery.files.join(row_counts, "file_name", "left").selectExpr(
        "file_name",
        f"'{kind}' AS kind",
        "if(reason IS NULL, 'loaded', 'refused') AS outcome",
        "if(reason IS NULL, coalesce(stored_rows, 0), 0) AS stored_rows",
        "reason",
    )
    return progress_table.replace(audit_log, tag=waiting.fingerprint)


def load_all(
    spark: SparkSession,
    waiting: Mapping[str, PendingDelivery],
    target: str,
    unsupported_files: DataFrame | None = None,
) -> DataFrame:
    """Load each delivery kind into its table, and write a combined file audit log to ``deliveries``.

    A rerun skips kinds that are already loaded and unchanged. ``unsupported_files`` holds the ``file_name``
    and ``kind`` of files that have no loader; they are recorded as rejected.
    """
    audit_logs = side_by_side(
        spark,
        *(partial(_load_if_changed, spark, target, *item) for item in waiting.items()),
    )
    if unsupported_files is not None:
        audit_logs.append(
            unsupported_files.selectExpr(
                "file_name", "kind", "'refused'", "0L", f"'{NO_LOADER_REASON}'"
            )
        )
    return StoredTable(spark, f"{target}/deliveries").replace(
        reduce(DataFrame.union, audit_logs)
    )


def load_folders(
    spark: SparkSession, folders: Mapping[str, str], target: str
) -> DataFrame:
    """Run ``load_all`` with one source folder per delivery kind."""
    pending_deliveries = {
        kind: PendingDelivery(
            folder_fingerprint(spark, folder), partial(read_folder, spark, kind, folder)
        )
        for kind, folder in folders.items()
    }
    return load_all(spark, pending_deliveries, target)


def load_subfolders(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load each subfolder of ``folder`` whose name matches a delivery kind."""
    kinds = [name for name in Folder(spark, folder).names() if name in TABLES]
    if not kinds:
        raise FileNotFoundError(
            f"{folder} has none of the subfolders {', '.join(TABLES)}"
        )
    return load_folders(spark, {kind: f"{folder}/{kind}" for kind in kinds}, target)
