"""Jobs that load pending deliveries from the file tables. See ``ingest`` for loading from directories."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from ampatlas.functions.geometry import bounding_box, path_length
from ampatlas.functions.labels import recode
from ampatlas.operators.joins import flag_members
from ampatlas.operators.summaries import aggregate
from ampatlas.operators.territory import TERRITORY_COLUMNS, boundaries
from ampatlas.plans import ingest
from ampatlas.plans.study import Study
from ampatlas.schemas import CENSUS_COUNTS, COVER_CLASSES, SESSION_AMOUNTS
from ampatlas.sources.deliveries import Delivery
from ampatlas.sources.tables import table_fingerprint

# Source file table for each delivery kind. All other kinds are read from map_files.
_FILE_TABLES = {
    "sessions": "session_files",
    "registry": "registry_files",
    "census": "census_files",
}


def read_waiting(study: Study, kind: str) -> Delivery:
    """Read pending deliveries of the given kind from their file table."""
    if kind in _FILE_TABLES:
        return ingest.READERS[kind](study.table(_FILE_TABLES[kind]))
    return ingest.READERS[kind](
        study.table("map_files").filter(col("layer_kind") == kind)
    )


def _load(study: Study, kind: str) -> DataFrame:
    return ingest.store_delivery(
        read_waiting(study, kind), study.output_dir, ingest.TABLES[kind]
    )


def _describe_polygons(features: DataFrame, *columns: str) -> DataFrame:
    return features.selectExpr("*", "flatten(flatten(geom)) AS points").selectExpr(
        "file_name",
        "fid",
        *columns,
        "array_size(geom) AS polygons",
        "array_size(flatten(geom)) AS rings",
        "array_size(points) AS vertices",
        *bounding_box("points"),
    )


def load_session_files(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load charge record CSV files by source month. Invalid files are rejected in full."""
    study = Study(spark, data_dir, **options)
    ingest.store_session_months(read_waiting(study, "sessions"), study.output_dir)
    return (
        ingest.raw_sessions_table(spark, study.output_dir)
        .read()
        .selectExpr(
            "file_name",
            "source_month",
            "cdr_id",
            "id_charging_station AS station_id",
            "evse_id",
            "connector_id",
            "party_id",
            "token_uid",
            "nivel_tensao_transacao",
            "start_date_time",
            "start_date",
            "start_clock",
            "end_date_time",
            "dt_crtd",
            "dt_last_updt",
            *SESSION_AMOUNTS,
        )
    )


def load_registry_workbooks(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load station, charge point and connector rows from workbooks, casting power and projecting coordinates."""
    return _load(Study(spark, data_dir, **options), "registry").selectExpr(
        "file_name",
        "sheet_row",
        "id_charging_station AS station_id",
        "evse_uid",
        "evse_id",
        "connector_uid",
        "station_name",
        "address",
        "city",
        "parking_type",
        "facility",
        "power_type",
        "publish",
        "max_voltage",
        "max_amperage",
        "max_electric_power",
        "latitude",
        "longitude",
        "x",
        "y",
    )


def load_census_files(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load population counts by place, sex and age band from census extracts."""
    age_bands = ("", "_15_24", "_25_64", "_65_plus")
    aliases = (
        f"{group}{band}"
        for group in ("population", "men", "women")
        for band in age_bands
    )
    return _load(Study(spark, data_dir, **options), "census").selectExpr(
        "file_name",
        "codigo_local_residencia AS place_code",
        "local_de_residencia AS place_name",
        *(f"{column} AS {alias}" for column, alias in zip(CENSUS_COUNTS, aliases)),
    )


def load_boundary_files(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load municipal boundaries from GeoPackage files and summarise each geometry."""
    loaded = _load(Study(spark, data_dir, **options), "boundaries")
    size_columns = (
        "area_ha",
        "perimetro_km AS perimeter_km",
        "n_freguesias AS parishes",
    )
    return _describe_polygons(boundaries(loaded), *TERRITORY_COLUMNS, *size_columns)


def load_land_cover_files(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load the land cover layer from GeoPackage files and summarise each geometry."""
    loaded = _load(Study(spark, data_dir, **options), "land_cover")
    return _describe_polygons(
        loaded.withColumnsRenamed(COVER_CLASSES),
        "cos_fid",
        *COVER_CLASSES.values(),
        "area_ha",
    )


def load_road_files(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Load road network lines from Shapefiles and summarise each geometry."""
    loaded = _load(Study(spark, data_dir, **options), "roads")
    length_expr = f"aggregate(geom, 0D, (metres, line) -> metres + {path_length('line')}) AS length_m"
    return loaded.selectExpr("*", "flatten(geom) AS points").selectExpr(
        "file_name",
        "record_no",
        "road_number",
        "categoria AS category",
        "distrito AS district",
        "road_1",
        "road_2",
        "road_3",
        "road_4",
        "estado AS road_state",
        "gestao AS road_operator",
        "n_vias AS lanes",
        "size(geom) AS line_count",
        "size(points) AS vertices",
        length_expr,
        *bounding_box("points"),
    )


def load_all_deliveries(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Build all six input tables from the delivered files in one resumable run and return each file's load status."""
    study = Study(spark, data_dir, **options)
    sources = {kind: _FILE_TABLES.get(kind, "map_files") for kind in ingest.TABLES}
    fingerprints = {
        table: table_fingerprint(spark, data_dir, table)
        for table in set(sources.values())
    }
    pending = {
        kind: ingest.PendingDelivery(
            fingerprints[sources[kind]], partial(read_waiting, study, kind)
        )
        for kind in sources
    }
    map_files = study.table("map_files").selectExpr("file_name", "layer_kind AS kind")
    unsupported_files = map_files.filter(
        f"(kind IN {tuple(kind for kind in sources if kind not in _FILE_TABLES)}) IS NOT TRUE"
    )

    load_report = ingest.load_all(spark, pending, study.output_dir, unsupported_files)
    source_table = when(
        col("reason") == ingest.NO_LOADER_REASON, "map_files"
    ).otherwise(recode("kind", sources))
    return load_report.select(
        source_table.alias("source_table"),
        "file_name",
        "kind",
        "outcome",
        "stored_rows",
    )


def reload_session_months(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Add or overwrite delivered months in the raw and cleaned session tables and report every month's outcome."""
    study = Study(spark, data_dir, **options)
    target = study.output_dir
    history = study.table("charge_sessions")
    reloaded_months = ingest.reload_months(
        history, read_waiting(study, "sessions"), target, study.settings
    )
    raw_table = ingest.raw_sessions_table(spark, target)
    cleaned = ingest.cleaned_sessions_table(spark, target).read()

    month_key = ["source_month"]
    is_reloaded = col("source_month").isin(reloaded_months)
    outcome = when(
        is_reloaded, expr("if(records_before = 0, 'added', 'replaced')")
    ).otherwise("kept")
    return (
        aggregate(
            raw_table.read(),
            month_key,
            records_after="count(*)",
            metered_kwh="double(sum(energia_total_periodo))",
        )
        .join(
            aggregate(history, month_key, records_before="count(*)"), month_key, "left"
        )
        .join(
            aggregate(cleaned, month_key, kept_sessions="count(*)"), month_key, "left"
        )
        .fillna(0, ["records_before", "kept_sessions"])
        .withColumn("outcome", outcome)
        .select(
            *month_key,
            "outcome",
            "records_before",
            "records_after",
            "kept_sessions",
            "metered_kwh",
        )
    )


def refresh_registry(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Upsert the delivered workbooks into a stored copy of the registry and report every station's outcome."""
    study = Study(spark, data_dir, **options)
    original_registry = study.table("asset_registry")
    stations = aggregate(
        ingest.refresh_stations(
            original_registry, read_waiting(study, "registry"), study.output_dir
        ),
        ["id_charging_station"],
        file_name="max(file_name)",
        asset_rows="count(*)",
        connectors="count(DISTINCT connector_uid)",
        total_watts="sum(max_electric_power)",
    )
    outcome_expr = "CASE WHEN file_name IS NULL THEN 'kept' WHEN known THEN 'replaced' ELSE 'inserted' END AS outcome"
    return flag_members(
        stations, original_registry, "id_charging_station", "known"
    ).selectExpr(
        "id_charging_station AS station_id",
        outcome_expr,
        "file_name",
        "asset_rows",
        "connectors",
        "total_watts",
    )
