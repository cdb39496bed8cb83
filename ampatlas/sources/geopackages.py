"""Read municipal boundary and land cover polygon layers from GeoPackage files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ampatlas.schemas import COVER_CLASSES
from ampatlas.sources.deliveries import (
    Delivery,
    drop_failed_files,
    shape_in_metres,
    unpack,
)
from ampatlas.sources.geopackage_source import GeoPackageSource, read_layer
from ampatlas.sources.mounted import mounted_path
from ampatlas.sources.tables import extension_glob, read_files

LAND_COVER_LAYER = "COS2018v2"

# Target column -> (lowercase source field, data type).
_BOUNDARY_FIELDS = {
    "dtmn": ("dtmn", "string"),
    "municipio": ("municipio", "string"),
    "distrito": ("distrito_ilha", "string"),
    "nuts_3": ("nuts3", "string"),
    "nuts_2": ("nuts2", "string"),
    "nuts_1": ("nuts1", "string"),
    "area_ha": ("area_ha", "double"),
    "perimetro_km": ("perimetro_km", "int"),
    "n_freguesias": ("n_freguesias", "int"),
}
_LAND_COVER_FIELDS = {
    "cos_fid": ("id", "bigint"),
    **{name: (name, "string") for name in COVER_CLASSES},
    "area_ha": ("area_ha", "double"),
}


def _unpack_folder(spark: SparkSession, folder: str, layer: str | None) -> DataFrame:
    """Read files in place by id range if the folder is mounted; otherwise fetch each whole file in a single task."""
    if path := mounted_path(spark, folder):
        return GeoPackageSource.load(spark, path, **({"layer": layer} if layer else {}))
    return unpack(
        read_files(spark, folder, extension_glob("gpkg")), partial(read_layer, layer)
    )


def _to_typed_delivery(
    unpacked: DataFrame, field_map: dict[str, tuple[str, str]]
) -> Delivery:
    records, file_audit = drop_failed_files(unpacked)
    columns = (
        f"try_cast(fields['{field}'] AS {data_type}) AS {name}"
        for name, (field, data_type) in field_map.items()
    )
    rows = records.selectExpr(
        "file_name", "record_no AS fid", *columns, f"{shape_in_metres()} AS geom"
    )
    return Delivery(rows, file_audit)


def read_boundaries(files: DataFrame, layer: str | None = None) -> Delivery:
    """Read boundaries into the municipalities table columns, plus ``file_name`` and the feature's ``fid``."""
    return _to_typed_delivery(
        unpack(files, partial(read_layer, layer)), _BOUNDARY_FIELDS
    )


def read_boundary_folder(
    spark: SparkSession, folder: str, layer: str | None = None
) -> Delivery:
    """Like ``read_boundaries``, but read the files from a folder."""
    return _to_typed_delivery(_unpack_folder(spark, folder, layer), _BOUNDARY_FIELDS)


def read_land_cover(files: DataFrame, layer: str = LAND_COVER_LAYER) -> Delivery:
    """Read the land cover table columns except ``cover_id``, plus ``file_name`` and the feature's ``fid``."""
    return _to_typed_delivery(
        unpack(files, partial(read_layer, layer)), _LAND_COVER_FIELDS
    )


def read_land_cover_folder(
    spark: SparkSession, folder: str, layer: str = LAND_COVER_LAYER
) -> Delivery:
    """Like ``read_land_cover``, but read the files from a folder."""
    return _to_typed_delivery(_unpack_folder(spark, folder, layer), _LAND_COVER_FIELDS)
