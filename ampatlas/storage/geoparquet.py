"""Read and write map layers as GeoParquet 1.1, for use in GIS tools.

Spark's Parquet writer cannot add ``geo`` metadata to the file footer, so each task writes its file with Arrow.
Features are first sorted along a Hilbert curve, giving each file and row group a small extent. Bounding box queries
can then prune files using the extents in the table's commit, and row groups using Parquet statistics.
"""

import io
import json
import string
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct

from ampatlas.functions import projection, wkb
from ampatlas.functions.geometry import hilbert_index
from ampatlas.functions.numbers import double
from ampatlas.schemas import POLYGONS
from ampatlas.storage.scratch import stage
from ampatlas.storage.store import StoredTable

_DECODED_SCHEMA = f"struct<srid: int, geometry_type: string, shape: {POLYGONS}>"
_FLAT_SHAPE = pa.list_(pa.list_(pa.list_(pa.float64())))


class Box(NamedTuple):
    """A bounding box in metres, with inclusive bounds."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    def meets(self, other: "Box") -> bool:
        disjoint = (
            self.xmax < other.xmin
            or other.xmax < self.xmin
            or self.ymax < other.ymin
            or other.ymax < self.ymin
        )
        return not disjoint


def _epsg(name: str, code: int, **properties) -> dict:
    return {"name": name, **properties, "id": {"authority": "EPSG", "code": code}}


def _axes(subtype: str, unit: str, *axes: tuple[str, str, str]) -> dict:
    keys = ("name", "abbreviation", "direction", "unit")
    return {
        "subtype": subtype,
        "axis": [dict(zip(keys, (*axis, unit), strict=True)) for axis in axes],
    }


# PROJJSON definition of the national grid, using names and codes from the EPSG registry.
_CRS = _epsg(
    "ETRS89 / Portugal TM06",
    projection.SRID,
    type="ProjectedCRS",
    base_crs=_epsg(
        "ETRS89",
        4258,
        datum={
            "type": "GeodeticReferenceFrame",
            "name": "European Terrestrial Reference System 1989",
            "ellipsoid": {
                "name": "GRS 1980",
                "semi_major_axis": projection.SEMI_MAJOR_AXIS,
                "inverse_flattening": 1 / projection.FLATTENING,
            },
        },
        coordinate_system=_axes(
            "ellipsoidal",
            "degree",
            ("Geodetic latitude", "Lat", "north"),
            ("Geodetic longitude", "Lon", "east"),
        ),
    ),
    conversion={
        "name": "Portugal TM06",
        "method": _epsg("Transverse Mercator", 9807),
        "parameters": [
            _epsg(
                "Latitude of natural origin",
                8801,
                value=projection.ORIGIN_LATITUDE,
                unit="degree",
            ),
            _epsg(
                "Longitude of natural origin",
                8802,
                value=projection.ORIGIN_LONGITUDE,
                unit="degree",
            ),
            _epsg("Scale factor at natural origin", 8805, value=1, unit="unity"),
            _epsg("False easting", 8806, value=0, unit="metre"),
            _epsg("False northing", 8807, value=0, unit="metre"),
        ],
    },
    coordinate_system=_axes(
        "Cartesian", "metre", ("Easting", "X", "east"), ("Northing", "Y", "north")
    ),
)


def _build_geo_metadata(depth: int, extent: list[float] | None) -> dict[str, str]:
    column_metadata = {
        "encoding": "WKB",
        "geometry_types": [wkb.LEVELS[depth][-1]],
        "crs": _CRS,
        "covering": {"bbox": {bound: ["bbox", bound] for bound in Box._fields}},
    }
    columns = {"geometry": column_metadata | ({"bbox": extent} if extent else {})}
    return {
        "geo": json.dumps(
            {"version": "1.1.0", "primary_column": "geometry", "columns": columns}
        )
    }


def _write_file(
    batches: Iterator[pa.RecordBatch], folder_uri: str, depth: int
) -> Iterator[pa.RecordBatch]:
    """Write a task's features to a hidden file, skipping null rows. Yield the file's final name and extent."""

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = pa.RecordBatch.from_struct_array(batch["feature"].drop_null())
        return features.drop_columns("geom").append_column(
            "geometry", wkb.encode(features["geom"], depth)
        )

    encoded_batches = map(encode_batch, batches)
    if (first_batch := next(encoded_batches, None)) is None:
        return
    (fs, path), name, batch_extents = (
        FileSystem.from_uri(folder_uri),
        f"part-{uuid4().hex}.parquet",
        [],
    )
    with pq.ParquetWriter(
        f"{path}/_{name}",
        first_batch.schema,
        fs,
        compression="zstd",
        store_schema=False,
    ) as writer:
        for encoded_batch in filter(len, chain([first_batch], encoded_batches)):
            writer.write_batch(encoded_batch)
            if len(boxes := encoded_batch["bbox"].drop_null()):
                batch_extents.append(
                    [
                        getattr(pc, bound[1:])(boxes.field(bound)).as_py()
                        for bound in Box._fields
                    ]
                )
        extent = [
            agg(values)
            for agg, values in zip((min, min, max, max), zip(*batch_extents))
        ] or None
        writer.add_key_value_metadata(_build_geo_metadata(depth, extent))
    yield pa.record_batch(
        {"name": [name], "extent": pa.array([extent], pa.list_(pa.float64()))}
    )


def _read_declared_srid(file: str) -> int | None:
    fs, path = FileSystem.from_uri(quote(file, safe=string.punctuation))
    geo_metadata = json.loads(pq.read_metadata(path, filesystem=fs).metadata[b"geo"])
    return geo_metadata["columns"][geo_metadata["primary_column"]]["crs"]["id"]["code"]


def _as_points(coords: pa.ListArray) -> pa.ListArray:
    """Convert the innermost lists of interleaved x, y coordinates to lists of point structs."""
    if pa.types.is_list(coords.type.value_type):
        return pa.ListArray.from_arrays(
            coords.offsets, _as_points(coords.values), mask=coords.is_null()
        )
    points = pa.StructArray.from_arrays(
        list(coords.values.to_numpy().reshape(-1, 2).T), ["x", "y"]
    )
    return pa.ListArray.from_arrays(np.asarray(coords.offsets) // 2, points)


def _decode_geometries(geometries: pa.Array, files: pa.Array) -> pa.Array:
    decoded = [
        wkb.read(io.BytesIO(data)) if data else (None, None)
        for data in geometries.to_pylist()
    ]
    geom_types = pa.array([t for t, _ in decoded], pa.string())
    shapes = pa.array([s for _, s in decoded], _FLAT_SHAPE)
    files = files.dictionary_encode()
    srids = pa.array(
        map(_read_declared_srid, files.dictionary.to_pylist()), pa.int32()
    ).take(files.indices)
    return pa.StructArray.from_arrays(
        [srids, geom_types, _as_points(shapes)], ["srid", "geometry_type", "shape"]
    )


class GeoLayer(StoredTable):
    """A stored table of features whose ``geom`` is a point, lines or polygons in EPSG:3763, or null.

    ``replace`` stores ``geom`` as ``geometry`` and ``bbox`` alongside the other columns. ``geom`` must not contain
    nested nulls. The folder may be on any file system accessible to both Spark and Arrow.
    """

    def _save(self, df: DataFrame, subfolder: str) -> dict:
        depth = df.schema["geom"].dataType.simpleString().count("array")
        vertices = {0: "array(geom)", 2: "flatten(geom)", 3: "flatten(flatten(geom))"}[
            depth
        ]
        bounds = ", ".join(
            f"array_{bound[1:]}(_vertices.{bound[0]}) AS {bound}"
            for bound in Box._fields
        )
        feature = struct(
            *df.columns, expr(f"if(geom IS NULL, NULL, ({bounds}))").alias("bbox")
        ).alias("feature")
        centre = (
            f"(feature.bbox.{axis}min + feature.bbox.{axis}max) / 2 AS {axis}"
            for axis in "xy"
        )
        indexed_df = (
            df.withColumn("_vertices", expr(vertices))
            .select(feature)
            .selectExpr("*", *centre)
        )
        # Stage first, as range partitioning rereads the rows to sample them. The null row ensures that even an empty
        # layer produces a file.
        indexed_df = stage(
            indexed_df.selectExpr("feature", f"{hilbert_index()} AS place")
        )
        sorted_df = (
            indexed_df.union(self.spark.sql("SELECT NULL, NULL"))
            .orderBy("place")
            .select("feature")
        )

        target = f"{self._folder.uri}/{subfolder}"
        self._folder.create(subfolder)
        files_df = sorted_df.mapInArrow(
            lambda it: _write_file(it, target, depth),
            "name string, extent array<double>",
        )
        # Only successful task attempts report their files, so orphaned files from lost executors stay hidden.
        extents = dict(files_df.collect())
        for name in extents:
            self._folder.move(f"{subfolder}/_{name}", f"{subfolder}/{name}")
        return {"extents": extents, "depth": depth}

    def _scan(self, entries: list[str], schema, subfolder: str = "") -> DataFrame:
        attributes = (
            f"`{field.name}` {field.dataType.simpleString()}"
            for field in schema
            if field.name != "geom"
        )
        bbox_ddl = (
            f"bbox struct<{', '.join(f'{bound}: double' for bound in Box._fields)}>"
        )
        return super()._scan(
            entries, ", ".join([*attributes, bbox_ddl, "geometry binary"]), subfolder
        )

    def features(self, box: Box | None = None) -> DataFrame:
        """Return all features, or those whose bounding box intersects ``box``, with ``geom`` decoded.

        Each row also includes the ``geometry_type`` from its WKB and the ``srid`` from its file's metadata.
        """
        stored_df, commit = self.read(), self._last_commit()
        if box is not None:
            matching_files = [
                name
                for name, extent in commit["extents"].items()
                if extent and box.meets(Box(*extent))
            ]
            xmin, ymin, xmax, ymax = map(double, box)
            predicate = f"bbox.xmax >= {xmin} AND bbox.xmin <= {xmax} AND bbox.ymax >= {ymin} AND bbox.ymin <= {ymax}"
            stored_df = (
                super()
                ._scan(matching_files or commit["entries"][:1], stored_df.schema)
                .filter(predicate)
            )
        decoded = arrow_udf(_decode_geometries, _DECODED_SCHEMA)(
            "geometry", "_metadata.file_path"
        )
        geom_expr = f"decoded.shape{'[0]' * (3 - commit['depth'])} AS geom"
        columns = (
            *(f"`{name}`" for name in stored_df.columns),
            "decoded.srid",
            "decoded.geometry_type",
            geom_expr,
        )
        return stored_df.withColumn("decoded", decoded).selectExpr(*columns)
