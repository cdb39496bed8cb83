"""The national map projection, EPSG:3763, for columns and for arrays of points.

Implements Transverse Mercator with the sixth-order Krueger series from Karney (2011), "Transverse Mercator with
an accuracy of a few nanometers". A conversion is a list of steps that each transform the intermediate
struct ``p``, so no term is computed twice.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame

from ampatlas.functions.numbers import double

SRID = 3763
DEGREE_SRIDS = (4326, 4258)

# GRS80 ellipsoid and grid origin. The grid has scale factor 1 and no false easting or northing.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257222101
ORIGIN_LATITUDE = 39.66825833333333
ORIGIN_LONGITUDE = -8.133108333333334

# Series coefficients. Row j multiplies the powers of the third flattening, starting at power j.
_SPHERE_TO_GRID = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288, 7891 / 37800),
    (13 / 48, -3 / 5, 557 / 1440, 281 / 630, -1983433 / 1935360),
    (61 / 240, -103 / 140, 15061 / 26880, 167603 / 181440),
    (49561 / 161280, -179 / 168, 6601661 / 7257600),
    (34729 / 80640, -3418889 / 1995840),
    (212378941 / 319334400,),
)
_GRID_TO_SPHERE = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360, 81 / 512, -96199 / 604800),
    (-1 / 48, -1 / 15, 437 / 1440, -46 / 105, 1118711 / 3870720),
    (-17 / 480, 37 / 840, 209 / 4480, -5569 / 90720),
    (-4397 / 161280, 11 / 504, 830251 / 7257600),
    (-4583 / 161280, 108847 / 3991680),
    (-20648693 / 638668800,),
)
_CONFORMAL_TO_LATITUDE = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45, -2854 / 675),
    (7 / 3, -8 / 5, -227 / 45, 2704 / 315, 2323 / 945),
    (56 / 15, -136 / 35, -1262 / 105, 73814 / 2835),
    (4279 / 630, -332 / 35, -399572 / 14175),
    (4174 / 315, -144838 / 6237),
    (601676 / 22275,),
)

_N = FLATTENING / (2 - FLATTENING)
_ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
_RADIUS = SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64 + _N**6 / 256)


def _harmonics(coefficients) -> list[tuple[int, float]]:
    """Return the frequency and amplitude of each term of a series."""
    return [
        (2 * j, sum(c * _N**power for power, c in enumerate(row, j)))
        for j, row in enumerate(coefficients, 1)
    ]


def _origin_northing() -> float:
    sin_lat = math.sin(math.radians(ORIGIN_LATITUDE))
    xi = math.atan(
        math.sinh(
            math.atanh(sin_lat) - _ECCENTRICITY * math.atanh(_ECCENTRICITY * sin_lat)
        )
    )
    return _RADIUS * (
        xi + sum(a * math.sin(m * xi) for m, a in _harmonics(_SPHERE_TO_GRID))
    )


def _apply_series(coefficients) -> tuple[str, str]:
    """Apply a series to the point ``p`` and return its north (xi) and east (eta) angles."""
    terms = _harmonics(coefficients)
    north = " + ".join(
        f"{double(a)} * sin({m}D * p.xi) * cosh({m}D * p.eta)" for m, a in terms
    )
    east = " + ".join(
        f"{double(a)} * cos({m}D * p.xi) * sinh({m}D * p.eta)" for m, a in terms
    )
    return f"(p.xi + ({north}))", f"(p.eta + ({east}))"


def _struct(**fields: str) -> str:
    return f"named_struct({', '.join(f'{name!r}, {value}' for name, value in fields.items())})"


def is_projectable(longitude: str, latitude: str) -> str:
    """Check whether coordinates in degrees are close enough to the central meridian to be projected."""
    return f"(abs({latitude}) <= 90 AND abs({longitude}) <= 50)"


def _forward_steps() -> list[str]:
    """Build the steps that project longitude ``x`` and latitude ``y`` to metres. Out-of-range points get nulls."""
    e, radius = double(_ECCENTRICITY), double(_RADIUS)
    north, east = _apply_series(_SPHERE_TO_GRID)
    return [
        _struct(
            lon=f"radians(p.x - {double(ORIGIN_LONGITUDE)})",
            lat=f"if({is_projectable('p.x', 'p.y')}, radians(p.y), NULL)",
            shift=f"{e} * atanh({e} * sin(radians(p.y)))",
        ),
        _struct(
            lon="p.lon", tau="tan(p.lat) * cosh(p.shift) - sinh(p.shift) / cos(p.lat)"
        ),
        _struct(
            xi="atan2(p.tau, cos(p.lon))",
            eta="atanh(sin(p.lon) / sqrt(1 + p.tau * p.tau))",
        ),
        _struct(
            x=f"{radius} * {east}",
            y=f"{radius} * {north} - {double(_origin_northing())}",
        ),
    ]


def _inverse_steps() -> list[str]:
    north, east = _apply_series(_GRID_TO_SPHERE)
    correction = " + ".join(
        f"{double(a)} * sin({m}D * p.chi)"
        for m, a in _harmonics(_CONFORMAL_TO_LATITUDE)
    )
    return [
        _struct(
            xi=f"(p.y + {double(_origin_northing())}) / {double(_RADIUS)}",
            eta=f"p.x / {double(_RADIUS)}",
        ),
        _struct(xi=north, eta=east),
        _struct(
            lon="atan2(sinh(p.eta), cos(p.xi))",
            chi="atan2(sin(p.xi), hypot(sinh(p.eta), cos(p.xi)))",
        ),
        _struct(
            longitude=f"degrees(p.lon) + {double(ORIGIN_LONGITUDE)}",
            latitude=f"degrees(p.chi + ({correction}))",
        ),
    ]


def _add_transformed_point(
    df: DataFrame, x: str, y: str, steps: list[str]
) -> DataFrame:
    """Apply each step as a single-row ``explode``, which stays in codegen and stops filters from inlining it."""
    df = df.selectExpr("*", f"{_struct(x=x, y=y)} AS p")
    for step in steps:
        df = df.selectExpr("* EXCEPT (p)", f"explode(array({step})) AS p")
    return df.selectExpr("* EXCEPT (p)", "p.*")


def project_points(
    df: DataFrame, longitude: str = "longitude", latitude: str = "latitude"
) -> DataFrame:
    """Add ``x`` and ``y`` in metres; both are null if either coordinate is missing or out of range."""
    return _add_transformed_point(df, longitude, latitude, _forward_steps())


def unproject_points(df: DataFrame) -> DataFrame:
    """Add ``longitude`` and ``latitude`` columns computed from ``x`` and ``y``."""
    return _add_transformed_point(df, "x", "y", _inverse_steps())


def _transform_points(path: str, steps: list[str]) -> str:
    return reduce(lambda points, step: f"transform({points}, p -> {step})", steps, path)


def project_path(path: str) -> str:
    """Project an array of points whose ``x`` and ``y`` are longitude and latitude."""
    return _transform_points(path, _forward_steps())


def unproject_path(path: str) -> str:
    """Convert an array of projected points to ``longitude`` and ``latitude``."""
    return _transform_points(path, _inverse_steps())


def reproject(path: str, srid: str) -> str:
    """Project an array of points to metres if the ``srid`` column is in ``DEGREE_SRIDS``; otherwise keep it as is."""
    return f"if({srid} IN {DEGREE_SRIDS}, {project_path(path)}, {path})"
