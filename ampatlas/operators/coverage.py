"""Charging supply per municipality, relative to population and road length."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from ampatlas.functions.labels import MAIN_ROADS
from ampatlas.functions.numbers import ratio
from ampatlas.operators.ranking import top_n_per_group
from ampatlas.operators.scope import filter_mainland
from ampatlas.operators.spatial import reach
from ampatlas.operators.spatial.clipping import clip_lines, length_by_polygon
from ampatlas.operators.summaries import aggregate
from ampatlas.operators.supply import summarise_supply
from ampatlas.operators.territory import PLACE_COLUMNS

AGE_SHARES = {
    "share_15_24": "hab_total_hm_15_24",
    "share_25_64": "hab_total_hm_25_64",
    "share_65_plus": "hab_total_hm_mais_64",
}

# Maps each supply measure to the prefix of its rate columns.
_SUPPLY_COLUMNS = {
    "stations": "stations",
    "evses": "evses",
    "connectors": "connectors",
    "total_kw": "kw",
}

# Road classes by category or number; they may overlap.
_ROAD_CLASSES = {
    "motorway_km": "category ILIKE ANY ('%autoestrada%', '%auto-estrada%') OR road_number ILIKE 'A%'",
    "ip_km": "road_number ILIKE 'IP%'",
    "ic_km": "road_number ILIKE 'IC%'",
}


def with_municipality_code(census: DataFrame) -> DataFrame:
    """Add ``municipality_code``, zero-padded to four digits. Longer codes identify parishes and are not truncated."""
    code_col = "codigo_local_residencia"
    return census.selectExpr(
        "*",
        f"lpad({code_col}, greatest(length({code_col}), 4), '0') AS municipality_code",
    )


def municipal_demographics(boundaries: DataFrame, census: DataFrame) -> DataFrame:
    """Compute each mainland municipality's population, density and age structure from its first census row."""
    deduplicated_census = top_n_per_group(
        with_municipality_code(census), ["municipality_code"], ["census_id"]
    )
    return (
        filter_mainland(boundaries)
        .join(deduplicated_census, "municipality_code", "left")
        .selectExpr(
            *PLACE_COLUMNS,
            "double(area_ha / 100) AS area_km2",
            "hab_total_hm AS population",
            "hab_total_h AS men",
            "hab_total_m AS women",
            f"{ratio('hab_total_hm', 'area_ha')} AS people_per_ha",
            f"{ratio('hab_total_hm', 'area_ha / 100')} AS people_per_km2",
            *(
                f"{ratio(age_col, 'hab_total_hm')} AS {name}"
                for name, age_col in AGE_SHARES.items()
            ),
        )
    )


def _with_supply(municipalities: DataFrame, supply: DataFrame) -> DataFrame:
    supply_totals = supply.selectExpr("municipality_code", *_SUPPLY_COLUMNS)
    return municipalities.join(supply_totals, "municipality_code", "left").fillna(
        0, list(_SUPPLY_COLUMNS)
    )


def _compute_per_capita_supply(
    demographics: DataFrame, supply: DataFrame, *extra_cols: str
) -> DataFrame:
    rate_exprs = (
        f"{ratio(measure, 'population', scale)} AS {prefix}_per_{suffix}"
        for measure, prefix in _SUPPLY_COLUMNS.items()
        for suffix, scale in (("1k", 1_000), ("10k", 10_000))
    )
    joined = _with_supply(demographics, supply)
    return joined.selectExpr(
        *PLACE_COLUMNS,
        "population",
        "people_per_km2",
        *extra_cols,
        *_SUPPLY_COLUMNS,
        *rate_exprs,
    )


def population_coverage(
    demographics: DataFrame, municipal_supply: DataFrame
) -> DataFrame:
    """Compute supply per 1,000 and 10,000 residents. A station spanning a boundary counts in both municipalities."""
    return _compute_per_capita_supply(demographics, municipal_supply)


def municipal_context(demographics: DataFrame, station_supply: DataFrame) -> DataFrame:
    """Compute the ``population_coverage`` measures plus age shares, counting each station in only one municipality."""
    return _compute_per_capita_supply(
        demographics,
        summarise_supply(station_supply, ["municipality_code"]),
        *AGE_SHARES,
    )


def road_length_by_municipality(boundaries: DataFrame, roads: DataFrame) -> DataFrame:
    """Compute kilometres of road per mainland municipality: in total, by class and per square kilometre."""
    mainland = filter_mainland(boundaries)
    lengths = length_by_polygon(roads, "road_id", mainland, "municipality_code")
    totals = aggregate(
        lengths.join(roads.selectExpr("road_id", "road_number", "category"), "road_id"),
        ["municipality_code"],
        road_km="sum(length_m) / 1000",
        **{
            name: f"sum(length_m) FILTER (WHERE {condition}) / 1000"
            for name, condition in _ROAD_CLASSES.items()
        },
    )
    return (
        mainland.join(totals, "municipality_code", "left")
        .selectExpr(
            *PLACE_COLUMNS,
            "road_km",
            *_ROAD_CLASSES,
            f"{ratio('road_km', 'area_ha / 100')} AS km_per_km2",
        )
        .fillna(0.0, list(_ROAD_CLASSES))
    )


def road_coverage(road_lengths: DataFrame, municipal_supply: DataFrame) -> DataFrame:
    """Compute supply per kilometre of road."""
    rate_exprs = (
        f"{ratio(name, 'road_km')} AS {_SUPPLY_COLUMNS[name]}_per_km"
        for name in ("stations", "evses", "total_kw")
    )
    return _with_supply(road_lengths, municipal_supply).selectExpr(
        *PLACE_COLUMNS, *_SUPPLY_COLUMNS, "road_km", *_ROAD_CLASSES, *rate_exprs
    )


def find_road_charging_gaps(
    roads: DataFrame, station_supply: DataFrame, radius_m: float
) -> DataFrame:
    """Return each road's count, total length and maximum length of gaps with no fast station within ``radius_m``."""
    segments = reach.measure_segments(roads, "road_id")
    lengths = aggregate(segments, ["road_id"], length_m="sum(length)")
    gap_aggs = {
        "gaps": "count(*)",
        "unserved_m": "sum(to_m - from_m)",
        "longest_gap_m": "max(to_m - from_m)",
    }
    gaps = reach.find_coverage_gaps(
        segments, "road_id", station_supply.filter("has_fast = 1"), radius_m
    )
    road_stats = lengths.join(
        aggregate(gaps, ["road_id"], **gap_aggs), "road_id", "left"
    )
    road_attributes = roads.select("road_id", "road_number", "category")
    return road_attributes.join(road_stats, "road_id", "left").fillna(
        0, ["length_m", *gap_aggs]
    )


def find_coverage_extremes(
    by_population: DataFrame, by_road: DataFrame, count: int = 20
) -> DataFrame:
    """Return the top and bottom ``count`` municipalities by stations per resident."""
    valid_rates = by_population.filter("stations_per_10k IS NOT NULL")
    candidates = valid_rates.selectExpr("*", "explode(array('best', 'worst')) AS side")
    order_by = [
        expr("if(side = 'best', -stations_per_10k, stations_per_10k)"),
        "municipality_code",
    ]
    return (
        top_n_per_group(candidates, ["side"], order_by, count)
        .join(
            by_road.selectExpr("municipality_code", "stations_per_km"),
            "municipality_code",
            "left",
        )
        .selectExpr(
            "side",
            "rank AS coverage_rank",
            *PLACE_COLUMNS,
            "stations",
            "stations_per_10k",
            "evses_per_10k",
            "kw_per_10k",
            "stations_per_km",
        )
    )


def clip_roads(roads: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Clip roads to the given municipalities and flag the main roads."""
    clipped = clip_lines(roads, "road_id", municipalities, "municipality_code").filter(
        "length_m > 1e-6"
    )
    is_main = coalesce(col("category").isin(list(MAIN_ROADS)), lit(False)).alias(
        "is_main"
    )
    enriched = clipped.join(roads.drop("geom"), "road_id")
    return enriched.select(
        "road_id", "road_number", "category", is_main, "length_m", "geom"
    )
