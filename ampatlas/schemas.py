"""Schema definitions for the input tables. Geometries are in EPSG:3763 metres."""

POINT = "struct<x: double, y: double>"
LINES = f"array<array<{POINT}>>"
POLYGONS = f"array<array<array<{POINT}>>>"
AMOUNT = "decimal(21,15)"

SESSION_TIMES = ("start_date_time", "end_date_time", "dt_crtd", "dt_last_updt")
TARIFFS = (
    "energia_fora_vazio",
    "energia_ponta",
    "energia_cheias",
    "energia_vazio",
    "energia_vazio_normal",
    "energia_super_vazio",
)
SESSION_AMOUNTS = (
    "total_energy",
    "total_duration",
    "total_cost_excl_vat",
    "energia_total_periodo",
    *TARIFFS,
)

# Resident counts by sex (both, male, female), each as a total and in three age bands.
CENSUS_COUNTS = tuple(
    f"hab_total_{sex}{band}"
    for sex in ("hm", "h", "m")
    for band in ("", "_15_24", "_25_64", "_mais_64")
)
# Land-cover class code and label at four levels of detail.
COVER_CLASSES = {
    f"cos18n{level}_{suffix}": f"{name}_{level}"
    for level in (1, 2, 3, 4)
    for suffix, name in (("c", "code"), ("l", "label"))
}


def _columns_ddl(names, data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


SCHEMAS = {
    "charge_sessions": f"""
        record_id bigint, source_month date, cdr_id string, id_session bigint, id_charging_station string,
        evse_id string, connector_id string, party_id string, token_uid string, nivel_tensao_transacao string,
        {_columns_ddl(SESSION_TIMES, "timestamp_ntz")}, {_columns_ddl(SESSION_AMOUNTS, AMOUNT)}""",
    "asset_registry": """
        asset_id bigint, id_charging_station string, country_code string, party_id string, station_name string,
        address string, city string, postal_code string, state_name string, country string, parking_type string,
        access_type string, point_delivery_code string, pdgr_status string, facility string, evse_uid string,
        evse_id string, evse_status string, connector_uid string, connector_standard string,
        connector_format string, power_type string, publish boolean, max_voltage int, max_amperage int,
        max_electric_power int, latitude double, longitude double""",
    "municipalities": f"""
        dtmn string, municipio string, distrito string, nuts_3 string, nuts_2 string, nuts_1 string,
        area_ha decimal(10,4), perimetro_km int, n_freguesias int, geom {POLYGONS}""",
    "land_cover": f"""
        cover_id bigint, cos_fid bigint, {_columns_ddl(COVER_CLASSES, "string")}, area_ha double, geom {POLYGONS}""",
    "roads": f"""
        road_id bigint, road_number string, categoria string, distrito string, road_1 string, road_2 string,
        road_3 string, road_4 string, estado string, gestao string, n_vias string, geom {LINES}""",
    "census": f"""
        census_id bigint, codigo_local_residencia string, local_de_residencia string,
        {_columns_ddl(CENSUS_COUNTS, "int")}""",
    "holidays": "holiday_id bigint, holiday_date date, ambito string, dtmn string, designacao string",
    "session_files": "file_name string, source_month date, file_bytes binary",
    "registry_files": "file_name string, file_bytes binary",
    "census_files": "file_name string, file_bytes binary",
    "map_files": "file_name string, layer_kind string, file_bytes binary",
}
