"""Reference implementations of the jobs in plain DuckDB SQL, used to verify results on small datasets.

The queries use brute force and share no logic with the jobs. Each file defines a table of the same name and
may read the input tables and tables defined by other files. Results that involve random sampling, clustering or
file formats have no SQL equivalent; queries that depend on one expect a precomputed table named after its job.
"""

import re
from functools import cache
from importlib.resources import files

# Jobs whose results must be supplied as tables to the queries that depend on them.
PRECOMPUTED_TABLES = (
    "load_session_files",
    "load_registry_workbooks",
    "local_moran",
    "territory_sensitivity",
    "station_typologies",
)


@cache
def definitions() -> dict[str, str]:
    """Return all SQL definitions, keyed by table name."""
    sql_files = sorted(
        (file for file in files(__name__).iterdir() if file.name.endswith(".sql")),
        key=str,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }


def _get_referenced_tables(table_name: str) -> list[str]:
    return re.findall(r"\b(?:FROM|JOIN) (\w+)", definitions()[table_name])


def resolve_dependencies(table_name: str) -> list[str]:
    """Return the table's SQL-defined dependencies in topological order, followed by ``table_name`` itself."""
    upstream = (
        table
        for source in _get_referenced_tables(table_name)
        if source in definitions()
        for table in resolve_dependencies(source)
    )
    return list(dict.fromkeys([*upstream, table_name]))


def depends_only_on_inputs(table_name: str) -> bool:
    """Return whether the table can be derived from the input tables without any precomputed results."""
    return not any(
        source in PRECOMPUTED_TABLES
        for table in resolve_dependencies(table_name)
        for source in _get_referenced_tables(table)
    )


def build_query(table_name: str) -> str:
    """Build a single query that computes the table, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{definitions()[table]})"
        for table in resolve_dependencies(table_name)
    )
    return f"WITH {ctes}\nSELECT * FROM {table_name}"
