"""Incremental refresh of tables derived from monthly source partitions.

The derived table's tag records the source version of each month and is committed atomically with the rows. After
an interruption at any point, comparing versions identifies exactly the months that still need a refresh.
"""

import json
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from ampatlas.storage.store import StoredTable


def get_source_versions(derived_table: StoredTable) -> dict[str, str]:
    """Return the source versions the table was derived from, keyed by month or source name."""
    return json.loads(derived_table.tag() or "{}")


def full_refresh(derived_table: StoredTable, df: DataFrame, **versions: str) -> None:
    """Overwrite the table with ``df`` and replace all recorded source versions with ``versions``."""
    derived_table.replace(df, tag=json.dumps(versions))


def refresh_stale_months(
    derived_table: StoredTable,
    versions: Mapping[date, str],
    derive: Callable[[list[date]], DataFrame],
) -> list[date]:
    """Recompute the months whose recorded version is missing or stale in a single write, and return them."""
    recorded = get_source_versions(derived_table)
    stale = sorted(
        month
        for month, version in versions.items()
        if recorded.get(str(month)) != version
    )
    if stale or not derived_table.exists():
        derived_table.replace_months(
            derive(stale),
            stale,
            json.dumps(recorded | {str(m): versions[m] for m in stale}),
        )
    return stale
