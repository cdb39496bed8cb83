"""Exact, mergeable distinct counts using bitmaps.

A persisted dictionary encodes each ID as a small, stable integer. A group's IDs are stored as a bitmap over these
codes, split into *buckets* of 32,768 bits. The union of groups is the bitwise OR of their buckets, so counting over
any set of groups reads one bit per ID instead of the source rows, and no task holds more than one bucket of a set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ampatlas.operators.ranking import rank_rows
from ampatlas.operators.summaries import aggregate
from ampatlas.storage.scratch import stage_observed
from ampatlas.storage.store import StoredTable

_ID_COLUMNS = ["kind", "id"]


class IdDictionary:
    """A mapping from (``kind``, ``id``) to an integer ``code``. It is append-only, so persisted bitmaps stay valid."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``code`` to materialized rows with a ``kind`` and a non-null ``id``. New IDs get the next unused codes."""
        table = self._table
        new_ids = df.select(*_ID_COLUMNS).distinct()
        if table.exists():
            new_ids = new_ids.join(table.read(), _ID_COLUMNS, "left_anti")
        new_ids, metrics = stage_observed(new_ids)
        if metrics["rows"] or not table.exists():
            offset = int(table.tag() or 0)
            table.append(
                rank_rows(new_ids, _ID_COLUMNS).selectExpr(
                    *_ID_COLUMNS, f"{offset} + rank AS code"
                ),
                str(offset + metrics["rows"]),
            )
        return df.join(table.read(), _ID_COLUMNS)


def build_bitmaps(
    encoded: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Aggregate codes into one ``bitmap`` per group, ``kind`` and ``bucket``, along with any extra SQL aggregates."""
    bucketed = encoded.selectExpr(
        "*", "bitmap_bucket_number(code) AS bucket", "bitmap_bit_position(code) AS bit"
    )
    return aggregate(
        bucketed,
        [*keys, "kind", "bucket"],
        bitmap="bitmap_construct_agg(bit)",
        **extra_aggs,
    )


def rollup_distinct_counts(
    bitmaps: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Roll up bitmaps into a distinct ``ids`` count per group, ``kind`` and bucket. Counts are additive across buckets."""
    return aggregate(
        bitmaps,
        [*keys, "kind", "bucket"],
        ids="bitmap_count(bitmap_or_agg(bitmap))",
        **extra_aggs,
    )


def with_new_id_counts(
    bitmaps: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Add ``new_ids``, the count of IDs first seen in each period. Expects one row per group, kind, bucket and period."""
    window = f"OVER (PARTITION BY {', '.join([*keys, 'kind', 'bucket'])} ORDER BY {period_col})"
    cumulative = bitmaps.selectExpr(
        "*", f"bitmap_count(bitmap_or_agg(bitmap) {window}) AS so_far"
    )
    return cumulative.selectExpr(
        *bitmaps.columns, f"so_far - lag(so_far, 1, 0) {window} AS new_ids"
    )
