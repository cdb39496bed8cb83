"""Skew-aware joins.

A table is broadcast only after its size has been measured. Otherwise, skewed keys are detected and salted
across several tasks, and only the rows matching those keys are replicated on the other side.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import StringType

from ampatlas.assertions import require_unique
from ampatlas.storage.scratch import stage_observed

# Session config key and default for the broadcast size limit.
MAX_BROADCAST_BYTES_KEY = "spark.ampatlas.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 2**20

_SAMPLE_ROWS_PER_SHARE = 200

# Bloom filter size in 64-bit words. A fully populated filter still fits the default broadcast limit.
_FILTER_WORDS = 2**20


def fits_broadcast(spark: SparkSession, size_bytes: float) -> bool:
    """Return whether ``size_bytes`` is within the broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


def estimate_row_bytes(df: DataFrame) -> int:
    """Estimate the in-memory row size for a flat schema, excluding string contents."""
    return 8 * (len(df.columns) + 1)


def text_bytes_sql(df: DataFrame) -> str:
    """Return a SQL expression for the size in bytes of a row's string columns."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return " + ".join(
        ["0L", *(f"coalesce(octet_length({name}), 0)" for name in string_cols)]
    )


def total_bytes_sql(df: DataFrame) -> str:
    """Return a SQL aggregate for the size in bytes of a table with a flat schema."""
    return f"coalesce(sum({estimate_row_bytes(df)} + {text_bytes_sql(df)}), 0)"


def measure_table_bytes(df: DataFrame) -> int:
    """Measure the size in bytes of a table with a flat schema."""
    return df.selectExpr(total_bytes_sql(df)).first()[0]


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to a calendar or summary table if it fits, measuring it unless ``size_bytes`` is given."""
    return (
        broadcast(df)
        if fits_broadcast(
            df.sparkSession,
            measure_table_bytes(df) if size_bytes is None else size_bytes,
        )
        else df
    )


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition compute-heavy rows by a SQL ``key`` if the input files are too few and too small to use all cores."""
    spark = df.sparkSession
    plan = df._jdf.queryExecution().analyzed()
    parallelism = spark.sparkContext.defaultParallelism
    split_bytes = spark._jconf.filesMaxPartitionBytes()
    if len(df._jdf.inputFiles()) >= parallelism:
        return df
    source_bytes = int(plan.collectLeaves().head().stats().sizeInBytes())
    return (
        df
        if source_bytes >= parallelism * split_bytes
        else df.repartition(parallelism, expr(key))
    )


def find_skewed_keys(
    df: DataFrame, on: Sequence[str], row_count: int
) -> DataFrame | None:
    """Return the skewed keys with their number of salt buckets (``parts``), or None if there are none.

    A key is skewed if it exceeds a quarter of the average shuffle partition, as estimated from a sample.
    There can therefore be only about four such keys per shuffle partition.
    """
    num_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, num_buckets * _SAMPLE_ROWS_PER_SHARE / max(row_count, 1))
    key_counts = df.select(*on).sample(fraction, seed=0).groupBy(*on).count()
    salt_counts = key_counts.selectExpr(
        *on, f"int(ceil(count / {_SAMPLE_ROWS_PER_SHARE})) AS parts"
    )
    skewed_keys, metrics = stage_observed(salt_counts.filter("parts > 1"))
    return skewed_keys if metrics["rows"] else None


def _salt_join_sides(
    skewed_keys: DataFrame | None,
    skewed_df: DataFrame,
    other_df: DataFrame,
    spread_by: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each ``skewed_df`` row and replicate each ``other_df`` row for every salt of its key."""
    if skewed_keys is None:
        return skewed_df.selectExpr("*", f"0 AS {salt_col}"), other_df.selectExpr(
            "*", f"0 AS {salt_col}"
        )
    on = skewed_keys.columns[:-1]
    temp_cols = [f"_crowded_{name}" for name in skewed_keys.columns]
    broadcast_keys = broadcast(skewed_keys.toDF(*temp_cols))
    join_condition = expr(" AND ".join(f"{name} <=> _crowded_{name}" for name in on))
    num_salts = "coalesce(_crowded_parts, 1)"

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(broadcast_keys, join_condition, "left")
            .selectExpr("*", f"{salt_expr} AS {salt_col}")
            .drop(*temp_cols)
        )

    return (
        add_salt(
            skewed_df, f"int(pmod(xxhash64({', '.join(spread_by)}), {num_salts}))"
        ),
        add_salt(other_df, f"explode(sequence(0, {num_salts} - 1))"),
    )


def with_salt(
    df: DataFrame, on: Sequence[str], spread_by: Sequence[str], keys_like: DataFrame
) -> DataFrame:
    """Add a ``salt`` column that splits skewed keys and is 0 for all others. See ``lookup_join`` for the arguments."""
    return _salt_join_sides(
        find_skewed_keys(keys_like, on, keys_like.count()), df, df, spread_by, "salt"
    )[0]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table with few rows per key; ``how`` must be inner or a left join type.

    ``spread_by`` lists columns that distinguish facts sharing a join key; they are hashed to derive the salt.
    ``lookup_bytes`` is a known upper bound on the lookup's size. ``keys_like`` is a table with the same key
    distribution as the facts that is cheaper to scan.
    """
    if fits_broadcast(
        facts.sparkSession,
        measure_table_bytes(lookup) if lookup_bytes is None else lookup_bytes,
    ):
        return facts.join(broadcast(lookup), list(on), how)
    keys_df = facts if keys_like is None else keys_like
    facts, lookup = _salt_join_sides(
        find_skewed_keys(keys_df, on, keys_df.count()),
        facts,
        lookup,
        spread_by,
        "_salt",
    )
    return facts.join(lookup.hint("merge"), [*on, "_salt"], how).drop("_salt")


def split_duplicate_candidates(
    df: DataFrame, key_exprs: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a table into rows known to be unique on ``key_exprs`` and possible duplicates, without shuffling its rows.

    Only key hashes are counted. Repeated hashes are broadcast as a bounded-size Bloom filter, whose false positives
    only add duplicate candidates. ``df`` is scanned once here and once for each returned DataFrame.
    """
    hashed = df.selectExpr("*", f"xxhash64({', '.join(key_exprs)}) AS _hash")
    word_index = f"pmod(_hash, {_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (32, 40, 48)
    )
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    bloom_filter = duplicate_hashes.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    bloom_filter, metrics = stage_observed(
        bloom_filter, size=total_bytes_sql(bloom_filter)
    )
    if not fits_broadcast(df.sparkSession, metrics["size"]):
        return df.limit(0), df
    in_filter = expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    unique, candidates = (
        hashed.join(broadcast(bloom_filter), in_filter, how).drop("_hash")
        for how in ("left_anti", "left_semi")
    )
    return unique, candidates


def join_on_grid_cell(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_bytes: float = math.inf,
    right_bytes: float = math.inf,
) -> DataFrame:
    """Join two tables on their grid cell, using upper bounds on their sizes where known.

    The join strategy is set explicitly because Spark's size estimates ignore that rows were exploded over cells.
    """
    if fits_broadcast(left.sparkSession, min(left_bytes, right_bytes)):
        small, large = (left, right) if left_bytes < right_bytes else (right, left)
        return large.join(broadcast(small), list(on))
    left_skewed_keys, right_skewed_keys = (
        find_skewed_keys(
            side,
            on,
            side.count() if math.isinf(size) else int(size) // estimate_row_bytes(side),
        )
        for side, size in ((left, left_bytes), (right, right_bytes))
    )
    left, right = _salt_join_sides(
        left_skewed_keys, left, right, left.columns, "_left_salt"
    )
    right, left = _salt_join_sides(
        right_skewed_keys, right, left, right.columns, "_right_salt"
    )
    salt_cols = ["_left_salt", "_right_salt"]
    return left.join(right.hint("merge"), [*on, *salt_cols]).drop(*salt_cols)


def merge_one_to_one(
    key: str, base: DataFrame, *others: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the columns of ``others`` that ``base`` lacks. Fails if any table has duplicate keys."""
    require_unique([key], base, *others)
    for other in others:
        new_cols = [name for name in other.columns if name not in base.columns]
        base = base.join(other.selectExpr(key, *new_cols), key, how)
    return base


def flag_members(
    df: DataFrame, members: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``members``."""
    flags = members.select(key).distinct().selectExpr(key, f"true AS {flag_col}")
    return df.join(flags, key, "left").withColumn(flag_col, col(flag_col).isNotNull())
