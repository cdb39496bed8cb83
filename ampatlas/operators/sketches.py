"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ampatlas.operators.summaries import aggregate, stack_numbers

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def build_user_sketches(sessions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users and count their sessions per district and month."""
    identified_sessions = sessions.filter(
        "user_id IS NOT NULL AND district IS NOT NULL"
    )
    # Hash the ID first: the sketch skips empty strings, which are valid user IDs.
    sketch = f"hll_sketch_agg(xxhash64(user_id), {_HLL_PRECISION})"
    return aggregate(
        identified_sessions,
        ["district", "start_month"],
        sessions="count(*)",
        sketch=sketch,
    )


def estimate_users(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct users per district and month, per district, per month and overall."""
    return (
        sketches.cube("district", "start_month")
        .agg(
            expr(
                "elt(int(grouping_id()) + 1, 'district_month', 'district', 'month', 'all') AS grain"
            ),
            expr("sum(sessions) AS sessions"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS users"),
        )
        .selectExpr("grain", "district", "start_month", "sessions", "users")
    )


def estimate_session_quantiles(sessions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of session energy and elapsed time per district."""
    unpivoted = stack_numbers(
        sessions,
        ["energy_kwh", "elapsed_minutes"],
        "measure",
        "value",
        keep=["district"],
    )
    return aggregate(
        unpivoted.filter("value IS NOT NULL"),
        ["district", "measure"],
        sessions="count(*)",
        found=f"percentile_approx(value, array(0.5, 0.9, 0.99), {_PERCENTILE_ACCURACY})",
    ).selectExpr(
        "district",
        "measure",
        "sessions",
        "found[0] AS p50",
        "found[1] AS p90",
        "found[2] AS p99",
    )
