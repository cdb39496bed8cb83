"""SparkSession setup and helper functions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Performance tuning only; job results do not depend on the session configuration.
_TUNING_CONFIG = {
    "spark.ui.enabled": "false",
    # A study has many small plans. By default only 100 generated classes are cached, and the rest are recompiled.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Avoid capturing the Python call site of every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``config``; the master and checkpoint directory usually come from spark-submit."""
    return (
        SparkSession.builder.appName("ampatlas")
        .config(map={**_TUNING_CONFIG, **(config or {})})
        .getOrCreate()
    )


def side_by_side(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps as concurrent Spark jobs, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple] = ()
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that it needs no Python worker and Spark knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
