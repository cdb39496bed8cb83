"""Streaming sources with explicit schemas, and a shared helper for starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ampatlas.schemas import SCHEMAS
from ampatlas.sources.session_files import with_source_month
from ampatlas.sources.tables import extension_glob, select_name_and_bytes

_BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


def watch_table(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's rows from Parquet files arriving in ``folder``."""
    return spark.readStream.load(
        str(folder), "parquet", SCHEMAS[table], **_rate_limit_options(files_per_batch)
    )


def watch_session_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the session CSV files arriving in ``folder``. Each file name contains its month as ``yyyy-MM``."""
    options = {
        "pathGlobFilter": extension_glob("csv"),
        **_rate_limit_options(files_per_batch),
    }
    return with_source_month(
        select_name_and_bytes(
            spark.readStream.load(str(folder), "binaryFile", _BINARY_FILE, **options)
        )
    )


def _rate_limit_options(files_per_batch: int | None) -> dict:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}


def start(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Run ``apply_batch`` on each micro-batch. Without a trigger ``interval``, process available data and stop.

    Restarting with the same ``checkpoint_dir`` resumes the query and may replay the last batch.
    """
    writer = stream_df.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
