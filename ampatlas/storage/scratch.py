"""Stage intermediate tables in the cluster's shared checkpoint directory.

A staged table truncates lineage, survives executor loss and gives downstream steps column pruning and accurate
size statistics. Each application uses its own new subfolder, which is deleted on application exit.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from ampatlas.storage.folders import Folder

# Maps each application ID to the shared checkpoint folder and the name of the application's subfolder.
_application_folders: dict[str, tuple[Folder, str]] = {}
_lock = threading.Lock()
_step_folder: ContextVar[str] = ContextVar("step_folder")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _application_folder(spark: SparkSession) -> tuple[Folder, str]:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            checkpoint_folder = Folder(spark, get_checkpoint_dir(spark))
            app_subfolder = f"ampatlas-{uuid4().hex}"
            checkpoint_folder.create(app_subfolder, temporary=True)
            _application_folders[app_id] = checkpoint_folder, app_subfolder
        return _application_folders[app_id]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused scratch path."""
    checkpoint_folder, app_subfolder = _application_folder(spark)
    return f"{checkpoint_folder.path}/{_step_folder.get(app_subfolder)}/{prefix}-{uuid4().hex}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread staged within the block, e.g. after each streaming micro-batch."""
    checkpoint_folder, app_subfolder = _application_folder(spark)
    step_subfolder = f"{app_subfolder}/step-{uuid4().hex}"
    token = _step_folder.set(step_subfolder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        checkpoint_folder.remove(step_subfolder)


def discard_scratch(spark: SparkSession) -> None:
    """Delete scratch data early to free space in a long-running application. Unsaved results become invalid."""
    with _lock:
        if entry := _application_folders.pop(spark.sparkContext.applicationId, None):
            checkpoint_folder, app_subfolder = entry
            checkpoint_folder.remove(app_subfolder)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_observed(df: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Stage ``df`` and compute its row count (``rows``) and the named SQL aggregates in the same pass."""
    observation = Observation()
    metrics = [
        expr(f"{sql} AS {name}")
        for name, sql in {"rows": "count(*)", **aggregates}.items()
    ]
    staged_df = stage(df.observe(observation, *metrics))
    return staged_df, observation.get
