"""Base classes for data sources that read files in place from a folder mounted on all executors.

Each source defines how its files can be split. Large files are split into ranges and small files are packed
together to keep partitions balanced, and no file is ever loaded as a single value.
"""

import math
from abc import abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ampatlas.sources.deliveries import UNPACKED_SCHEMA, iter_unpacked_batches
from ampatlas.storage.folders import Folder

# Lower bound on the target split size when dividing a folder's bytes among tasks.
MIN_RANGE_BYTES = 4 * 2**20

# A generator function that reads one range.
ReadTask = Callable[[], Iterator[NamedTuple]]


class MountedFile(NamedTuple):
    """An input file, named as in the file audit. ``cut(n)`` returns at most ``n`` read tasks that cover the file."""

    name: str
    size: int
    cut: Callable[[int], list[ReadTask]]


def mounted_path(spark: SparkSession, folder: str) -> str | None:
    """Return the folder's local file system path, or ``None`` if it is on HDFS or in an object store."""
    if not Folder(spark, folder).has(""):
        raise FileNotFoundError(folder)
    parsed_uri = urlsplit(Folder(spark, folder).uri)
    return unquote(parsed_uri.path) if parsed_uri.scheme == "file" else None


class MountedSource(DataSource):
    """Reads the rows of a folder's files, ending each range with a status row that has a ``reason`` if the read failed.

    The options are ``max_range_bytes`` and ``tasks``, the target minimum number of tasks.
    """

    rows: pa.Schema = UNPACKED_SCHEMA

    @abstractmethod
    def files(self, folder: Path) -> list[MountedFile]:
        """List the files that this source reads, without opening them."""

    @classmethod
    def load(cls, spark: SparkSession, path: str, **options: str) -> DataFrame:
        """Register the source and read a folder using the session's split size."""
        spark.dataSource.register(cls)
        split_bytes = spark._jconf.filesMaxPartitionBytes()
        parallelism = spark.sparkContext.defaultParallelism
        return spark.read.load(
            path, cls.name(), max_range_bytes=split_bytes, tasks=parallelism, **options
        )

    def schema(self) -> StructType:
        return from_arrow_schema(self.rows)

    def reader(self, schema: StructType) -> DataSourceReader:
        limits = int(self.options.get("max_range_bytes", 2**27)), int(
            self.options.get("tasks", 1)
        )
        return _RangeReader(self, Path(self.options["path"]).absolute(), *limits)


@dataclass
class _RangeReader(DataSourceReader):
    source: MountedSource
    folder: Path
    max_range_bytes: int
    tasks: int

    def partitions(self) -> list[InputPartition]:
        files = self.source.files(self.folder)
        range_bytes = min(
            self.max_range_bytes,
            max(sum(file.size for file in files) / self.tasks, MIN_RANGE_BYTES),
        )
        partitions, remaining_bytes = [[]], range_bytes
        for name, size, plan_reads in files:
            read_tasks = plan_reads(math.ceil(size / range_bytes))
            for read_task in read_tasks:
                if partitions[-1] and remaining_bytes < size / len(read_tasks):
                    partitions.append([])
                    remaining_bytes = range_bytes
                partitions[-1].append((name, read_task))
                remaining_bytes -= size / len(read_tasks)
        return list(map(InputPartition, partitions))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return iter_unpacked_batches(
            ((name, None, read_task()) for name, read_task in partition.value),
            self.source.rows,
        )
