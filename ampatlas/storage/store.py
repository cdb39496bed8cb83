"""Crash-safe result tables stored as plain files that any tool can read.

A table's folder contains only its current data files, with one subfolder per month if partitioned. Spark's
overwrite mode deletes existing files first, so an interrupted write loses data and a table cannot be overwritten
from itself. Instead, new rows are staged in a hidden folder under ``_writes`` and committed with a small commit file.
The old files are then removed before the new ones are moved in. The next access completes any interrupted swap.

Superseded files are deleted only by the instance that wrote them. Files from earlier runs are archived under
``_superseded``, which readers ignore.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from hashlib import sha256
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, input_file_name, lit
from pyspark.sql.types import StructType

from ampatlas.assertions import require_unique
from ampatlas.functions.projection import SRID
from ampatlas.operators.joins import fits_broadcast, measure_table_bytes
from ampatlas.session import side_by_side, create_small_dataframe
from ampatlas.storage.folders import Folder

# The commit file is renamed as a write progresses: committed, old files removed, new files moved in.
_COMMITTED, _CLEARED, _DONE = _STATES = ("committed.json", "cleared.json", "done.json")

ROWS_PER_FILE = 2_000_000
# ``merge`` and ``extend`` compact a folder's small files once it has this many that would fit into a single file.
MAX_SMALL_FILES = 16
# A month is written by a separate job if it has at least this many rows and this share of its source files' rows.
MIN_MONTH_ROWS, _MIN_MONTH_SHARE = 100_000, 0.25

# Standard quoting that preserves whitespace, line breaks and the distinction between null and empty strings.
_CSV = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": {**_CSV, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV, "multiLine": True, "nullValue": "\0", "enforceSchema": False},
}


class MonthlyTransform(NamedTuple):
    """A transform ``derive`` over ``source``, where each output month depends only on the same source month.

    Large months that are already clustered in the source files are written directly, without a shuffle or a sort.
    """

    source: DataFrame
    derive: Callable[[DataFrame], DataFrame] = lambda df: df


def vicinity(
    df: DataFrame, month: str | None, sort_col: str | None
) -> tuple[Column, Column]:
    """Build two file-pruning filters: one for the ``month`` values in ``df`` and one for its ``sort_col`` range."""
    if not (month or sort_col):
        return lit(True), lit(True)
    bound_exprs = (f"string({agg}({sort_col or 0}))" for agg in ("min", "max"))
    months, *bounds = df.selectExpr(f"collect_set({month or 0})", *bound_exprs).first()
    bounds = (lit(bound).cast(df.schema[sort_col].dataType) for bound in bounds)
    in_months = col(month).isin(months) if month else lit(True)
    return in_months, col(sort_col).between(*bounds) if sort_col else lit(True)


class StoredTable:
    """A single-writer table under ``path``, optionally partitioned by the date column ``month``.

    Each month's rows are sorted by the ``sort_by`` columns before being split into files.
    As with any plain-file table, a DataFrame read before a write must be read again after it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        month: str | None = None,
        file_format: str = "parquet",
        rows_per_file: int = ROWS_PER_FILE,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.month = month
        self._folder = Folder(spark, path)
        self._format = file_format
        self._rows_per_file = rows_per_file
        self._sort_by = sort_by

    def exists(self) -> bool:
        return bool(self._last_commit())

    def tag(self) -> str | None:
        """Return the latest commit's tag, which a restarted job uses to identify completed work."""
        return self._last_commit().get("tag")

    def months(self) -> set[date]:
        """Return the months that have rows in a partitioned table."""
        return {
            date.fromisoformat(entry.rpartition("=")[2]) for entry in self._entries()
        }

    def version(self, month: date) -> str:
        """Return a hash of a month's file names. Names are unique per write, so the hash changes with the data."""
        files = self._folder.names(f"{self.month}={month}/part-*")
        return sha256(" ".join(files).encode()).hexdigest()[:32]

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        commit = self._last_commit()
        if not commit:
            raise FileNotFoundError(f"no table has been stored in {self._folder.path}")
        return self._scan(
            commit["entries"], schema or StructType.fromJson(commit["schema"])
        )

    def replace(
        self,
        df: DataFrame | MonthlyTransform,
        key: Sequence[str] = (),
        tag: str | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``. On duplicate ``key`` values, fail and leave the table unchanged."""
        df, month_dfs = self._set_apart(df)
        return self._write(self._gather(df), self._entries(), key, tag, month_dfs)

    def replace_months(
        self,
        df: DataFrame | MonthlyTransform,
        months: Iterable[date],
        tag: str | None = None,
    ) -> DataFrame:
        """Overwrite only the given month partitions with ``df``, clearing those for which it has no rows."""
        partitions = {f"{self.month}={month}" for month in months}
        df, month_dfs = self._set_apart(df)
        if commit := self._last_commit():
            # Merge schemas, since untouched partitions may have columns that the new data lacks.
            schema_df = self._scan([], StructType.fromJson(commit["schema"]))
            df = df.unionByName(schema_df, allowMissingColumns=True)
            month_dfs = {
                m: part.unionByName(schema_df, allowMissingColumns=True)
                for m, part in month_dfs.items()
            }
        superseded = sorted(partitions.intersection(commit.get("entries", [])))
        return self._write(self._gather(df), superseded, tag=tag, apart=month_dfs)

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``df`` as new files."""
        return self._write(self._gather(df), [], tag=tag)

    def extend(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append to a frequently written unpartitioned table, compacting small files once enough accumulate."""
        small_files = set(self._entries())
        if len(small_files) >= MAX_SMALL_FILES:
            counts_df = (
                self.read()
                .selectExpr("_metadata.file_name")
                .groupBy("file_name")
                .count()
            )
            small_files -= {
                name
                for name, n in counts_df.collect()
                if n * MAX_SMALL_FILES > self._rows_per_file
            }
        if len(small_files) < MAX_SMALL_FILES:
            return self.append(df, tag)
        compacted = self._scan(sorted(small_files), df.schema).coalesce(
            math.ceil(len(small_files) / MAX_SMALL_FILES)
        )
        return self._write(df.union(compacted), sorted(small_files), tag=tag)

    def merge(
        self, df: DataFrame, delete_keys: DataFrame, tag: str | None = None
    ) -> DataFrame:
        """Insert ``df`` and delete existing rows that match the stored table ``delete_keys`` on all of its columns.

        Only files containing matches are rewritten, and the search is pruned with the ``vicinity`` filters. If
        ``delete_keys`` can be broadcast, the retained rows of large files are copied without a shuffle.
        """
        if not self.exists():
            return self.replace(df, tag=tag)
        schema = self.read().schema
        can_broadcast = fits_broadcast(self.spark, measure_table_bytes(delete_keys))
        delete_keys = broadcast(delete_keys) if can_broadcast else delete_keys
        small_files, large_files = (
            self._files_to_rewrite(delete_keys) if self._entries() else ([], [])
        )
        to_compact, to_copy = (
            (small_files, large_files)
            if can_broadcast
            else (small_files + large_files, [])
        )

        def union_retained(base_df: DataFrame, files: list[str]) -> DataFrame:
            retained_df = self._scan(files, schema).join(
                delete_keys, delete_keys.columns, "left_anti"
            )
            return base_df.unionByName(retained_df, allowMissingColumns=True)

        # Each scan is split across all cores. One file per core keeps each task small enough to sort in memory.
        merged_df = self._gather(union_retained(df, to_compact))
        num_cores = self.spark.sparkContext.defaultParallelism
        for start in range(0, len(to_copy), num_cores):
            merged_df = union_retained(merged_df, to_copy[start : start + num_cores])
        return self._write(merged_df, small_files + large_files, tag=tag)

    def vicinity(self, df: DataFrame) -> tuple[Column, Column]:
        """Build two file-pruning filters from the months in ``df`` and its range of the first sort column."""
        return vicinity(
            df,
            self.month,
            next((name for name in self._sort_by[:1] if name in df.columns), None),
        )

    def _files_to_rewrite(self, delete_keys: DataFrame) -> tuple[list[str], list[str]]:
        """Return the small files that have rows to delete or need compaction, and large files with rows to delete."""
        in_months, in_range = self.vicinity(delete_keys)
        folder = f"'{self.month}=' || {self.month} || '/'" if self.month else "''"
        scan_df = (
            self.read()
            .filter(in_months)
            .selectExpr("*", f"{folder} AS _folder", "_metadata.file_name AS _name")
        )
        matches = (
            scan_df.filter(in_range)
            .join(delete_keys, delete_keys.columns, "left_semi")
            .select("_folder", "_name")
        )
        # Counting a file's rows does not read any of its columns.
        flagged_df = scan_df.selectExpr("_folder", "_name", "false AS hit").union(
            matches.selectExpr("*", "true")
        )
        is_small_expr = count_if(~col("hit")) * MAX_SMALL_FILES <= self._rows_per_file
        file_stats = (
            flagged_df.groupBy("_folder", "_name")
            .agg(is_small_expr, F.max("hit"))
            .collect()
        )
        small_file_counts = Counter(
            folder for folder, _, is_small, _ in file_stats if is_small
        )
        small_files, large_files = [], []
        for folder, name, is_small, has_match in sorted(file_stats):
            if has_match or (is_small and small_file_counts[folder] >= MAX_SMALL_FILES):
                (small_files if is_small else large_files).append(folder + name)
        return small_files, large_files

    def _gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by month to avoid every task writing a file for every month."""
        return df.hint("rebalance", self.month) if self.month else df

    def _entries(self) -> list[str]:
        """Return the table's data files or partition folders. Nothing else in its folder is ever modified."""
        return self._last_commit().get("entries", [])

    def _write_numbers(self) -> list[int]:
        return sorted(map(int, self._folder.names("_writes/[0-9]*")), reverse=True)

    def _last_commit(self) -> dict:
        for write_id in self._write_numbers():
            for state in set(_STATES).intersection(
                self._folder.names(f"_writes/{write_id}/*.json")
            ):
                commit = json.loads(
                    self._folder.read_text(f"_writes/{write_id}/{state}")
                )
                self._swap(write_id, state, commit["retired"])
                return commit
        return {}

    def _swap(self, write_id: int, state: str, superseded: list[str]) -> None:
        """Roll a committed write forward from the given state. Every step is idempotent."""
        folder = self._folder
        write_dir = f"_writes/{write_id}"
        if state == _COMMITTED:
            for entry in filter(folder.has, superseded):
                if folder.made(entry):
                    folder.remove(entry)
                else:
                    folder.move(entry, f"_superseded/{write_id}/{entry}")
            folder.move(f"{write_dir}/{_COMMITTED}", f"{write_dir}/{_CLEARED}")
        if state != _DONE:
            for entry in self._written(write_dir):
                files = (
                    folder.names(f"{write_dir}/rows/{entry}/part-*")
                    if folder.has(entry)
                    else None
                )
                for name in (
                    [entry] if files is None else [f"{entry}/{file}" for file in files]
                ):
                    folder.move(f"{write_dir}/rows/{name}", name)
            folder.move(f"{write_dir}/{_CLEARED}", f"{write_dir}/{_DONE}")

    def _written(self, write_dir: str) -> list[str]:
        return self._folder.names(f"{write_dir}/rows/[!_.]*")

    def _months_lying_together(self, source: DataFrame) -> list[date]:
        try:
            counts_df = (
                source.select(self.month, input_file_name().alias("file"))
                .groupBy(self.month, "file")
                .count()
            )
        except AnalysisException:
            # Joined rows have no single input file.
            return []
        counts_df = counts_df.filter("file != ''").selectExpr(
            "*", "sum(count) OVER (PARTITION BY file) AS scanned"
        )
        totals_df = counts_df.groupBy(self.month).agg(
            F.sum("count").alias("own"), F.sum("scanned").alias("scanned")
        )
        clustered_df = totals_df.dropna().filter(
            f"own >= greatest({MIN_MONTH_ROWS}, {_MIN_MONTH_SHARE} * scanned)"
        )
        return sorted(row[0] for row in clustered_df.collect())

    def _set_apart(
        self, df: DataFrame | MonthlyTransform
    ) -> tuple[DataFrame, dict[date, DataFrame]]:
        """Split ``df`` into rows that need rebalancing by month and per-month DataFrames to write directly."""
        if not isinstance(df, MonthlyTransform):
            return df, {}
        month_col = col(self.month)
        months = self._months_lying_together(df.source)
        filters = [
            month_col.isNull() | ~month_col.isin(months),
            *(month_col == month for month in months),
        ]
        rest_df, *month_dfs = side_by_side(
            self.spark,
            *(partial(df.derive, df.source.filter(cond)) for cond in filters),
        )
        return rest_df, dict(zip(months, month_dfs, strict=True))

    def _save_files(
        self, df: DataFrame, subfolder: str, partition_by: str | None = None
    ) -> None:
        options = {
            "maxRecordsPerFile": self._rows_per_file,
            **_WRITE_OPTIONS[self._format],
        }
        df.write.save(
            f"{self._folder.path}/{subfolder}",
            self._format,
            partitionBy=partition_by,
            **options,
        )

    def _save_month(self, subfolder: str, month: date, df: DataFrame) -> None:
        partition = f"{self.month}={month}"
        output_df = df.sortWithinPartitions(*self._sort_by) if self._sort_by else df
        self._save_files(output_df.drop(self.month), f"{subfolder}/{partition}")
        # Spark writes a file even for an empty DataFrame, but an empty month must not have a partition folder.
        if not self._scan([partition], df.schema, f"{subfolder}/").count():
            self._folder.remove(f"{subfolder}/{partition}")

    def _save(self, df: DataFrame, subfolder: str) -> dict:
        """Write the data files and return any additional metadata to record in the commit."""
        if self.month:
            df = df.sortWithinPartitions(self.month, *self._sort_by)
        self._save_files(df, subfolder, self.month)
        return {}

    def _write(
        self,
        df: DataFrame,
        superseded: list[str],
        key: Sequence[str] = (),
        tag: str | None = None,
        apart: Mapping[date, DataFrame] | None = None,
    ) -> DataFrame:
        retained = set(self._entries()).difference(superseded)
        write_id = max(self._write_numbers(), default=0) + 1
        write_dir = f"_writes/{write_id}"
        self._folder.create(write_dir)
        metadata = self._save(df, f"{write_dir}/rows")
        if apart:
            side_by_side(
                self.spark,
                *(
                    partial(self._save_month, f"{write_dir}/rows", *item)
                    for item in apart.items()
                ),
            )
        new_entries = self._written(write_dir)
        if key:
            require_unique(
                key, self._scan(new_entries, df.schema, f"{write_dir}/rows/")
            )

        commit = {
            "entries": sorted(retained.union(new_entries)),
            "retired": superseded,
            "tag": tag,
            **metadata,
        }
        self._folder.publish_text(
            f"{write_dir}/{_COMMITTED}",
            json.dumps(commit | {"schema": df.schema.jsonValue()}),
        )
        self._swap(write_id, _COMMITTED, superseded)
        if self._folder.made(previous_write_dir := f"_writes/{write_id - 1}"):
            self._folder.remove(previous_write_dir)
        return self._scan(commit["entries"], df.schema)

    def _scan(
        self, entries: list[str], schema: StructType | str, subfolder: str = ""
    ) -> DataFrame:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if not entries:
            return create_small_dataframe(self.spark, schema)
        base_path = f"{self._folder.path}/{subfolder}"
        options = {"basePath": base_path, **_READ_OPTIONS[self._format]}
        df = self.spark.read.load(
            [base_path + entry for entry in entries], self._format, schema, **options
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header to ``path/part-*.csv``, overwriting any previous export."""
    StoredTable(df.sparkSession, path, file_format="csv").replace(df)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the CSV export under ``path``. Its header must match the declared schema."""
    return StoredTable(spark, path, file_format="csv").read(schema)


def write_points(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet for GIS tools, replacing ``x`` and ``y`` with a ``point`` struct and its ``srid``."""
    points_df = df.selectExpr("*", "struct(x, y) AS point", f"{SRID} AS srid").drop(
        "x", "y"
    )
    StoredTable(df.sparkSession, path).replace(points_df)
