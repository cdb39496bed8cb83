"""Read input tables and folders of files as DataFrames."""

from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ampatlas.assertions import require_columns
from ampatlas.schemas import SCHEMAS
from ampatlas.session import create_small_dataframe
from ampatlas.storage.folders import Folder
from ampatlas.storage.store import StoredTable

# SQL expression explaining why ``read_files`` returned null bytes for a file.
UNREAD_REASON = "if(file_name RLIKE '^[_.]', 'Spark reads no file whose name starts with _ or .', 'too large to read')"

# Spark config key for the maximum size of a file read as a single value.
MAX_FILE_LENGTH_KEY = "spark.sql.sources.binaryFile.maxLength"
_MAX_ROW_BYTES = 2**31 - 2**20


def _find_loaded_table(
    spark: SparkSession, data_dir: str, name: str
) -> StoredTable | None:
    table = StoredTable(spark, f"{data_dir}/{name}")
    return table if table.exists() else None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Uses the table ``name`` written to ``data_dir`` by a loader, falling back to the file or folder ``name.parquet``.
    """
    if table := _find_loaded_table(spark, data_dir, name):
        return table.read().to(StructType.fromDDL(SCHEMAS[name]))
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if a declared column is missing or has the wrong type. A missing column would otherwise read as nulls."""
    if _find_loaded_table(spark, data_dir, name):
        actual_schema = read_table(spark, data_dir, name).schema
    else:
        actual_schema = spark.read.parquet(f"{data_dir}/{name}.parquet").schema
    require_columns(name, actual_schema, SCHEMAS[name])


def table_fingerprint(spark: SparkSession, data_dir: str, name: str) -> str:
    """Hash a table's file metadata (paths, sizes and modification times) without reading file contents."""
    if table := _find_loaded_table(spark, data_dir, name):
        return sha256(" ".join(sorted(table.read().inputFiles())).encode()).hexdigest()
    return files_fingerprint(spark, f"{data_dir}/{name}.parquet")


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of a file, or of all files under a folder."""
    files = spark.read.load(str(path), "binaryFile", recursiveFileLookup=True)
    count, digest = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{count}:{digest}"


def folder_fingerprint(spark: SparkSession, folder: str) -> str:
    """Like ``files_fingerprint``, but also include the empty and hidden files of a delivery folder."""
    count, digest = (
        list_files(spark, folder)
        .selectExpr("count(*)", "bit_xor(xxhash64(file_name))")
        .first()
    )
    return f"{files_fingerprint(spark, folder)}:{count}:{digest}"


def extension_glob(*extensions: str) -> str:
    """Build a case-insensitive glob that matches any of the given file extensions."""
    patterns = (
        "".join(f"[{letter}{letter.upper()}]" for letter in extension)
        for extension in extensions
    )
    return f"*.{{{','.join(patterns)}}}"


def max_row_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a file or record read as a single value."""
    return min(int(spark.conf.get(MAX_FILE_LENGTH_KEY)), _MAX_ROW_BYTES)


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List the ``file_name`` of each file in a folder matching the glob ``pattern``, including empty and hidden files."""
    visible_uris = spark.read.load(
        str(folder), "binaryFile", pathGlobFilter=pattern
    ).inputFiles()
    names = {unquote(uri.rpartition("/")[2]) for uri in visible_uris}.union(
        Folder(spark, folder).names(f"[_.]{pattern}")
    )
    return create_small_dataframe(spark, "file_name string", zip(sorted(names)))


def read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Like ``list_files``, but also return each file's content as ``file_bytes``.

    Loaders must report on every file, so files that Spark cannot read are kept with null bytes; see ``UNREAD_REASON``.
    """
    max_bytes = max_row_bytes(spark)
    files = spark.read.load(str(folder), "binaryFile", pathGlobFilter=pattern)
    file_names = list_files(spark, folder, pattern)
    # Spark returns no row for a zero-byte file.
    sizes = file_names.join(
        files.selectExpr("substring_index(path, '/', -1) AS file_name", "length"),
        "file_name",
        "left",
    )
    unread_files = sizes.filter(f"length IS NULL OR length > {max_bytes}")
    content_expr = "if(length IS NULL AND file_name RLIKE '^[^_.]', binary(''), NULL)"
    return select_name_and_bytes(files.filter(f"length <= {max_bytes}")).union(
        unread_files.selectExpr("file_name", content_expr)
    )


def select_name_and_bytes(binary_files: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``file_bytes`` from the output of Spark's ``binaryFile`` source."""
    return binary_files.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "content AS file_bytes"
    )
