"""Hash-bucketed tables that avoid a shuffle in downstream aggregations and windows on the bucket keys."""

from collections.abc import Sequence
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ampatlas.storage.store import StoredTable


class BucketedTable(StoredTable):
    """A ``StoredTable`` bucketed by ``bucket_by``, with one file per bucket. Only full overwrites are supported.

    The bucket count is the writing session's number of shuffle partitions. Spark reads bucketing metadata only from
    its catalog, so readers register the folder as an external table. The in-memory catalog is sufficient.
    """

    def __init__(self, spark: SparkSession, path: str, bucket_by: Sequence[str]):
        super().__init__(spark, path)
        self._bucket_by = list(bucket_by)

    def _save(self, df: DataFrame, subfolder: str) -> dict:
        num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        table = f"ampatlas_{uuid4().hex}"
        writer = df.repartition(num_buckets, *self._bucket_by).write.bucketBy(
            num_buckets, *self._bucket_by
        )
        writer.sortBy(*self._bucket_by).saveAsTable(
            table, "parquet", path=f"{self._folder.qualified}/{subfolder}"
        )
        self.spark.sql(f"DROP TABLE {table}")
        return {
            "layout": f"CLUSTERED BY ({', '.join(self._bucket_by)}) INTO {num_buckets} BUCKETS"
        }

    def _scan(
        self, entries: list[str], schema: StructType | str, subfolder: str = ""
    ) -> DataFrame:
        unbucketed_df = super()._scan(entries, schema, subfolder)
        if subfolder or not entries:
            return unbucketed_df
        # Derive the table name from the file names, so a session never uses a stale cached file listing after a write.
        table = f"ampatlas_{sha256(' '.join([self._folder.qualified, *entries]).encode()).hexdigest()[:32]}"
        location = self._folder.qualified.replace("\\", "\\\\").replace("'", "\\'")
        storage_clause = (
            f"USING parquet {self._last_commit()['layout']} LOCATION '{location}'"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({unbucketed_df.schema.toDDL()}) {storage_clause}"
        )
        return self.spark.table(table)
