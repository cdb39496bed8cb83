"""Read, persist and export a run's tables, caching them to avoid redundant builds."""

import logging
import threading
from collections import defaultdict
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from ampatlas.schemas import SCHEMAS
from ampatlas.session import side_by_side, create_small_dataframe
from ampatlas.settings import Settings
from ampatlas.sources.tables import read_table, table_fingerprint
from ampatlas.storage.buckets import BucketedTable
from ampatlas.storage.scratch import new_scratch_path, stage
from ampatlas.storage.store import MonthlyTransform, StoredTable, export_csv, read_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layer:
    """The definition of a derived table: its name, unique key, dependencies and build function.

    ``depends_on`` lists all input tables and settings it depends on, directly or transitively.
    A ``reused`` layer is read several times, so it is materialised even when it is not persisted. Other layers stay
    lazy, so that Spark prunes their columns and fuses them into the job that reads them. A persisted layer may be
    partitioned by a ``month`` column, or bucketed by the ``bucket_by`` columns. ``monthly`` produces the
    same rows as ``build``, in a form that can be written month by month.
    """

    name: str
    key: str
    depends_on: tuple[str, ...]
    build: Callable[..., DataFrame]
    reused: bool = False
    month: str | None = None
    bucket_by: tuple[str, ...] = ()
    monthly: Callable[..., MonthlyTransform] | None = None

    def __get__(self, workspace: "Workspace | None", owner=None):
        return self if workspace is None else workspace.layer(self)


def layer(
    name: str, key: str, depends_on: tuple[str, ...], **options
) -> Callable[[Callable], Layer]:
    """Declare a method as a ``Layer``, which is then accessed like a property."""
    return partial(Layer, name, key, depends_on, **options)


class Workspace:
    """Provides the input tables in ``data_dir``; keyword arguments override the default ``Settings``.

    With an ``output_dir``, every layer that gets built is persisted there, next to the exports. Later runs reuse
    the completed layers instead of rebuilding them, provided that their dependencies are unchanged.
    Without one, stored tables and exports go to a new scratch directory that lasts as long as the application.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        **settings,
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.output_dir = str(output_dir or new_scratch_path(spark, "study"))
        self.settings = Settings(**settings)
        self._lasting = output_dir is not None
        self._stored: set[Layer] = set()
        self._built: dict = {}
        self._locks = defaultdict(threading.Lock)

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return self._once(name, partial(read_table, self.spark, self.data_dir, name))

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def export(self, **results: DataFrame) -> None:
        """Write each result as CSV with a header to ``exports/<name>``."""
        self.side_by_side(
            *(
                partial(export_csv, df, self.path(f"exports/{name}"))
                for name, df in results.items()
            )
        )

    def exported(self, name: str, schema: str) -> DataFrame:
        """Read an export back with an explicit schema."""
        return read_csv(self.spark, self.path(f"exports/{name}"), schema)

    def publish(self, name: str, result: DataFrame) -> DataFrame:
        """Materialise a result once, export it and return it."""
        result = stage(result)
        self.export(**{name: result})
        return result

    def report(self, name: str, counts: DataFrame) -> Row:
        """Export and log a single row of counts, and return it."""
        row = counts.first()
        self.export(**{name: create_small_dataframe(self.spark, counts.schema, [row])})
        log.info("%s: %s", name, row.asDict())
        return row

    def side_by_side(self, *steps: Callable | Layer) -> list:
        """Run independent steps, or build independent layers, as concurrent Spark jobs."""
        tasks = [
            partial(self.layer, step) if isinstance(step, Layer) else step
            for step in steps
        ]
        return side_by_side(self.spark, *tasks)

    def layer(self, layer: Layer) -> DataFrame:
        return self._once(layer, partial(self._resume_or_build, layer))

    def computed(self, layer: Layer) -> DataFrame:
        """Return the materialised layer, for jobs that scan an otherwise lazy layer several times."""
        df = self.layer(layer)
        if layer.reused or layer in self._stored:
            return df
        return self._once(("staged", layer), partial(stage, df))

    def store(
        self, layer: Layer, refresh: bool = False, check_key: bool = True
    ) -> DataFrame:
        """Ensure that the layer is persisted, and read it from storage.

        With ``refresh``, it is rebuilt even if the stored table is up to date. The key is always validated for
        layers that later runs will reuse.
        """
        if self._lasting and not refresh:
            return self.layer(layer)
        with self._locks[layer]:
            if refresh or layer not in self._stored:
                self._built[layer] = self._write(layer, check_key or self._lasting)
            return self._built[layer]

    def origin(self, layer: Layer) -> str:
        """Return a fingerprint of all input tables and settings that a layer depends on."""
        return "; ".join(f"{name}={self._state_of(name)}" for name in layer.depends_on)

    def _once(self, key: Hashable, build: Callable):
        """Memoise the result of ``build`` by key. Concurrent calls for the same key block until the first finishes."""
        with self._locks[key]:
            if key not in self._built:
                self._built[key] = build()
            return self._built[key]

    def _table_of(self, layer: Layer) -> StoredTable:
        if layer.bucket_by:
            return BucketedTable(self.spark, self.path(layer.name), layer.bucket_by)
        return StoredTable(self.spark, self.path(layer.name), layer.month)

    def _state_of(self, name: str) -> str:
        if name in SCHEMAS:
            return self._once(
                ("fingerprint", name),
                partial(table_fingerprint, self.spark, self.data_dir, name),
            )
        value = getattr(self.settings, name)
        return repr(tuple(value) if isinstance(value, list) else value)

    def _origin(self, layer: Layer) -> str | None:
        return self.origin(layer) if self._lasting else None

    def _resume_or_build(self, layer: Layer) -> DataFrame:
        if self._lasting and self._table_of(layer).tag() == self._origin(layer):
            log.info("%s is up to date", layer.name)
            self._stored.add(layer)
            return self._table_of(layer).read()
        if self._lasting:
            return self._write(layer)
        df = layer.build(self)
        return stage(df) if layer.reused else df

    def _write(self, layer: Layer, check_key: bool = True) -> DataFrame:
        source = (layer.monthly or layer.build)(self)
        table = self._table_of(layer).replace(
            source, key=[layer.key] if check_key else [], tag=self._origin(layer)
        )
        log.info("stored %s", layer.name)
        self._stored.add(layer)
        return table
