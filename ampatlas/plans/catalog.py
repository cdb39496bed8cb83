"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ampatlas.plans import (
    context,
    coverage,
    demand,
    expansion,
    full_run,
    hotspots,
    loading,
    maps,
    preparation,
    supply,
    typologies,
    updating,
    views,
)

_MODULES = (
    loading,
    preparation,
    demand,
    supply,
    coverage,
    maps,
    hotspots,
    typologies,
    expansion,
    context,
    views,
    full_run,
    updating,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
