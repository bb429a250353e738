"""Registry of all ready-to-run jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cinderwind.plans import (
    features,
    fires,
    ingest,
    models,
    stations,
    steps,
    streams,
    tables,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: function
    for module in (ingest, streams, tables, features, fires, stations, models, steps)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
