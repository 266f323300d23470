"""SparkSession configuration and helpers for running Spark jobs concurrently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from threading import Thread
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import Observation, SparkSession

log = logging.getLogger(__name__)

Name = TypeVar("Name", bound=Hashable)
Result = TypeVar("Result")

# Keep streaming state on disk and upload only its changelog after each micro-batch.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These settings affect speed and memory use, never results.
TUNING_CONFIG = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep per-group sketches in a hash map to avoid sort-based aggregation of the order lines.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

# These can only be set before the session starts.
_STARTUP_CONFIG = {
    # Recording a Python call site for every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates more classes than the default codegen cache holds, causing repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "tallystar", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with ``config``, applying :data:`TUNING_CONFIG` for any unset keys."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_CONFIG | dict(config or {}))
        .getOrCreate()
    )
    set_defaults(spark, TUNING_CONFIG)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each default unless its key is already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Name], Result], names: Iterable[Name]
) -> dict[Name, Result]:
    """Run ``action`` for each name in a thread pool, so that small tables do not wait for large ones.

    Waits for all actions to finish, then returns their results or raises the first error in submission order.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def log_observation_async(observation: Observation, label: str) -> None:
    """Log an observation's metrics from a background thread once they are available, without blocking the caller."""

    def wait_and_log() -> None:
        with suppress(Py4JError, ConnectionError):
            log.warning("%s: %s", label, observation.get)

    Thread(target=wait_and_log, daemon=True).start()
