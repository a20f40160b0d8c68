"""SparkSession defaults, temporary config overrides and concurrent job execution.

Results never depend on these defaults, so any other session works too.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce small partitions in cached aggregates too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep streaming state on disk rather than on the heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative jobs reuse the same generated code, so enlarge the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Stack for each config key overridden by ``setting``: the original value, then one entry per active context.
_active_conf_overrides: dict[tuple[SparkSession, str], list[object]] = {}
_conf_lock = threading.Lock()


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with ``DEFAULT_SPARK_CONF`` and ``overrides``."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int | bool) -> Iterator[None]:
    """Override a session config value, restoring the original when the last context for that key exits."""
    with _conf_lock:
        value_stack = _active_conf_overrides.setdefault(
            (spark, key), [spark.conf.get(key)]
        )
        value_stack.append(value)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_lock:
            value_stack.pop()
            spark.conf.set(key, value_stack[-1])
            if len(value_stack) == 1:
                del _active_conf_overrides[spark, key]


def run_concurrently[T](spark: SparkSession, *funcs: Callable[[], T]) -> list[T]:
    """Run independent callables in parallel threads so their Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]
