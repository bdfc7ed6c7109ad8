"""Spark session creation and configuration."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column costs more than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_BULK_SETTINGS = {
    # A roster row takes about 10 bytes on disk and 30 times that in task memory.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
    # One open writer per period partition lets a task skip sorting by period before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "40",
}

_override_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_override_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``settings``, using ``spark-submit``'s master and resources."""
    builder = SparkSession.builder.appName("rosterlake")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(cores: int, memory: str = "8g", **settings: str) -> SparkSession:
    """Get or create a session tuned for local mode."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            # Rosters compress well, so even a few megabytes are worth splitting across cores.
            "spark.sql.files.openCostInBytes": "256k",
            # In local mode, parallel partition discovery is slower than listing on the driver.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **settings,
        }
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Overrides are reference-counted across concurrent steps and unset when the last one exits.
    A streaming query keeps the settings it was started with.
    """
    with _override_lock:
        override_keys = [
            k
            for k in settings
            if _override_ref_counts[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in override_keys:
            if not _override_ref_counts[spark, key]:
                spark.conf.set(key, settings[key])
            _override_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _override_lock:
            for key in override_keys:
                _override_ref_counts[spark, key] -= 1
                if not _override_ref_counts[spark, key]:
                    del _override_ref_counts[spark, key]
                    spark.conf.unset(key)


def use_bulk_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply defaults that avoid spills when reading or writing rosters."""
    return default_settings(spark, _BULK_SETTINGS)


def together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of idle cores.

    Wait for all steps to finish, then return their results or raise the first error in step order.
    """
    with ThreadPoolExecutor(16) as pool:
        thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
