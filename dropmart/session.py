"""SparkSession creation and utilities."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per (session, config key): the original value, followed by the active overrides from all threads.
_CONF_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_CONF_OVERRIDES_LOCK = threading.Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for dropmart jobs; unspecified settings use the cluster's config.

    Any other session also works: results do not depend on the session time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName("dropmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_CONF, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Create a single-row DataFrame from constant columns without using a Python worker."""
    return spark.range(0, 1, numPartitions=1).select(*columns)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings inside a ``with`` block and restore the previous values on exit.

    Blocks in different threads may overlap and exit in any order.
    """
    token = object()
    with _CONF_OVERRIDES_LOCK:
        for key, value in settings.items():
            original = spark.conf.get(key, None)
            spark.conf.set(key, value)
            _CONF_OVERRIDES.setdefault((spark, key), {None: original})[token] = value
    try:
        yield
    finally:
        with _CONF_OVERRIDES_LOCK:
            for key in settings:
                _remove_conf_override(spark, key, token)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
        return [future.result() for future in futures]


def _remove_conf_override(spark: SparkSession, key: str, token: object) -> None:
    overrides = _CONF_OVERRIDES[spark, key]
    del overrides[token]
    *earlier_values, value = overrides.values()
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
    if not earlier_values:
        del _CONF_OVERRIDES[spark, key]
