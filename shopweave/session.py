"""SparkSession helpers. Jobs use the caller's session and restore any settings they change."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value, followed by each active override.
_setting_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_SETTINGS_LOCK = threading.Lock()


def build_session(
    app_name: str = "shopweave",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    metastore: bool = False,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit.

    If ``metastore`` is set, tables are registered in the Hive metastore and outlive the session.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if metastore:
        builder = builder.enableHiveSupport()
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the SQL and file system config of ``spark``, then apply ``settings``."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings and restore the previous values on exit.

    Contexts may overlap across threads. The original value is restored when the last one exits.
    """
    token = object()
    try:
        with _SETTINGS_LOCK:
            for key, value in settings.items():
                _setting_overrides.setdefault(
                    (spark, key), {None: spark.conf.get(key, None)}
                )[token] = value
                spark.conf.set(key, value)
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in settings:
                _remove_override(spark, key, token)


def _remove_override(spark: SparkSession, key: str, token: object) -> None:
    overrides = _setting_overrides.get((spark, key), {})
    if overrides.pop(token, None) is None:
        return
    if (value := next(reversed(overrides.values()))) is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)
    if len(overrides) == 1:
        del _setting_overrides[spark, key]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
