"""Shared storage for intermediate data, so that jobs can recover from executor loss."""

from __future__ import annotations

import atexit
import io
import shutil
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shopweave import storage
from shopweave.session import session_settings
from shopweave.sinks.catalog import ensure_database, qualified
from shopweave.sinks.files import stage

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Writes a DataFrame to files and returns a DataFrame that reads them.
Materializer = Callable[[DataFrame], DataFrame]

_LOW_DISK_USAGE_CONFIG = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_contexts_with_library = weakref.WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    Local mode falls back to a temporary directory that is deleted on process exit. On a cluster
    that directory would not be shared, so the setting is required.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shopweave-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving partitions and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    Use this instead of :func:`checkpoint` for iterative self-joins. A checkpoint retains its
    plan's size estimate and each join multiplies estimates, so after a dozen iterations the
    planner stalls on numbers with millions of digits. File scans use the actual file size.
    Upstream shuffle files are cleaned up immediately.
    """
    return _materialize(rows, Workspace(rows.sparkSession, "step").folder)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`materialize` variant that writes to a new directory, deleted on block exit."""
    workspace = Workspace(spark, "scratch")
    try:
        yield lambda rows: _materialize(rows, workspace.path(uuid.uuid4().hex))
    finally:
        file_system, scratch_path = storage.resolve_hadoop_path(spark, workspace.folder)
        file_system.delete(scratch_path, True)


def _materialize(rows: DataFrame, output_dir: str) -> DataFrame:
    with session_settings(rows.sparkSession, _LOW_DISK_USAGE_CONFIG):
        return stage(rows, output_dir)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to executors so that Python workers can import it without installation."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = Workspace(spark, package_dir.name).folder + ".zip"
    storage.write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


class Workspace:
    """A unique directory and database under the shared directory for one ad-hoc run's outputs."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self.name = f"{label}_{uuid.uuid4().hex[:12]}"
        self.folder = f"{shared_folder(spark)}/{self.name}"

    def path(self, name: str) -> str:
        """Return a path inside the workspace."""
        return f"{self.folder}/{name}"

    @cached_property
    def database(self) -> str:
        """The name of the workspace's database, which is created on first use."""
        ensure_database(self.spark, self.name, location=self.path("warehouse"))
        return self.name

    def table(self, name: str) -> str:
        """Return the qualified, quoted name of a table in the workspace's database."""
        return qualified(self.database, name)
