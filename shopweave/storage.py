"""Helpers for small files and JSON metadata on any file system that Spark can write to."""

from __future__ import annotations

import hashlib
import json
import re
from typing import Any

from pyspark.sql import SparkSession


def safe_file_name(text: str) -> str:
    """Sanitize arbitrary text into a readable file name, with a hash suffix to avoid collisions."""
    slug = re.sub(r"[^A-Za-z0-9]+", "_", text).strip("_")[:40]
    return f"{slug}-{hashlib.sha256(text.encode()).hexdigest()[:16]}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    if not file_system.rename(source_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_json_metadata(
    spark: SparkSession, path: str, metadata: dict[str, Any]
) -> None:
    """Write metadata to a JSON file, overwriting any existing one."""
    write_file(spark, path, json.dumps(metadata).encode())


def read_json_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read JSON metadata, or return None if it is missing or invalid (e.g. truncated by a crash)."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
