"""Small-file I/O and directory listings on any Hadoop-compatible file system (local, HDFS, S3...)."""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

# A file or directory path, or a list of file ids as reported by a scan.
FilePaths = str | os.PathLike | list[str]


def resolve_paths(files: FilePaths) -> list[str]:
    """Convert ``files`` to paths for Spark's readers, URL-decoding and glob-escaping any file ids."""
    if not isinstance(files, list):
        return [str(files)]
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_id)) for file_id in files]


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of a directory's immediate children, or nothing if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if file_system.exists(hadoop_path):
        for status in file_system.listStatus(hadoop_path):
            yield status.getPath().getName()


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. Paths without a scheme resolve to the session's default file system."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_missing_or_empty(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory is missing or empty."""
    return next(list_names(spark, folder), None) is None


def get_dir_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = _locate(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory, creating parent directories as needed. Fails if the target exists."""
    file_system, source = _locate(spark, path)
    _, target = _locate(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read one small JSON file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create one small JSON file. Fails if it already exists."""
    file_system, target = _locate(spark, path)
    temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if file_system.exists(target) or not file_system.rename(temp_path, target):
        raise FileExistsError(f"{path} has already been written by another run")


def publish_note(spark: SparkSession, folder: str, note: dict) -> None:
    """Write ``note`` to a directory of numbered manifests. Fails if its ``number`` is already in use."""
    publish_json(spark, f"{folder}/{note['number']:08d}.json", note)


def read_latest_manifest(spark: SparkSession, folder: str) -> dict:
    """Return the highest-numbered manifest in a directory, or an empty dict if there is none."""
    names = [name for name in list_names(spark, folder) if name.endswith(".json")]
    return read_json(spark, f"{folder}/{max(names)}") if names else {}
