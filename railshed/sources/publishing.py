"""Replace a directory with three renames, regardless of how many files it contains.

A directory ``<name>`` is staged under its sibling ``_<name>.versions``. Renaming the completed staging directory
to ``next`` is the commit point. The old directory is then archived, and ``next`` is moved into place.
A run that fails at any point therefore leaves one complete version, which :func:`find_published_dir` locates.
Nothing is deleted, and only one writer per directory is supported at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from railshed.sources.folders import exists, is_missing_or_empty, qualified, rename

FINISHED = "_SUCCESS"


def _version_path(spark: SparkSession, path: str, name: str) -> str:
    parent, _, dir_name = qualified(spark, path).rpartition("/")
    return f"{parent}/_{dir_name}.versions/{name}"


def _new_version_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def find_published_dir(spark: SparkSession, path: str) -> str | None:
    """Return the latest complete version's directory, if any. This is ``path`` unless a swap was interrupted."""
    candidates = (_version_path(spark, path, "next"), str(path))
    return next(
        (
            candidate
            for candidate in candidates
            if exists(spark, f"{candidate}/{FINISHED}")
        ),
        None,
    )


def recover_interrupted_publish(spark: SparkSession, path: str) -> None:
    """Complete an interrupted swap so that external tools can also find the directory. No-op if none is pending."""
    pending_dir = _version_path(spark, path, "next")
    if exists(spark, pending_dir):
        if exists(spark, path):
            rename(
                spark,
                path,
                _version_path(spark, path, f"superseded-{_new_version_id()}"),
            )
        rename(spark, pending_dir, path)


def publish_dir(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call ``write`` to populate a staging directory, including ``_SUCCESS``, then swap it in at ``path``.

    Fails if ``path`` contains files but no ``_SUCCESS`` marker, since it is then not a previous output.
    """
    recover_interrupted_publish(spark, path)
    if not exists(spark, f"{path}/{FINISHED}") and not is_missing_or_empty(spark, path):
        raise FileExistsError(
            f"{path} holds files that are not a finished table, and is left alone"
        )
    staging_dir = _version_path(spark, path, f"draft-{_new_version_id()}")
    write(staging_dir)
    rename(spark, staging_dir, _version_path(spark, path, "next"))
    recover_interrupted_publish(spark, path)
