"""Versioned output tables with atomic commits."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railshed.functions.columns import quoted
from railshed.session import materialize
from railshed.sources.folders import (
    read_latest_manifest,
    list_names,
    publish_note,
    get_dir_size,
)

# Deltas are compacted into the base data above this fraction of its size, or into a single delta above this count.
MAX_CHANGED_SHARE = 0.25
MAX_CHANGE_FOLDERS = 16


class VersionedTable:
    """A directory of standard Spark output, with a manifest that tracks the current files.

    Each write goes to a new ``table_version=...`` subdirectory and becomes visible only once a
    numbered JSON manifest in ``_commits`` references it. A job that fails midway therefore leaves the
    previous version intact, and nothing is ever deleted. The manifest also lists the applied load ids. For ids
    like ``<name>@<version>`` it keeps only the latest version, so the list does not grow with every batch.

    With ``partition_by``, individual partitions can be overwritten. That column must be non-null and
    low-cardinality, such as a day, week or region code. Without it, an upsert writes only the changed rows as
    a delta, which supersedes older rows at read time (merge-on-read). Only one writer is supported at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self.file_format = file_format
        self.options = dict(options or {})

    @cached_property
    def _commit(self) -> dict:
        defaults = {"number": 0, "folders": [], "loads": [], "changes": {}, "keys": []}
        return defaults | read_latest_manifest(self.spark, f"{self.path}/_commits")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._commit["number"] > 0

    def applied_loads(self) -> list[str]:
        """Return the ids of the loads applied to the table, oldest first."""
        return list(self._commit["loads"])

    def current_folders(self) -> list[str]:
        """Return the directories in the current snapshot. A retention job may delete all other versions.

        After upserts, :meth:`compact` the table before external tools read these directories.
        """
        return [
            f"{self.path}/{folder}"
            for folder in (*self._commit["folders"], *self._commit["changes"])
        ]

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        if not self.exists():
            raise FileNotFoundError(f"No finished table at {self.path}")
        base_df = self._read(self._commit["folders"])
        if not self._commit["changes"]:
            return base_df
        unchanged_df = base_df.join(
            self._read(self._commit["changes"]), self._commit["keys"], "left_anti"
        )
        return self._latest_changes().unionByName(unchanged_df)

    def _read(self, folders: Collection[str], *extra_cols: str) -> DataFrame:
        schema = StructType.fromJson(self._commit["schema"])
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).options(
            basePath=self.path, **self.options
        )
        df = reader.load(
            [f"{self.path}/{folder}" for folder in folders], self.file_format
        )
        return df.select(*map(quoted, schema.names), *extra_cols)

    def _latest_changes(self) -> DataFrame:
        latest_first = Window.partitionBy(*self._commit["keys"]).orderBy(
            F.desc("table_version")
        )
        ranked_df = self._read(self._commit["changes"], "table_version").withColumn(
            "_age", F.rank().over(latest_first)
        )
        return ranked_df.filter("_age = 1").drop("_age", "table_version")

    def _save(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` as an uncommitted version and return its directories."""
        version = (
            f"table_version={self._commit['number'] + 1:08d}-{uuid.uuid4().hex[:8]}"
        )
        target = f"{self.path}/{version}"
        if not self.partition_by:
            rows.write.options(**self.options).save(target, self.file_format)
            return [version]
        # Rebalance to keep the file count per partition low while still splitting skewed partitions.
        writer = rows.hint("rebalance", self.partition_by).write.options(**self.options)
        writer.save(target, self.file_format, partitionBy=self.partition_by)
        return [
            f"{version}/{entry}"
            for entry in sorted(list_names(self.spark, target))
            if "=" in entry
        ]

    def _publish(self, load_id: str | None, **updates: object) -> None:
        loads = self._commit["loads"] + ([] if load_id is None else [load_id])
        latest_loads = list({load.partition("@")[0]: load for load in loads}.values())
        commit = (
            self._commit
            | updates
            | {"number": self._commit["number"] + 1, "loads": latest_loads}
        )
        publish_note(self.spark, f"{self.path}/_commits", commit)
        self._commit = commit

    def _sizes(self, folders: Collection[str]) -> dict[str, int]:
        return {
            folder: get_dir_size(self.spark, f"{self.path}/{folder}")
            for folder in folders
        }

    def write(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        replacing: Collection | None = None,
    ) -> None:
        """Overwrite the whole table with ``rows``, or only the partitions listed in ``replacing``."""
        if replacing is not None:
            self.compact()
        replaced_folders = set(self._folders_of(replacing))
        retained_folders = [
            folder
            for folder in self._commit["folders"]
            if folder not in replaced_folders
        ]
        self._publish(
            load_id,
            folders=retained_folders + self._save(rows),
            changes={},
            schema=rows.schema.jsonValue(),
        )

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        """Append ``rows`` to the table."""
        self.write(rows, load_id, replacing=())

    def upsert(
        self, rows: DataFrame, keys: list[str], load_id: str | None = None
    ) -> None:
        """Insert ``rows``, replacing any existing rows with the same non-null ``keys``.

        For unpartitioned tables, the amount written scales with the size of ``rows`` rather than the table.
        """
        if self.partition_by or not self.exists() or load_id in self._commit["loads"]:
            self.update(
                rows,
                lambda existing_df, new_df: new_df.unionByName(
                    existing_df.join(new_df, keys, "left_anti")
                ),
                load_id,
            )
            return
        if keys != self._commit["keys"]:
            self.compact()
        delta_sizes = self._commit["changes"] | self._sizes(
            self._save(rows.hint("rebalance"))
        )
        self._publish(load_id, changes=delta_sizes, keys=keys)
        if sum(delta_sizes.values()) > MAX_CHANGED_SHARE * sum(
            self._sizes(self._commit["folders"]).values()
        ):
            self.compact()
        elif len(delta_sizes) > MAX_CHANGE_FOLDERS:
            self._publish(None, changes=self._sizes(self._save(self._latest_changes())))

    def compact(self) -> None:
        """Merge upsert deltas into the base data so that each key appears only once in the table's directories."""
        if self._commit["changes"]:
            self.write(self.read().hint("rebalance"))

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        load_id: str | None = None,
    ) -> None:
        """Merge ``rows`` into the table. ``combine`` reduces existing and new rows to one row per key."""
        self.update(
            rows,
            lambda existing_df, new_df: combine(existing_df.unionByName(new_df)),
            load_id,
        )

    def update(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load_id: str | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` with ``merge_fn(existing_df, rows)``, reading no others.

        A load whose id is already recorded is skipped, which makes retries idempotent.
        """
        if load_id in self._commit["loads"]:
            return
        if not self.exists():
            self.write(merge_fn(rows.limit(0), rows), load_id)
            return
        rows = materialize(rows)
        affected_partitions = None
        if self.partition_by:
            partitions_df = rows.select(
                F.col(self.partition_by).cast("string")
            ).distinct()
            affected_partitions = [value for (value,) in partitions_df.collect()]
        existing_df = (
            self.read()
            if affected_partitions is None
            else self._read(self._folders_of(affected_partitions))
        )
        self.write(merge_fn(existing_df, rows), load_id, replacing=affected_partitions)

    def _folders_of(self, values: Collection | None) -> list[str]:
        if values is None:
            return self._commit["folders"]
        partition_dirs = {f"{self.partition_by}={value}" for value in values}
        return [
            folder
            for folder in self._commit["folders"]
            if unquote(folder.partition("/")[2]) in partition_dirs
        ]
