"""Versioned Parquet tables with exactly-once merges, keyed by load ID.

Layout under the table root::

    data/       one immutable directory per write
    versions/   one small manifest per commit, listing the table's data directories
    applied/    one empty marker file per applied load

Each load is written once, to a new directory, and becomes visible when its manifest is created. Commits are
therefore atomic, and readers get snapshot isolation. Concurrent writers are not supported. This module never
deletes data: ``unused_folders`` lists the directories that a retention job may remove.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, trunc
from pyspark.sql.types import StructType

from tallyline.session import persisted, create_summary_df
from tallyline.sources import files
from tallyline.sources.parquet import store

_MARKER_PREFIX = "load-"
_PARTITION = "partition"
_COMPACTION_GAIN = 4


def truncate_to_month(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month, for use as a partition value."""
    return trunc(col(column).cast("date"), "month")


class _VersionedTable:
    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._root = root
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)

    def applied_loads(self) -> list[str]:
        """Return the IDs of all loads applied to the table."""
        markers = files.list_names(self._spark, files.join(self._root, "applied"))
        return sorted(
            {unquote(name.removeprefix(_MARKER_PREFIX)) for name in markers}
            | {*self._latest()["loads"]}
        )

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the latest version. Delete them only while no job uses the table."""
        referenced = {folder.split("/")[0] for folder in self._latest()["folders"]}
        return [
            self._data(name)
            for name in files.list_names(self._spark, self._data())
            if name not in referenced
        ]

    def _folders_before(self, load: str) -> dict | None:
        """Return the current data directories, or None if ``load`` was already applied."""
        manifest = self._latest()
        for committed_load in manifest["loads"]:
            files.touch(self._spark, self._marker(committed_load))
        return (
            None
            if files.exists(self._spark, self._marker(load))
            else manifest["folders"]
        )

    def _commit(self, load: str, folders: dict) -> None:
        """Write a new manifest, which records ``load`` as applied until the next merge creates its marker file."""
        files.create_text(
            self._spark,
            self._version(self._versions()),
            json.dumps({"loads": [load], "folders": folders}),
        )

    def _latest(self) -> dict:
        text = files.read_text(self._spark, self._version(self._versions() - 1))
        return json.loads(text) if text else {"loads": [], "folders": {}}

    def _versions(self) -> int:
        """Count the versions by exponential search, which relies on version numbers being contiguous."""

        def is_missing(version: int) -> bool:
            return not files.exists(self._spark, self._version(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _rows_in(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_summary_df(self._spark, [], self._schema.toDDL())
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(self._data, folders))

    def _data(self, *parts: str) -> str:
        return files.join(self._root, "data", *parts)

    def _version(self, version: int) -> str:
        return files.join(self._root, "versions", f"{version}.json")

    def _marker(self, load: str) -> str:
        return files.join(self._root, "applied", _MARKER_PREFIX + quote(load, safe=""))


class PartitionedTable(_VersionedTable):
    """A copy-on-write table, unique on ``keys`` and partitioned by a date or integer column derived from them.

    Each load rewrites only the affected partitions, which suits time-based keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        partition_by: str,
    ):
        super().__init__(spark, root, schema, keys)
        self._partition = partition_by

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        return self._rows_in(list(self._latest()["folders"]))

    def upsert(
        self,
        load: str,
        rows: DataFrame,
        keep: Callable[[DataFrame], DataFrame] | None = None,
    ) -> bool:
        """Upsert ``rows`` by key. Return False if ``load`` was already applied.

        If given, ``keep`` receives the affected partitions after the merge and returns the rows to write.
        """

        def apply_upsert(existing_df: DataFrame) -> DataFrame:
            join_condition = [
                existing_df[key].eqNullSafe(rows[key]) for key in self._keys
            ]
            merged_df = (
                existing_df.join(rows, join_condition, "left_anti")
                .select(rows.columns)
                .unionByName(rows)
            )
            return keep(merged_df) if keep else merged_df

        return self._merge(load, rows, apply_upsert)

    def accumulate(
        self, load: str, rows: DataFrame, aggregates: Sequence[Column]
    ) -> bool:
        """Aggregate ``rows`` with the existing rows by key. Return False if ``load`` was already applied."""
        group_cols = list(dict.fromkeys([*self._keys, self._partition]))
        return self._merge(
            load,
            rows,
            lambda df: df.unionByName(rows).groupBy(group_cols).agg(*aggregates),
        )

    def _merge(
        self, load: str, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> bool:
        partitions = self._folders_before(load)
        if partitions is None:
            return False
        partition_col = col(self._partition).cast("string")
        write_id = uuid.uuid4().hex
        with persisted(rows):
            affected = {
                partition
                for (partition,) in rows.select(partition_col).distinct().collect()
            }
            if None in affected:
                raise ValueError(f"load {load} has rows without a {self._partition}")
            merged_df = merge_fn(
                self._rows_in(
                    [folder for folder in partitions if partitions[folder] in affected]
                )
            )
            # Rebalancing coalesces small partitions into one task and splits skewed ones across tasks.
            rebalanced_df = (
                merged_df.to(self._schema)
                .withColumn(_PARTITION, partition_col)
                .hint("rebalance", _PARTITION)
            )
            store(rebalanced_df, self._data(write_id), partition_by=[_PARTITION])
        unchanged = {
            folder: partition
            for folder, partition in partitions.items()
            if partition not in affected
        }
        written = (
            entry.partition("=")
            for entry in files.list_names(self._spark, self._data(write_id))
        )
        self._commit(
            load,
            unchanged
            | {
                f"{write_id}/{_PARTITION}={value}": value
                for *_, value in written
                if value
            },
        )
        return True


class MergeOnReadTable(_VersionedTable):
    """A table, unique on ``keys``, stored as layers that are merged on read. Suits updates to scattered keys.

    Each load is appended as a new layer, so write cost scales with the load rather than the table. Rows with the
    same key are combined using ``aggregates``, defaulting to last write wins. The newest layers are compacted once
    their total size is four times that of the oldest among them, which limits both read and write amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        aggregates: Sequence[Column] = (),
    ):
        super().__init__(spark, root, schema, keys)
        latest_value_aggs = [
            max_by(name, "_layer").alias(name)
            for name in self._schema.names
            if name not in keys
        ]
        self._aggregates = list(aggregates) or latest_value_aggs

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        return self._merged(list(self._latest()["folders"]))

    def add(self, load: str, rows: DataFrame) -> bool:
        """Upsert ``rows``, which must have unique keys. Return False if ``load`` was already applied."""
        sizes = self._folders_before(load)
        if sizes is None:
            return False
        sizes |= self._new_layer(rows)
        layers = list(sizes)
        remaining_rows = sum(sizes.values())
        for i, layer in enumerate(layers):
            if sizes[layer] * _COMPACTION_GAIN <= remaining_rows:
                sizes = {older: sizes[older] for older in layers[:i]} | self._new_layer(
                    self._merged(layers[i:])
                )
                break
            remaining_rows -= sizes[layer]
        self._commit(load, sizes)
        return True

    def _new_layer(self, rows: DataFrame) -> dict[str, int]:
        write_id = uuid.uuid4().hex
        row_count = store(rows.to(self._schema), self._data(write_id)).count()
        return {write_id: row_count} if row_count else {}

    def _merged(self, layers: Sequence[str]) -> DataFrame:
        if len(layers) < 2:
            return self._rows_in(layers)
        layer_dfs = (
            self._rows_in([layer]).withColumn("_layer", lit(i))
            for i, layer in enumerate(layers)
        )
        return (
            reduce(DataFrame.unionByName, layer_dfs)
            .groupBy(self._keys)
            .agg(*self._aggregates)
            .to(self._schema)
        )
