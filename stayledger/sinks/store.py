"""Parquet table store with atomic multi-table commits.

Incremental loads write several tables per step and may fail between any two writes. Each step therefore writes
only its changes to new directories, then publishes one small manifest listing the active directories.
A step that fails before publishing leaves no visible changes and is safe to retry.

    <root>/<table>/<commit>-<attempt>/part-*.parquet
    <root>/_commits/<commit>.json

A store supports one writer at a time. This module never deletes files; directories not referenced by the
latest manifest can be expired by the storage system's retention policy.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayledger.filesystem import Location
from stayledger.operators.joins import join_null_safe
from stayledger.operators.key_filter import bloom_semi_join, bloom_anti_join
from stayledger.operators.sizing import fits_broadcast
from stayledger.session import run_concurrently, apply_runtime_settings

# Each upsert or delete commit adds read overhead, so a table is compacted once it has more than this many.
MAX_REMOVALS = 32


class Store:
    """A snapshot of the tables under ``root``, loaded on open and updated by commits made through this instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_runtime_settings(spark)
        self.root = root
        self._log = Location(spark, root) / "_commits"
        manifest_files = [name for name in self._log.names() if name.endswith(".json")]
        empty_manifest = {"commit": 0, "tables": {}, "progress": {}}
        self._manifest = (
            json.loads((self._log / manifest_files[-1]).read_text())
            if manifest_files
            else empty_manifest
        )

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def tables(self) -> list[str]:
        return sorted(self._manifest["tables"])

    def progress(self, name: str) -> int | str | None:
        """Return the last committed value of the progress marker ``name``, if any."""
        return self._manifest["progress"].get(name)

    def read(self, table: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table, excluding rows that a later commit superseded or deleted.

        If ``matching`` is given, semi-join to it on all of its columns. Bloom filters identify rows that cannot match
        or cannot have been deleted during the scan, so shuffle size does not grow with the table.
        """
        if table not in self:
            raise LookupError(
                f"The store at {self.root} has no table {table}; it has {self.tables()}"
            )
        entry = self._manifest["tables"][table]
        df = self._scan(entry, "added")
        keys = entry["keys"]
        if matching is not None:
            df = bloom_semi_join(df, matching, matching.columns)
        if entry["removed"]:
            tombstones_df = self._scan(entry, "removed").selectExpr(
                *keys, "_commit AS _removed_in"
            )
            df = _apply_tombstones(
                df,
                (
                    tombstones_df
                    if matching is None
                    else bloom_semi_join(tombstones_df, df, keys)
                ),
                keys,
            )
        if matching is not None:
            df = join_null_safe(df, matching.distinct(), matching.columns, "left_semi")
        return df.drop("_commit")

    @contextmanager
    def commit(self, **progress: int | str) -> Iterator["Commit"]:
        """Buffer changes, then write them and publish them atomically with the ``progress`` markers."""
        commit = Commit(deepcopy(self._manifest))
        commit.manifest["commit"] += 1
        commit.manifest["progress"].update(progress)
        yield commit
        commit_number = commit.manifest["commit"]
        if commit.writes:
            run_concurrently(
                self.spark,
                *(
                    partial(self._write, *write, commit_number)
                    for write in commit.writes.items()
                ),
            )
        (self._log / f"{commit_number:010d}.json").publish_text(
            json.dumps(commit.manifest)
        )
        self._manifest = commit.manifest
        if tables_to_compact := [
            name
            for name, entry in self._manifest["tables"].items()
            if len(entry["removed"]) > MAX_REMOVALS
        ]:
            self.compact(*tables_to_compact)

    def compact(self, *tables: str) -> None:
        """Compact the given tables (all by default), merging each table's commits into a single directory."""
        with self.commit() as commit:
            for table in tables or self.tables():
                commit.replace(table, self.read(table))

    def _scan(self, entry: dict, change: str) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(entry["schema"]).add("_commit", "integer")
        )
        return reader.parquet(*(f"{self.root}/{folder}" for folder in entry[change]))

    def _write(self, folder: str, df: DataFrame, number: int) -> None:
        df.withColumn("_commit", F.lit(number)).write.parquet(f"{self.root}/{folder}")


class Commit:
    """The pending changes of one transaction. DataFrames read from the store reflect the pre-commit snapshot."""

    def __init__(self, manifest: dict):
        self.manifest = manifest
        self.writes: dict[str, DataFrame] = {}

    def append(self, table: str, df: DataFrame) -> None:
        new_entry = {
            "schema": df.schema.jsonValue(),
            "added": [],
            "removed": [],
            "keys": [],
        }
        self.manifest["tables"].setdefault(table, new_entry)["added"].append(
            self._folder_for(table, df)
        )

    def replace(self, table: str, df: DataFrame) -> None:
        self.manifest["tables"].pop(table, None)
        self.append(table, df)

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key. ``df`` must be unique on ``keys``."""
        self.append(table, df)
        entry = self.manifest["tables"][table]
        if len(entry["added"]) > 1:
            entry.update(
                keys=list(keys), removed=[*entry["removed"], entry["added"][-1]]
            )

    def remove(self, table: str, keys: DataFrame) -> None:
        """Delete previously committed rows that match a row in ``keys``."""
        entry = self.manifest["tables"][table]
        entry.update(
            keys=keys.columns,
            removed=[*entry["removed"], self._folder_for(table, keys)],
        )

    def _folder_for(self, table: str, df: DataFrame) -> str:
        folder = f"{table}/{self.manifest['commit']:010d}-{uuid4().hex[:12]}"
        self.writes[folder] = df
        return folder


def _apply_tombstones(
    df: DataFrame, tombstones_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    def drop_deleted_rows(candidates_df: DataFrame) -> DataFrame:
        return join_null_safe(
            candidates_df,
            tombstones_df,
            keys,
            "left_anti",
            also="_commit < _removed_in",
        )

    if fits_broadcast(tombstones_df):
        return drop_deleted_rows(df)
    return bloom_anti_join(df, tombstones_df, keys).union(
        drop_deleted_rows(bloom_semi_join(df, tombstones_df, keys))
    )
