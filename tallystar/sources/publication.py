"""Publish multiple tables atomically, so readers see either all old versions or all new ones.

Tables are staged in new, unreferenced directories. Writing a single manifest then commits them
as the current release. A job that fails before the commit has no effect on readers::

    <root>/data/<table>-<id>/     immutable Parquet files
    <root>/releases/<number>.json manifest listing each table's files and directories

Only one job may publish under a root at a time. Earlier releases stay readable until an operator
deletes the paths returned by :func:`list_expired_paths`.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallystar.functions.literals import create_literal_df
from tallystar.model import LazyTables, to_ddl
from tallystar.session import run_concurrently
from tallystar.sources.storage import (
    append_journal_entry,
    read_latest_journal_entry,
    list_folder,
    read_json,
)


def read_parts(
    spark: SparkSession, types: Mapping[str, str], paths: Sequence[str]
) -> DataFrame:
    """Read Parquet files and directories into one DataFrame, which is empty if there are no paths."""
    if not paths:
        return create_literal_df(spark, [], types)
    return (
        spark.read.schema(to_ddl(types))
        .option("recursiveFileLookup", True)
        .parquet(*paths)
    )


class Release(LazyTables):
    """The tables of one release, keyed by name, with the publisher's metadata in ``notes``."""

    def __init__(
        self, spark: SparkSession, root: str, manifest: Mapping[str, Any]
    ) -> None:
        self.spark = spark
        self.root = root
        self.number: int = manifest["number"]
        self.notes: dict[str, Any] = manifest["notes"]
        self.parts: dict[str, dict[str, Any]] = manifest["tables"]
        super().__init__(self.parts, lambda name: read_parts(spark, **self.parts[name]))


def current_release(spark: SparkSession, root: str, known_number: int = 0) -> Release:
    """Return the latest release under ``root``, or an empty release numbered 0 if none exists.

    When polling, pass the last seen release number as ``known_number`` to avoid a directory listing.
    """
    manifest = read_latest_journal_entry(spark, f"{root}/releases", known_number) or {
        "number": 0,
        "notes": {},
        "tables": {},
    }
    return Release(spark, root, manifest)


def list_expired_paths(spark: SparkSession, root: str, keep: int = 2) -> list[str]:
    """List paths used only by releases older than the last ``keep``: data under ``root`` first, then manifests.

    Deleting them in order does not affect retained releases or any that a running job is still writing.
    """
    if keep < 1:
        raise ValueError("the current release must be kept")
    manifests = [
        f"{root}/releases/{name}" for name in list_folder(spark, f"{root}/releases")
    ]

    def get_data_paths(manifest_paths: Sequence[str]) -> set[str]:
        tables = (
            table
            for manifest in manifest_paths
            for table in read_json(spark, manifest)["tables"].values()
        )
        return {
            path
            for table in tables
            for path in table["paths"]
            if path.startswith(f"{root}/data/")
        }

    return (
        sorted(get_data_paths(manifests[:-keep]) - get_data_paths(manifests[-keep:]))
        + manifests[:-keep]
    )


class DraftRelease:
    """An uncommitted release. Unmodified tables carry over from ``base``."""

    def __init__(self, base: Release, notes: Mapping[str, Any] | None = None) -> None:
        self.base = base
        self.notes = dict(notes or {})
        self._parts = dict(base.parts)

    def _new_folder(self, name: str) -> str:
        return f"{self.base.root}/data/{name}-{uuid.uuid4().hex}"

    def stage_by(self, name: str, df: DataFrame, partition_column: str) -> list[str]:
        """Stage ``df`` partitioned by a column and return the partition paths, without adding them to a table."""
        path = self._new_folder(name)
        df.write.parquet(path, partitionBy=partition_column)
        return [
            f"{path}/{partition_dir}"
            for partition_dir in list_folder(self.base.spark, path)
        ]

    def define(self, name: str, types: Mapping[str, str], paths: Sequence[str]) -> None:
        """Register a table backed by existing Parquet files and directories."""
        self._parts[name] = {"types": dict(types), "paths": list(paths)}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents and return a DataFrame that reads the written files."""
        types = dict(df.dtypes)
        path = self._new_folder(name)
        df.write.parquet(path)
        self.define(name, types, [path])
        return read_parts(self.base.spark, types, [path])

    def _manifest(self, **notes: Any) -> dict[str, Any]:
        return {
            "number": self.base.number + 1,
            "notes": self.notes | notes,
            "tables": dict(self._parts),
        }

    def preview(self) -> Release:
        """Return the release that a commit would publish."""
        return Release(self.base.spark, self.base.root, self._manifest())

    def commit(self, **notes: Any) -> Release:
        """Commit this draft as the current release. Fails if another release was committed after ``base``."""
        spark = self.base.spark
        root = self.base.root
        manifest = self._manifest(**notes)
        append_journal_entry(spark, f"{root}/releases", manifest)
        return Release(spark, root, manifest)


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame]) -> Release:
    """Write tables concurrently and commit them atomically as the current release."""
    draft = DraftRelease(current_release(spark, root))
    run_concurrently(spark, lambda name: draft.write(name, tables[name]), tables)
    return draft.commit()
