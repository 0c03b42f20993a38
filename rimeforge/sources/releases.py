"""Releases: versioned sets of Parquet tables that are published atomically.

Tables are written to uniquely named folders. A release is committed by writing a small manifest
that lists those folders, and readers rely only on the latest manifest::

    <root>/tables/<table>-<random>/part-*.parquet
    <root>/_versions/0000000001.json

Nothing is ever overwritten or deleted. An interrupted job leaves only unreferenced folders, so it
is safe to rerun, and readers of one version are isolated from later versions.
A release supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from rimeforge.errors import NotPublishedError, TargetExistsError
from rimeforge.schemas import LOOKUP_KEYS
from rimeforge.sources.folders import Folder
from rimeforge.sources.tables import Buckets, write_table

_MANIFEST_GLOB = "_versions/*.json"


def _manifest_name(version: int) -> str:
    return f"_versions/{version:010d}.json"


def _parse_partition_id(path: str) -> int:
    return int(path.rpartition("/part=")[2])


class _TableSet:
    """Named tables under a root folder, with job metadata stored in ``notes``."""

    def __init__(
        self, spark: SparkSession, root: str, version: int, manifest: Mapping[str, Any]
    ) -> None:
        self.spark = spark
        self.root = root
        self.version = version
        self.notes: dict[str, Any] = dict(manifest.get("notes", {}))
        self._tables: dict[str, dict] = dict(manifest.get("tables", {}))
        self._folder = Folder(spark, root)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return a table's folders as listed in the manifest, in the order they were added."""
        return list(self._entry(name)["paths"])

    def paths(self, name: str) -> list[str]:
        """Return the fully qualified paths of a table's Parquet folders and files."""
        root = self._folder.path()
        return [
            path if ":/" in path else f"{root}/{path}" for path in self.folders(name)
        ]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def table(
        self, name: str, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions of a partitioned table."""
        paths = [
            path
            for path in self.paths(name)
            if partition_ids is None or _parse_partition_id(path) in partition_ids
        ]
        if buckets := self.buckets(name):
            return buckets.read(self.spark, self.schema(name), *paths)
        return self.spark.read.schema(self.schema(name)).parquet(*paths)

    def split(self, name: str, n_folders: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows in a table's first ``n_folders`` folders and the rows appended later."""
        paths = self.paths(name)
        read_parquet = self.spark.read.schema(self.schema(name)).parquet
        return read_parquet(*paths[:n_folders]), read_parquet(*paths[n_folders:])

    def buckets(self, name: str) -> Buckets | None:
        bucket_spec = self._entry(name).get("buckets")
        return bucket_spec and Buckets(**bucket_spec)

    def n_checked(self, name: str) -> int:
        """Return how many leading folders have jointly passed the table's key and rule checks."""
        return self._entry(name).get("checked", 0)

    def folders_by_part(self, name: str) -> Counter[int]:
        """Count a table's folders per partition. The result is empty if the table is missing."""
        return Counter(
            map(_parse_partition_id, self.paths(name)) if name in self else ()
        )

    def content_version(self, name: str) -> str:
        """Return a version token that changes on every write to a table except ``rearrange``."""
        entry = self._entry(name)
        return (
            entry.get("content")
            or hashlib.sha256(repr(entry["paths"]).encode()).hexdigest()
        )

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise NotPublishedError(
                f"{self.root} has no table {name}, only {self.table_names()}"
            )
        return self._tables[name]

    def _manifest(self) -> dict[str, Any]:
        return {"tables": self._tables, "notes": self.notes}


class Release(_TableSet):
    """An immutable published version."""

    def revise(self) -> Draft:
        """Start a draft of the next version from this version's tables and notes."""
        return Draft(self.spark, self.root, self.version + 1, self._manifest())


class Draft(_TableSet):
    """An uncommitted version, invisible to readers until ``publish`` is called."""

    def write(self, **tables: DataFrame) -> None:
        """Write tables concurrently, replacing any existing tables with the same names."""
        self._tables.update(self._write_all(tables))

    def append(self, **tables: DataFrame) -> None:
        """Append rows to tables without rewriting existing data, creating tables as needed."""
        conformed = {
            name: df.to(self.schema(name)) if name in self else df
            for name, df in tables.items()
        }
        for name, entry in self._write_all(conformed).items():
            if name in self:
                entry["paths"] = self.folders(name) + entry["paths"]
                entry["checked"] = self.n_checked(name)
            self._tables[name] = entry

    def rearrange(self, **tables: DataFrame) -> None:
        """Rewrite tables with the same rows in a new layout, preserving their content versions."""
        for name, entry in self._write_all(tables).items():
            entry["checked"] = int(self.n_checked(name) == len(self.folders(name)))
            self._tables[name] = {**entry, "content": self.content_version(name)}

    def write_buckets(self, name: str, df: DataFrame, buckets: Buckets) -> None:
        """Create or replace a bucketed table, recording its bucket spec for any session to use."""
        folder = f"tables/{name}-{uuid.uuid4().hex}"
        buckets.write(df, self._folder.path(folder))
        schema = df.schema.toNullable().jsonValue()
        self._tables[name] = {
            "schema": schema,
            "paths": [folder],
            "buckets": asdict(buckets),
        }

    def mark_checked(self, *names: str) -> None:
        """Record that tables passed their key and rule checks, so only new rows need validation."""
        for name in names:
            self._tables[name] = {
                **self._entry(name),
                "checked": len(self.folders(name)),
            }

    def write_parts(
        self, name: str, df: DataFrame, partition_id: Column, replacing: Collection[int]
    ) -> None:
        """Add rows to an integer-partitioned table, overwriting the partitions in ``replacing``."""
        folder = f"tables/{name}-{uuid.uuid4().hex}"
        partitioned_df = df.withColumn("part", partition_id).hint("rebalance", "part")
        partitioned_df = partitioned_df.sortWithinPartitions("part", df.columns[0])
        partitioned_df.write.partitionBy("part").parquet(self._folder.path(folder))
        existing_paths = self._tables[name]["paths"] if name in self else []
        paths = [
            path
            for path in existing_paths
            if _parse_partition_id(path) not in replacing
        ]
        paths += [
            f"{folder}/{subdir}" for subdir in self._folder.names(f"{folder}/part=*")
        ]
        self._tables[name] = {
            "schema": df.schema.toNullable().jsonValue(),
            "paths": paths,
        }

    def once(self, step: str, write_tables: Callable[[], None]) -> None:
        """Run a step that writes to this draft, or reuse its output from a previous run here.

        The step name must uniquely identify its input, or a later run would reuse stale tables.
        """
        checkpoint_file = f"_steps/{step}.json"
        if self._folder.exists(checkpoint_file):
            self._tables.update(self._folder.read_json(checkpoint_file))
        else:
            write_tables()
            self._folder.create_json(checkpoint_file, self._tables)

    def adopt(self, name: str, paths: Iterable[str], schema: StructType) -> None:
        """Register an existing Parquet table in place, without copying it."""
        absolute_paths = [Folder(self.spark, path).path() for path in paths]
        self._tables[name] = {"schema": schema.jsonValue(), "paths": absolute_paths}

    def project(self, name: str, source: str, schema: StructType) -> None:
        """Register a column subset of ``source`` as a separate table backed by the same files."""
        self._tables[name] = {**self._tables[source], "schema": schema.jsonValue()}

    def publish(self) -> Release:
        """Commit the draft. Fails if another job has already published this version."""
        try:
            self._folder.create_json(_manifest_name(self.version), self._manifest())
        except FileExistsError as error:
            message = f"version {self.version} of {self.root} is already published"
            raise TargetExistsError(message) from error
        return Release(self.spark, self.root, self.version, self._manifest())

    def _write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, dict]:
        def write_one(name: str) -> dict:
            folder = f"tables/{name}-{uuid.uuid4().hex}"
            schema = tables[name].schema.toNullable()
            write_table(
                tables[name],
                schema,
                self._folder.path(folder),
                LOOKUP_KEYS.get(name, ()),
            )
            return {"schema": schema.jsonValue(), "paths": [folder]}

        # Each wrapper holds its own copy of the job properties; threads must not share one.
        with ThreadPoolExecutor() as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(write_one), name
                )
                for name in tables
            }
            return {name: future.result() for name, future in futures.items()}


def is_published(spark: SparkSession, root: str) -> bool:
    """Return whether any version has been published at ``root``."""
    return Folder(spark, root).last_name(_MANIFEST_GLOB) is not None


def open_release(spark: SparkSession, root: str, version: int | None = None) -> Release:
    """Open the given or latest version at ``root``. Raises ``NotPublishedError`` if missing."""
    folder = Folder(spark, root)
    manifest_file = folder.last_name(
        _MANIFEST_GLOB if version is None else _manifest_name(version)
    )
    if manifest_file is None:
        requested = "release" if version is None else f"version {version}"
        raise NotPublishedError(f"{root} holds no published {requested}")
    version = int(manifest_file.removesuffix(".json"))
    return Release(spark, root, version, folder.read_json(_manifest_name(version)))


def begin_release(spark: SparkSession, root: str) -> Draft:
    """Start a draft of version 1 in a folder that is new, empty or left by an interrupted job."""
    if is_published(spark, root):
        raise TargetExistsError(f"{root} already holds a published release")
    if set(Folder(spark, root).names("[!_.]*")) - {"tables"}:
        raise TargetExistsError(f"{root} already holds other data")
    return Draft(spark, root, 1, {})
