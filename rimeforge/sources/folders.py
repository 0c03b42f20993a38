"""File utilities for any file system Spark can access (local, HDFS, object stores)."""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet. File names may be nested relative paths."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = hadoop_path.getFileSystem(self._settings)
        self._root = self._fs.makeQualified(hadoop_path)

    def _child(self, name: str):
        return self._new_path(self._root, name)

    def path(self, name: str = ".") -> str:
        """Return the fully qualified path of ``name`` for Spark readers and writers."""
        return self._child(name).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the paths matching a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern))
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)`` without fetching the others."""
        statuses = self._fs.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def find(self, pattern: str, min_bytes: int = 1) -> Iterator[str]:
        """Recursively yield matching file and folder paths, skipping files below ``min_bytes``."""
        depth_prefix = ""
        while self._fs.globStatus(self._child(f"{depth_prefix}*")):
            for status in (
                self._fs.globStatus(self._child(depth_prefix + pattern)) or ()
            ):
                if status.isDirectory() or status.getLen() >= min_bytes:
                    yield status.getPath().toString()
            depth_prefix += "*/"

    def is_file(self) -> bool:
        return self._fs.isFile(self._root)

    def read(self, name: str) -> bytes:
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def read_json(self, name: str) -> Any:
        return json.loads(self.read(name))

    def create(self, name: str, content: bytes) -> None:
        """Write a new file."""
        with closing(self._fs.create(self._child(name), False)) as stream:
            stream.write(content)

    def create_from(self, name: str, source_paths: Iterable[str]) -> None:
        """Concatenate files from any file system by streaming them into a new file."""
        with closing(self._fs.create(self._child(name), False)) as stream:
            for path in map(self._new_path, source_paths):
                with closing(path.getFileSystem(self._settings).open(path)) as source:
                    source.transferTo(stream)

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"_pending/{uuid.uuid4().hex}.json"
        self.create(temp_name, json.dumps(content, indent=1).encode())
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file. Raises ``FileExistsError`` instead of overwriting the target."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if not self._fs.exists(target) and self._fs.rename(self._child(name), target):
            return
        if self._fs.exists(target):
            raise FileExistsError(self.path(new_name))
        raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")


class TemporaryFolder(Folder):
    """A new subfolder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(
            spark, Folder(spark, parent).path(f"{prefix}-{uuid.uuid4().hex}")
        )
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)
        self._handed_out: set[str] = set()

    def new_path(self, label: str) -> str:
        """Allocate a unique path in the folder."""
        path = self.path(f"{label}-{uuid.uuid4().hex}")
        self._handed_out.add(path)
        return path

    def remove(self, path: str) -> None:
        """Delete a path from ``new_path`` immediately. Raises ``KeyError`` for any other path."""
        self._handed_out.remove(path)
        self._fs.delete(self._new_path(path), True)
