"""Hadoop file system operations that Spark's readers and writers do not provide."""

import json
import re
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def generate_unique_name(prefix: str) -> str:
    """Return a name that is unique across runs and is a valid SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder whose entries are addressed by relative path. Handles metadata only, not rows."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(location)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(root).toString().rstrip("/")

    def path(self, name: str = "") -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.location}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._at(name))

    def make(self, name: str = "") -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List a folder's entries in sorted order, excluding those that Spark treats as hidden."""
        if not self.exists(name):
            return []
        entries = [
            status.getPath().getName() for status in self._fs.listStatus(self._at(name))
        ]
        return sorted(entry for entry in entries if entry[0] not in "._")

    def modified(self, name: str) -> int:
        """Return a file's modification time in milliseconds, per the file system's clock."""
        return self._fs.getFileStatus(self._at(name)).getModificationTime()

    def move(self, source: str, target: str, into: "Folder | None" = None) -> None:
        """Move an entry within this folder or ``into`` another. No-op if the target exists."""
        destination = (into or self)._at(target)
        if self._fs.exists(destination):
            return
        parent = destination.getParent()
        if not self._fs.exists(parent):
            self._fs.mkdirs(parent)
        try:
            if not self._fs.rename(self._at(source), destination):
                raise OSError(
                    f"cannot move {self.path(source)} to {destination.toString()}"
                )
        except (OSError, Py4JJavaError):
            # A concurrent process may have already completed the same move.
            if not self._fs.exists(destination):
                raise

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON file in place. Not atomic: readers may see a partial write."""
        stream = self._fs.create(self._at(name), True)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def publish_json(self, name: str, value: Any) -> None:
        """Create a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = generate_unique_name("_draft")
        self.write_json(temp_name, value)
        target = self._at(name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._at(temp_name), target):
            self._fs.delete(self._at(temp_name), False)
            raise FileExistsError(self.path(name))

    def _at(self, name: str):
        return self._path_class(self.path(name))


class ManagedFolder(Folder):
    """A new, uniquely named folder. The current run owns its contents and can safely delete them."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = generate_unique_name(prefix)
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self, location: str) -> None:
        """Recursively delete this folder or a path under it. Raise ``ValueError`` for other paths."""
        target = self._fs.makeQualified(self._path_class(location))
        if not f"{target.toString()}/".startswith(self.path()):
            raise ValueError(f"{location} was not made by this run")
        self._fs.delete(target, True)
