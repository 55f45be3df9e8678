"""Directory listings and small metadata file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
import uuid
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

# The folder name Spark uses for a null or empty partition value.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return Hadoop's ``Path`` class and the ``FileSystem`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    return hadoop_path, hadoop_path(path).getFileSystem(
        spark._jsc.hadoopConfiguration()
    )


def locate_file(spark: SparkSession, path: str) -> str | None:
    """Return the fully qualified, unescaped URI of ``path``, or None if there is no such file."""
    hadoop_path, fs = _resolve_filesystem(spark, path)
    qualified_path = fs.makeQualified(hadoop_path(path))
    return qualified_path.toString() if fs.isFile(qualified_path) else None


class Folder:
    """A folder identified by a path or URI. Its methods never delete or overwrite files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path, self._system = _resolve_filesystem(spark, self.path)

    def _locate(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether ``name`` exists in this folder."""
        return self._system.exists(self._locate(name))

    def entries(self, name: str = "") -> list[str]:
        """List the entry names in this folder or in the subfolder ``name``."""
        if not self.exists(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._locate(name))
        ]

    def partitions(self, column: str, name: str = "") -> dict[str, str]:
        """Map each unescaped partition value to the path of its ``column=value`` folder."""
        parent = f"{self.path}/{name}".rstrip("/")
        paths = {}
        for entry in self.entries(name):
            key, _, value = entry.partition("=")
            if key == column:
                paths["" if value == _EMPTY_PARTITION else unquote(value)] = (
                    f"{parent}/{entry}"
                )
        return paths

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a small JSON file; see :meth:`create_text`."""
        self.create_text(name, json.dumps(content, indent=1))

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = posixpath.join(
            posixpath.dirname(name), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not already exist."""
        target = self._locate(new_name)
        if not self._system.exists(target.getParent()):
            self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._locate(name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name}")
