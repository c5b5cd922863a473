"""Hadoop file system operations that DataFrame readers and writers do not provide."""

import json
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system the session can access. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        hadoop_path = self._path_class(str(path))
        self._store = hadoop_path.getFileSystem(self._settings)
        self.uri: str = self._store.makeQualified(hadoop_path).toString().rstrip("/")

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._store.mkdirs(self._path(""))

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._store.exists(self._path(name))

    def children(self, name: str) -> list[str]:
        """The names directly inside a subfolder; none if it does not exist."""
        if not self.has(name):
            return []
        return [
            status.getPath().getName()
            for status in self._store.listStatus(self._path(name))
        ]

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory. Only use on paths the caller just created."""
        self._store.delete(self._path(name), True)

    def read_json(self, name: str) -> Any:
        """Parse a small JSON file, or return None if it does not exist."""
        if not self.has(name):
            return None
        stream = self._store.open(self._path(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON file via a temp file, so an interrupted write keeps the old value."""
        temp_path = self._path(f"{name}.draft")
        target_path = self._path(name)
        stream = self._store.create(temp_path)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            target_path.toUri(), self._settings
        )
        context.rename(temp_path, target_path, options)
