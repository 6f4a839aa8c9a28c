"""File operations missing from the DataFrame API, built on the same Hadoop file systems that Spark writes to."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


class FileSystemClient:
    """Hadoop file system wrapper scoped to a root directory. Path arguments are relative to that root."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._system, _ = resolve_hadoop_path(spark, root)

    def glob(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match a glob pattern."""
        matches = self._system.globStatus(
            self._path(f"{escape_glob(self._root)}/{pattern}")
        )
        return [status.getPath().toString() for status in matches or ()]

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, non-recursively."""
        return [
            path.rpartition("/")[2] for path in self.glob(f"{escape_glob(directory)}/*")
        ]

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(f"{self._root}/{path}"))

    def create(self, path: str, content: bytes = b"") -> None:
        """Create a small file, failing if it already exists."""
        stream = self._system.create(self._path(f"{self._root}/{path}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(f"{self._root}/{path}"))

    def put_in_place(self, staging_path: str, target_path: str) -> None:
        """Atomically rename a staged file to its target path, overwriting any existing file."""
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(
            self._path(f"{self._root}/{staging_path}"),
            self._path(f"{self._root}/{target_path}"),
            options,
        )

    def remove(self, path: str) -> None:
        """Delete a directory recursively."""
        self._system.delete(self._path(f"{self._root}/{path}"), True)
