"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed using the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def full_path(self) -> str:
        """Return the fully qualified path, which resolves the same way wherever a job runs."""
        return self._files.makeQualified(self._root).toString()

    def is_mounted(self) -> bool:
        """Return whether the directory uses the `file` scheme, as on a local disk or NFS mount."""
        return self._files.getUri().getScheme() == "file"

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._root)

    def visible_names(self) -> list[str]:
        """List the names of entries that Spark does not treat as hidden."""
        if not self._files.exists(self._root):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._files.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._child(name), False)) as stream:
            stream.write(text.encode())

    def rename(self, name: str, new_name: str) -> bool:
        """Rename an entry, returning False if the target exists or the rename fails."""
        target = self._child(new_name)
        return not self._files.exists(target) and self._files.rename(
            self._child(name), target
        )

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries the caller created in this run."""
        self._files.delete(self._child(name), True)
