"""Utilities for managing small files through the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. All paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._fs = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _path(self, relative_path: str):
        return self._new_path(self._root, relative_path)

    def names(self, subdir: str) -> list[str]:
        """Return the sorted base names of non-hidden entries in ``subdir``, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(subdir))
        )
        return sorted(name for name in names if not name.startswith("."))

    def read_text(self, path: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a UTF-8 file atomically by writing a hidden temporary file and renaming it."""
        parent_dir, _, file_name = path.rpartition("/")
        temp_path = f"{parent_dir}/.{file_name}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def find(self, pattern: str) -> list[str]:
        """Return the full paths of the files and directories that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, creating the target's parent directories if needed."""
        parent_dir = self._path(target).getParent()
        if not self._fs.exists(parent_dir):
            self._fs.mkdirs(parent_dir)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target} in {self.path}.")

    def remove(self, pattern: str) -> None:
        """Recursively delete the files and directories that match a glob pattern."""
        for path in self.find(pattern):
            self._fs.delete(self._new_path(path), True)
