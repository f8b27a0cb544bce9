"""Small-file I/O and folder listings on any file system accessible to the Spark session."""

import re
import uuid
from contextlib import ExitStack

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def is_folder(self, name: str = "") -> bool:
        return self._files.getFileStatus(self._path(name)).isDirectory()

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of a subfolder's direct children, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file via a rename, so partial writes are never visible. Raise ``FileExistsError`` if it exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name}")

    def move(self, name: str, destination: str) -> None:
        """Move a subfolder into ``destination``, which is created if needed."""
        self._files.mkdirs(self._path(destination))
        if not self._files.rename(
            self._path(name), self._path(f"{destination}/{name.rpartition('/')[2]}")
        ):
            raise OSError(f"{self.uri}/{name} could not be moved")

    def create_temporary(
        self, prefix: str, cleanup_stack: ExitStack | None = None
    ) -> str:
        """Create a uniquely named subfolder, deleted when ``cleanup_stack`` closes or, by default, on application exit."""
        temp_path = self._path(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_path)
        if cleanup_stack is None:
            self._files.deleteOnExit(temp_path)
        else:
            cleanup_stack.callback(self._files.delete, temp_path, True)
        return temp_path.toString()
