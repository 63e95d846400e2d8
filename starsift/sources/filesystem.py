"""Hadoop file system operations that Spark's readers and writers don't provide."""

import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """The Hadoop file system for ``location``, using the session's credentials and settings."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small file atomically, or raise ``FileExistsError`` if the path exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            self._files.delete(temp_path, False)
            raise FileExistsError(path)

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Return a handle to a uniquely named folder under ``parent``, without creating it."""
        return OwnFolder(self._files, self._path(parent, f"{prefix}-{uuid4().hex}"))


class OwnFolder:
    """A folder owned by this run. The library never deletes any other folders."""

    def __init__(self, fs, path):
        self._files = fs
        self._path = path
        self.path: str = path.toString()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and mark it for deletion when the application exits."""
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)


def path_of(uri: str) -> str:
    """Convert a file URI reported by Spark to the path format of ``FileSystem.absolute``."""
    return unquote(uri).replace(":///", ":/", 1)


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
