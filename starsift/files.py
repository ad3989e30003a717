"""Helpers for marker files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching the glob ``pattern``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        matches = self._fs.listStatus(self._path, self._hadoop.GlobFilter(pattern))
        return sorted(status.getPath().getName() for status in matches)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as text, returning an empty string if it is missing."""
        return self.read_bytes().decode() if self.exists() else ""

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str = "") -> None:
        self.write_bytes(text.encode())

    def replace_text(self, text: str) -> None:
        """Write ``text`` atomically, so a crash leaves either the old content or the new content."""
        temp_file = HadoopPath(self._spark, f"{self._path}.next")
        temp_file.write_text(text)
        rename_options = self._spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 1
        )
        rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(temp_file._path, self._path, rename_options)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: str) -> None:
        if not self._fs.rename(self._path, self._hadoop.Path(target)):
            raise OSError(f"could not move {self._path} to {target}")


class TemporaryFolder(HadoopPath):
    """A uniquely named temporary directory. This is the only kind of path the library deletes.

    It is deleted when the application exits or, if used as a context manager, when the ``with`` block ends.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
