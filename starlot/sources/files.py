"""Small-file access on whichever storage the session is configured for (HDFS, S3, local...)."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder accessed through the Hadoop FileSystem API.

    `location` is a fully qualified URI, so it is valid from any working directory.
    """

    def __init__(self, location: str, fs: JavaObject, jvm: JVMView):
        self.location = location
        self._storage = fs
        self._jvm = jvm

    @classmethod
    def of(cls, spark: SparkSession, location: str) -> StoragePath:
        """Resolve `location` using the session's Hadoop configuration and credentials."""
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        return cls(fs.makeQualified(path).toString(), fs, spark._jvm)

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(f"{self.location}/{name}", self._storage, self._jvm)

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def names(self) -> list[str]:
        """List the names of the folder's entries."""
        return [
            status.getPath().getName()
            for status in self._storage.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._storage.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._storage.open(self._path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._storage.create(temp_path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._storage.rename(temp_path, self._path):
            raise FileExistsError(self.location)

    @property
    def _path(self) -> JavaObject:
        return self._jvm.org.apache.hadoop.fs.Path(self.location)


class TemporaryFolder(StoragePath):
    """A new, uniquely named folder. Only these can be deleted, since this package creates them."""

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(
            f"{parent.location}/{prefix}-{uuid4().hex}", parent._storage, parent._jvm
        )

    def remove(self) -> None:
        self._storage.delete(self._path, True)

    def remove_when_application_ends(self) -> None:
        self.make_folder()
        self._storage.deleteOnExit(self._path)
