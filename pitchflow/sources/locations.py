"""Path utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, overwriting it if it exists."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively. Intended only for directories the caller has just written."""
        self._files.delete(self._path, True)

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. The path must not already exist."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._files.deleteOnExit(self._path)
