"""Basic file operations on any Hadoop-compatible file system available to the session."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory, addressed by a path or a URI such as ``hdfs://...``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def children(self) -> list[str]:
        """List the names of the directory's immediate children."""
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size of all files under the path, in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when files are added, removed or replaced."""
        summary = self._fs.getContentSummary(self._path)
        modified_at = self._fs.getFileStatus(self._path).getModificationTime()
        return f"{self._path.toString()}:{summary.getFileCount()}:{summary.getLength()}:{modified_at}"

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str, temp_suffix: str) -> None:
        """Create the file atomically by renaming a temporary file. Raise if it already exists."""
        temp_path = self._path.suffix(temp_suffix)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def remove(self) -> None:
        """Delete the path recursively."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the path for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)
