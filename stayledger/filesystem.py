"""List directories and read or write small metadata files on any file system that Spark can access."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory identified by a path or URI."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self.resolve()
        return fs.getFileStatus(path).isDirectory()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self.resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def count_files(self, pattern: str) -> int:
        """Count the entries in this directory that match a glob pattern."""
        fs, path = (self / pattern).resolve()
        return len(fs.globStatus(path) or ())

    def require_only_output(self) -> None:
        """Raise if this directory is unsafe to overwrite because it contains anything other than Spark output."""
        if self.count_files("*") != self.count_files(
            "{part-*,*=*,_SUCCESS,_temporary,.*}"
        ):
            raise FileExistsError(
                f"{self.path} holds files that are not earlier output, so it is not replaced"
            )

    def read_text(self) -> str:
        fs, path = self.resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically. An existing file is never overwritten."""
        fs, path = self.resolve()
        temp_path = path.suffix(f".{uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(self.path)

    def resolve(self) -> tuple:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
