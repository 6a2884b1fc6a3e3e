"""File utilities for any file system that Spark supports: HDFS, an object store or a local disk."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, to_json, xxhash64


class SharedPath:
    """A Hadoop path wrapper for file operations other than reading and writing DataFrames."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._path).toUri().toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = self._file_system.listStatus(self._path) if self.exists() else ()
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str, temp_name: str) -> None:
        """Create a new file atomically by writing a temporary file in the same directory and renaming it."""
        temp_path = self._jvm.org.apache.hadoop.fs.Path(
            self._path.getParent(), temp_name
        )
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(
                f"{self._path.toString()} was created by another writer"
            )

    def rename(self, name: str) -> None:
        """Rename the file within its directory. The destination must not already exist."""
        new_path = self._jvm.org.apache.hadoop.fs.Path(self._path.getParent(), name)
        if self._file_system.exists(new_path) or not self._file_system.rename(
            self._path, new_path
        ):
            raise OSError(f"{self._path.toString()} could not be renamed to {name}")

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)


def content_digest(df: DataFrame) -> str:
    """Return an order-independent fingerprint of a DataFrame's row count and contents."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38)")
    return "{}_{}".format(*df.agg(count("*"), F.sum(row_hash)).first())


def files_digest(spark: SparkSession, path: str) -> str | None:
    """Fingerprint files by path, size and mtime without reading them. Return None if ``path`` does not exist."""
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return content_digest(
        files.selectExpr("path", "length", "unix_micros(modificationTime) as modified")
    )
