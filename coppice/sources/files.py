"""Read and write small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object-store directory. Names are relative to it, and nothing is ever deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, which is the same for equivalent forms of the path."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def names(self) -> list[str]:
        """List the directory's entries, or return an empty list if it does not exist."""
        if not self.has(""):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path(self.path))
        ]

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._hadoop_path(self / name)).getLength()
            if self.has(name)
            else 0
        )

    def read_text(self, name: str) -> str:
        """Return a file's contents, or an empty string if it does not exist."""
        if not self.has(name):
            return ""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._hadoop_path(self / name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{name}"
        self.write_text(temp_name, text)
        if not self._files.rename(
            self._hadoop_path(self / temp_name), self._hadoop_path(self / name)
        ):
            raise OSError(f"could not publish {self / name}")


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of all data files under ``paths`` without reading their contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest_expr = "concat_ws('-', count(*), hex(bit_xor(xxhash64(path, length, modificationTime))))"
    return files_df.selectExpr(digest_expr).first()[0]
