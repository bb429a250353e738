"""File system utilities built on the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or any other Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._gateway = spark.sparkContext._gateway
        self._jvm = self._gateway.jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(root).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this directory."""
        statuses = self._files.globStatus(self._child(pattern))
        if not statuses:
            return []
        # Join the paths in the JVM to avoid a Py4J round trip per element.
        paths = self._gateway.new_array(self._jvm.java.lang.Object, len(statuses))
        self._jvm.java.lang.System.arraycopy(
            self._hadoop.FileUtil.stat2Paths(statuses), 0, paths, 0, len(statuses)
        )
        joined_paths = self._jvm.org.apache.hadoop.util.StringUtils.join(
            "\n", self._jvm.java.util.Arrays.asList(paths)
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\n")
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f".{uuid4().hex}"
        stream = self._files.create(self._child(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, destination: Folder, new_name: str) -> None:
        target_path = destination._child(new_name)
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(self._child(name), target_path):
            raise OSError(
                f"Could not move {self.path}/{name} to {destination.path}/{new_name}."
            )

    @contextmanager
    def new_subfolder(self, keep_after_error_if: str) -> Iterator[Folder]:
        """Yield a temporary subdirectory and delete it on exit.

        If the block raises, the subdirectory is retained when it contains the marker file ``keep_after_error_if``.
        """
        temp_dir = Folder(self._spark, f"{self.path}/{uuid4().hex}")
        failed = False
        try:
            yield temp_dir
        except BaseException:
            failed = True
            raise
        finally:
            if not (failed and temp_dir.exists(keep_after_error_if)):
                self._files.delete(temp_dir._child(""), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
