"""Directory utilities and scratch space on the cluster's shared file system."""

import tempfile
import uuid
from collections.abc import Sequence
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for file operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path(self.path))

    def names(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(pattern)
        ]

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def last(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by renaming a temporary file. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        return self._files.globStatus(self._child(pattern)) or []


class ScratchDir(Folder):
    """A uniquely named temporary directory for intermediate results.

    It is deleted when its `with` block exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession, parent_dir: str | None = None) -> None:
        super().__init__(
            spark,
            f"{(parent_dir or _get_checkpoint_root(spark)).rstrip('/')}/flightmart-{uuid.uuid4().hex}",
        )
        self._own = self._hadoop_path(self.path)
        self._files.mkdirs(self._own)
        self._files.deleteOnExit(self._own)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back.

        This computes the result once, truncates its lineage, protects it from executor loss, and gives Spark size
        statistics for it.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def hand_over(self, name: str, path: str) -> None:
        """Move a subdirectory to a permanent path on the same file system."""
        target_path = self._hadoop_path(path)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._child(name), target_path
        ):
            raise FileExistsError(path)

    def discard(self) -> None:
        self._files.delete(self._own, True)
        self._files.cancelDeleteOnExit(self._own)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in a dedicated scratch directory that is kept until the application ends."""
    return ScratchDir(df.sparkSession).materialize(df)


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to the system temp directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
