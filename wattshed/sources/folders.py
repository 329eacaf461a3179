"""Folders on any Hadoop-compatible file system, and scratch space in the cluster's shared folder."""

import itertools
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wattshed.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
RUN_ID = uuid4().hex[:16]
_serial_numbers = itertools.count()


class Folder:
    """A location on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._file_system().makeQualified(self._hadoop_path()).toString()

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path())

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system().getContentSummary(self._hadoop_path()).getLength()

    def modified_at(self) -> int:
        """Return the modification time in milliseconds since the epoch."""
        return (
            self._file_system().getFileStatus(self._hadoop_path()).getModificationTime()
        )

    def create(self) -> None:
        self._file_system().mkdirs(self._hadoop_path())

    def matches(self) -> list["Folder"]:
        """Expand the path as a glob pattern and return the matching files and folders."""
        statuses = self._file_system().globStatus(self._hadoop_path()) or []
        return [Folder(self.spark, status.getPath().toString()) for status in statuses]

    def children(self) -> list["Folder"]:
        return (self / "*").matches()

    def mark(self, name: str) -> None:
        """Create an empty marker file called ``name`` in the folder."""
        self._file_system().create((self / name)._hadoop_path()).close()

    def new_scratch(self, prefix: str) -> "ScratchFolder":
        """Return a uniquely named scratch subfolder."""
        return ScratchFolder(
            self.spark, (self / f"{prefix}-{RUN_ID}-{next(_serial_numbers)}").path
        )

    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    def _file_system(self):
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())


class ScratchFolder(Folder):
    """A folder created by the current run. A run may only move or delete files in folders it created."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if RUN_ID not in self.name:
            raise ValueError(f"{path} was not made by this run")
        self._marks: list[str] = []

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def mark(self, name: str) -> None:
        super().mark(name)
        self._marks.append(name)

    def move(self, source: str, target: str) -> None:
        if not self._file_system().rename(
            (self / source)._hadoop_path(), (self / target)._hadoop_path()
        ):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def discard(self) -> None:
        """Delete the folder. Marker files are deleted first, in creation order, so none refers to deleted data."""
        for name in self._marks:
            self._file_system().delete((self / name)._hadoop_path(), False)
        self._file_system().delete(self._hadoop_path(), True)


def get_shared_location(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may fall back to a temporary directory."""
    sc = spark.sparkContext
    if path := spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir():
        return path
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattshed-"))
    return sc.getCheckpointDir()


def get_run_scratch_folder(spark: SparkSession) -> ScratchFolder:
    """Return this process's subfolder of the shared folder. Discard it once all results are no longer needed."""
    return ScratchFolder(
        spark, (Folder(spark, get_shared_location(spark)) / f"wattshed-{RUN_ID}").path
    )


def create_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    return get_run_scratch_folder(spark).new_scratch(prefix)


def materialize(df: DataFrame, parent_folder: Folder | None = None) -> DataFrame:
    """Write ``df`` to Parquet under the shared folder, or under ``parent_folder`` if given, and read it back.

    This truncates lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    folder = (parent_folder or get_run_scratch_folder(df.sparkSession)).new_scratch(
        "rows"
    )
    df.write.parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)
