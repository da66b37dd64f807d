"""Helpers for small files and work folders on any file system that Spark is configured for."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

# Skip the _SUCCESS marker for output that is only read after the write has returned.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_HIDDEN_PATH_PATTERN = r"/(\.|_[^/=]*(/|$))"


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed through Spark's Hadoop client."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for clients that don't know Hadoop's default file system."""
        return self._fs.makeQualified(self._at("")).toUri().toASCIIString().rstrip("/")

    def has(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def make(self) -> None:
        self._fs.mkdirs(self._at(""))

    def names(self) -> list[str]:
        """List the folder's entries, excluding those that Spark treats as hidden."""
        if not self.has():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._at(""))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def passed_over_files(self, subfolder: str = "") -> Iterator[tuple[str, int]]:
        """Recursively yield the path and size of the empty and hidden files that Spark scans skip."""
        for status in self._fs.listStatus(self._at(subfolder)):
            path = status.getPath().toString()
            relative_path = f"{subfolder}/{path.rpartition('/')[2]}"
            if status.isDirectory():
                yield from self.passed_over_files(relative_path)
            elif not relative_path.endswith((".crc", "/_SUCCESS")) and (
                re.search(_HIDDEN_PATH_PATTERN, relative_path) or not status.getLen()
            ):
                yield path, status.getLen()

    def last_number(self, name_fn: Callable[[int], str], known: int = 0) -> int:
        """Find the highest entry number without listing the folder. Entries must be numbered from 1 without gaps."""
        step = 1
        while step:
            if self.has(name_fn(known + step)):
                known, step = known + step, step * 2
            else:
                step //= 2
        return known

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._at(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was written by another run")


class WorkFolder(Folder):
    """A uniquely named folder under ``parent``, owned by this run. Only work folders may be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Write rows to this folder and read them back, to truncate lineage and survive executor loss."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.options(**NO_SUCCESS_FILE).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def discard(self) -> None:
        self._fs.delete(self._at(""), True)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; a local session without one gets a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tillhouse-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, purpose: str) -> WorkFolder:
    """Return a new folder under the checkpoint root, for results that outlive the call that writes them."""
    return WorkFolder(spark, checkpoint_root(spark), f"{purpose}-")


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[WorkFolder]:
    """Yield a work folder and delete it when the block exits."""
    folder = create_work_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.discard()


_scoped_intermediate_folders: ContextVar[list[WorkFolder]] = ContextVar("intermediates")
_exit_cleanup_folders: list[WorkFolder] = []


@atexit.register
def _cleanup_at_exit() -> None:
    with suppress(Py4JError, ConnectionError):
        for folder in _exit_cleanup_folders:
            folder.discard()


def create_intermediate_folder(spark: SparkSession, purpose: str) -> WorkFolder:
    """Return a work folder that is deleted when :func:`intermediate_cleanup_scope` exits or, outside one, at program exit."""
    folder = create_work_folder(spark, purpose)
    _scoped_intermediate_folders.get(_exit_cleanup_folders).append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute rows once and persist them in a folder from :func:`create_intermediate_folder`."""
    return create_intermediate_folder(rows.sparkSession, "rows").materialize(rows)


@contextmanager
def intermediate_cleanup_scope() -> Iterator[None]:
    """Delete the block's intermediate folders on exit. Use it for work whose results are written to tables."""
    token = _scoped_intermediate_folders.set([])
    try:
        yield
    finally:
        created_folders = _scoped_intermediate_folders.get()
        _scoped_intermediate_folders.reset(token)
        for folder in created_folders:
            folder.discard()
