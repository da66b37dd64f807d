"""Helpers for running the operators' Python code on executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillhouse
from tillhouse.sources.folders import create_work_folder

Batches = Iterator[pa.RecordBatch]
# Maps column names to numpy arrays, Arrow arrays or lists.
Columns = dict[str, object]
# Keep batches small, since each is copied several times off-heap on its way to a Python worker.
BATCH_BYTES = 8 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and distribute this package to the Python workers, once per application."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    _distribute_package(spark.sparkContext)


@cache
def _distribute_package(context: SparkContext) -> None:
    package_dir = Path(tillhouse.__file__).parent
    if not package_dir.is_dir():
        # The package was submitted as an archive, which Spark already distributes.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    folder = create_work_folder(SparkSession.active(), "library")
    folder.publish_bytes(f"{folder.name}.zip", zip_buffer.getvalue())
    context.addPyFile(f"{folder.path}/{folder.name}.zip")


@contextmanager
def release_memory_on_exit() -> Iterator[None]:
    """Release unused memory on exit. Workers are reused, and idle ones would otherwise retain their peak allocation."""
    yield
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], ddl: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the column dicts it yields to the ``ddl`` schema."""
    prepare_workers(df.sparkSession)
    schema = arrow_schema(ddl)

    def apply_and_cast(batches: Batches) -> Batches:
        with release_memory_on_exit():
            yield from (
                pa.RecordBatch.from_pydict(columns, schema) for columns in func(batches)
            )

    return df.mapInArrow(apply_and_cast, ddl)


def repartition_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count so that AQE does not coalesce small, compute-heavy rows into a few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Apply ``func`` to each group with ``applyInArrow``, casting the result to the ``ddl`` schema.

    Each group is loaded into memory, so callers must ensure that group sizes are bounded.
    """
    prepare_workers(df.sparkSession)
    schema = arrow_schema(ddl)

    def apply_and_cast(group: pa.Table) -> pa.Table:
        with release_memory_on_exit():
            return pa.Table.from_pydict(func(group), schema)

    return df.groupBy(*keys).applyInArrow(apply_and_cast, ddl)


def iter_bounded_batches(
    df: DataFrame, get_row_size: Callable[[Row], int], max_batch_size: int
) -> Iterator[list[Row]]:
    """Stream the small side of a search to the driver in batches small enough to broadcast.

    Always yields at least one batch. A batch's total size is at most ``max_batch_size``, unless it is a single row.
    """
    batch, batch_size = [], 0
    for row in df.toLocalIterator():
        batch_size += get_row_size(row)
        if batch and batch_size > max_batch_size:
            yield batch
            batch, batch_size = [], get_row_size(row)
        batch.append(row)
    yield batch
