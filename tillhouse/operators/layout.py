"""Repartition rows so that tasks are evenly sized and each writes to only a few table partitions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.packing import (
    pack_key,
    pack_strings,
    unpack_key,
    with_unpacked_strings,
)
from tillhouse.operators.frames import create_literal_df

TASK_COLUMN = "_task"
# The task id and the row offset within that task, which together identify a stored row.
ROW_POSITION_COLUMNS = (TASK_COLUMN, "_seat")
# At this many rows per task, even the widest rows (about 1 KB each) can be sorted in memory.
MAX_TASK_ROWS = 200_000
_MIN_TASK_ROWS = 5000


def _rows_per_task(spark: SparkSession, total_rows: int) -> int:
    return min(
        MAX_TASK_ROWS,
        max(_MIN_TASK_ROWS, ceil(total_rows / spark.sparkContext.defaultParallelism)),
    )


def _shuffle_packed(df: DataFrame, num_tasks: int, digests: Sequence[str]) -> DataFrame:
    """Repartition by ``TASK_COLUMN``, packing string columns before the shuffle and unpacking them afterwards."""
    string_columns = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name not in digests
    ]
    packed_columns = {name: pack_key(name) for name in digests}
    if string_columns:
        packed_columns |= dict(
            zip(("_joined", "_listed"), pack_strings(string_columns))
        )
    shuffled = (
        df.withColumns(packed_columns)
        .drop(*string_columns)
        .repartitionById(num_tasks, TASK_COLUMN)
    )
    if string_columns:
        shuffled = with_unpacked_strings(shuffled, "_joined", "_listed", string_columns)
    return shuffled.withColumns({name: unpack_key(name) for name in digests}).select(
        df.columns
    )


def repartition_balanced(
    df: DataFrame,
    partition_column: str,
    row_counts: Mapping[int, int],
    colocate_by: str,
    digests: Sequence[str] = (),
) -> DataFrame:
    """Add ``TASK_COLUMN`` and repartition by it, given the approximate row count of each table partition.

    The partitions are concatenated and split into equal ranges, so a large one spans many tasks and small ones share
    a task. Rows of a partition with the same ``colocate_by`` value go to the same task, and grouping by ``TASK_COLUMN``
    plus other columns needs no second shuffle. ``digests`` lists the columns that hold hex digests.
    """
    spark = df.sparkSession
    total_rows = sum(row_counts.values())
    rows_per_task = _rows_per_task(spark, total_rows)
    offsets = accumulate(row_counts.values(), initial=0)
    ranges = [
        {partition_column: value, "_start": offset, "_size": size}
        for (value, size), offset in zip(row_counts.items(), offsets)
    ]
    ranges = create_literal_df(
        spark, ranges, f"{partition_column} int, _start bigint, _size bigint"
    )
    position = F.col("_start") + F.pmod(F.xxhash64(colocate_by), F.col("_size"))
    with_task_id = df.join(F.broadcast(ranges), partition_column, "left").withColumn(
        TASK_COLUMN, (position / rows_per_task).cast("int")
    )
    return _shuffle_packed(
        with_task_id.select(*df.columns, TASK_COLUMN),
        max(1, ceil(total_rows / rows_per_task)),
        digests,
    )


def mark_prepartitioned(df: DataFrame) -> DataFrame:
    """Set ``TASK_COLUMN`` without a shuffle, for rows still distributed as they were read from a partitioned table."""
    return df.withColumn(TASK_COLUMN, F.spark_partition_id())


@dataclass(frozen=True)
class PositionedRows:
    """Stored rows with ``ROW_POSITION_COLUMNS``, which are stable across scans.

    A large lookup then needs only each row's position and key, and its result is joined back in the task that writes
    the row. Full rows are shuffled once, regardless of the number of lookups.
    """

    rows: DataFrame
    tasks: int

    @classmethod
    def of(cls, stored_df: DataFrame, partition_column: str) -> PositionedRows:
        """Assign row positions by ordering the source files by partition and splitting their rows evenly across tasks."""
        spark = stored_df.sparkSession
        with_metadata = stored_df.withColumns(
            {
                "_file": F.col("_metadata.file_path"),
                "_index": F.col("_metadata.row_index"),
            }
        )
        files = sorted(
            with_metadata.groupBy(partition_column, "_file")
            .agg(F.max("_index") + 1)
            .collect()
        )
        *offsets, total_rows = accumulate(
            (row_count for _, _, row_count in files), initial=0
        )
        file_offsets = [
            {"_file": file, "_start": offset}
            for (_, file, _), offset in zip(files, offsets)
        ]
        with_offsets = with_metadata.join(
            F.broadcast(
                create_literal_df(spark, file_offsets, "_file string, _start bigint")
            ),
            "_file",
            "left",
        )
        position = F.col("_start") + F.col("_index")
        rows_per_task = _rows_per_task(spark, total_rows)
        position_columns = (
            value.cast("int").alias(name)
            for name, value in zip(
                ROW_POSITION_COLUMNS,
                (position / rows_per_task, position % rows_per_task),
            )
        )
        # Use at least two partitions, because Spark would reshuffle a single partition before joining it.
        return cls(
            with_offsets.select(*stored_df.columns, *position_columns),
            max(2, ceil(total_rows / rows_per_task)),
        )

    def gather(
        self, df: DataFrame, lookup_results: Iterable[DataFrame], digest_column: str
    ) -> DataFrame:
        """Repartition by task and join the lookup results on row position. ``digest_column`` is packed for the shuffle."""
        df = df.withColumn(digest_column, pack_key(digest_column)).repartitionById(
            self.tasks, TASK_COLUMN
        )
        for lookup_df in lookup_results:
            df = df.join(
                lookup_df.repartitionById(self.tasks, TASK_COLUMN).hint("shuffle_hash"),
                list(ROW_POSITION_COLUMNS),
                "left",
            )
        return df.withColumn(digest_column, unpack_key(digest_column))
