"""A two-level index from URLs to their records in WARC archives.

Captures are sorted by a reversed-host key, which clusters a site with its subdomains, and stored as lines in
compressed blocks. A sparse directory records each block's first key, last key and byte range. A lookup
binary-searches the directory, reads only the matching blocks, and binary-searches within them.

The directory grows with the crawl, so it remains a distributed table that tasks search in shards of consecutive
blocks. Only the shard key ranges are broadcast, each covering up to a million captures.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter
from typing import TypeVar

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.packs import LOCATION_SCHEMA, Location, PackReader, PackWriter
from tillhouse.llm.runtime import (
    Batches,
    Columns,
    iter_bounded_batches,
    map_batches,
    repartition_by,
)
from tillhouse.llm.urls import extract_host, extract_path, extract_query
from tillhouse.operators.frames import explode_records, union_all
from tillhouse.sources.folders import Folder

T = TypeVar("T")

LINES_PER_BLOCK = 1000
BLOCKS_PER_SHARD = 1000
# Maximum number of shard key ranges per broadcast. Each batch requires one pass over the lookup keys.
SHARD_BATCH_SIZE = 200_000

# Longer keys are truncated and suffixed with a hash of the full key to bound the directory's row size.
_MAX_KEY_LENGTH = 160
_CAPTURE_SCHEMA = f"page_id bigint, url string, payload_digest string, record struct<{LOCATION_SCHEMA}>, original struct<{LOCATION_SCHEMA}>"
_DIRECTORY_SCHEMA = (
    f"shard bigint, first_key string, last_key string, block struct<{LOCATION_SCHEMA}>"
)


def url_key(url: Column) -> Column:
    """Build a SURT-style sort key, e.g. 'org,example,www)/a?b' for 'https://www.example.org/a?b#c'.

    Null and malformed URLs all map to the key ')'.
    """
    reversed_host = F.array_join(F.reverse(F.split(extract_host(url), r"\.")), ",")
    key = F.regexp_replace(
        F.concat(reversed_host, F.lit(")"), extract_path(url), extract_query(url)),
        r"[\x00-\x20]",
        "%20",
    )
    return F.when(F.length(key) <= _MAX_KEY_LENGTH, key).otherwise(
        F.concat(key[1:_MAX_KEY_LENGTH], F.md5(key))
    )


class CaptureIndex:
    """A URL index of WARC captures, stored at ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, shard_lot: int = SHARD_BATCH_SIZE
    ):
        self.directory = spark.read.schema(_DIRECTORY_SCHEMA).parquet(
            f"{path}/directory"
        )
        self._blocks_uri = Folder(spark, f"{path}/blocks").uri
        self._shard_lot = shard_lot

    @classmethod
    def build(
        cls,
        captures: DataFrame,
        path: str,
        block_lines: int = LINES_PER_BLOCK,
        shard_blocks: int = BLOCKS_PER_SHARD,
    ) -> CaptureIndex:
        """Build an index of all captures, including duplicates, in a new folder."""
        blocks_folder = Folder(captures.sparkSession, f"{path}/blocks")
        blocks_folder.make()
        blocks_uri = blocks_folder.uri

        def write_blocks(batches: Batches) -> Iterator[Columns]:
            lines = (
                line for batch in batches for line in zip(*batch.to_pydict().values())
            )
            first_shard = TaskContext.get().partitionId() << 32
            with closing(PackWriter(blocks_uri, ".cdxj.gz")) as writer:
                for block_index, block in enumerate(
                    iter(lambda: list(islice(lines, block_lines)), [])
                ):
                    yield {
                        "shard": [first_shard + block_index // shard_blocks],
                        "first_key": [block[0][0]],
                        "last_key": [block[-1][0]],
                        "block": [
                            writer.append(
                                "".join(
                                    f"{key} {capture}\n" for key, capture in block
                                ).encode()
                            )
                        ],
                    }

        capture_json = F.to_json(
            F.struct("page_id", "url", "payload_digest", "record", "original")
        )
        lines = captures.select(
            url_key(F.col("url")).alias("key"), capture_json.alias("capture")
        )
        # Sort by the whole line to avoid skew: captures of a hot URL can then span multiple partitions.
        map_batches(
            lines.orderBy("key", "capture"), write_blocks, _DIRECTORY_SCHEMA
        ).write.parquet(f"{path}/directory")
        return cls(captures.sparkSession, path)

    def find(self, urls: DataFrame) -> DataFrame:
        """Return all captures whose key matches that of an input ``url``. Lookup keys are deduplicated."""
        keys = urls.select(url_key(F.col("url")).alias("low")).distinct()
        return self._between(keys.withColumn("high", F.concat("low", F.lit("!"))))

    def find_site(self, host: str) -> DataFrame:
        """Return all captures of a host and its subdomains."""
        prefix = F.substring_index(url_key(F.lit(f"://{host}")), ")", 1)
        key_ranges = [
            {"low": F.concat(prefix, F.lit(low)), "high": F.concat(prefix, F.lit(high))}
            for low, high in (")*", ",-")
        ]
        return self._between(
            self.directory.sparkSession.range(1, numPartitions=1).select(
                explode_records(key_ranges)
            )
        )

    def _between(self, key_ranges: DataFrame) -> DataFrame:
        """Return the captures whose keys fall in each half-open range [``low``, ``high``)."""
        entries = self.directory.withColumnsRenamed(
            {"first_key": "low", "last_key": "high"}
        )
        shards = entries.groupBy("shard").agg(F.min("low"), F.max("high"))
        routed = (
            _route_to_shards(key_ranges, batch)
            for batch in iter_bounded_batches(shards, lambda shard: 1, self._shard_lot)
        )
        shard_rows = repartition_by(union_all([entries, *routed]), "shard")
        shard_rows = shard_rows.sortWithinPartitions(
            "shard", F.isnull("block"), "low", "high"
        )
        blocks_uri = self._blocks_uri
        lines = map_batches(
            shard_rows,
            lambda batches: _read_lines(_iter_block_requests(batches), blocks_uri),
            "capture string",
        )
        return lines.select(
            F.from_json("capture", _CAPTURE_SCHEMA).alias("capture")
        ).select("capture.*")


def _find_overlapping(
    entries: Sequence[tuple[str, str, T]], low: str, high: str
) -> list[T]:
    """Return the targets of the sorted (first key, last key, target) entries that overlap [``low``, ``high``)."""
    start = bisect_left(entries, low, key=itemgetter(1))
    end = bisect_left(entries, high, key=itemgetter(0))
    return [target for _, _, target in entries[start:end]]


def _route_to_shards(key_ranges: DataFrame, shards: list[Row]) -> DataFrame:
    """Pair each key range with every overlapping shard in ``shards``."""
    shards_broadcast = key_ranges.sparkSession.sparkContext.broadcast(
        sorted((low, high, shard) for shard, low, high in shards)
    )

    def route(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            bounds = zip(batch["low"].to_pylist(), batch["high"].to_pylist())
            matches = [
                (shard, low, high)
                for low, high in bounds
                for shard in _find_overlapping(shards_broadcast.value, low, high)
            ]
            if matches:
                yield dict(zip(("shard", "low", "high"), zip(*matches)))

    return map_batches(key_ranges, route, "shard bigint, low string, high string")


def _iter_block_requests(batches: Batches) -> Iterator[tuple[Location, str, str]]:
    """Yield the blocks to read for each key range.

    Rows must be grouped by shard, with each shard's directory entries sorted before its key ranges.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, shard_rows in groupby(rows, itemgetter("shard")):
        entries = []
        for low, high, block in map(itemgetter("low", "high", "block"), shard_rows):
            if block:
                entries.append((low, high, Location(**block)))
            else:
                yield from (
                    (location, low, high)
                    for location in _find_overlapping(entries, low, high)
                )


def _read_lines(
    requests: Iterator[tuple[Location, str, str]], blocks_uri: str
) -> Iterator[Columns]:
    with closing(PackReader(blocks_uri)) as reader:

        @lru_cache(maxsize=1)
        def read_block(block: Location) -> list[str]:
            return next(reader.read([block])).decode().split("\n")[:-1]

        captures = []
        for block, low, high in requests:
            # The space delimiter sorts before any key character, so line order matches key order.
            lines = read_block(block)
            captures += (
                line.partition(" ")[2]
                for line in lines[bisect_left(lines, low) : bisect_left(lines, high)]
            )
            if len(captures) >= LINES_PER_BLOCK:
                yield {"capture": captures}
                captures = []
        yield {"capture": captures}
