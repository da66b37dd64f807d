"""Write web pages as WARC 1.1 archives, one gzip member per record, and read records back by byte range."""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache
from itertools import groupby
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.packs import (
    TARGET_FILE_BYTES,
    LOCATION_SCHEMA,
    Location,
    PackReader,
    PackWriter,
)
from tillhouse.llm.runtime import Batches, Columns, map_batches, repartition_by
from tillhouse.llm.text import BLOCK_BYTES, iter_utf8_bytes
from tillhouse.operators.joins import skew_safe_join
from tillhouse.sources.folders import Folder, materialize, temporary_folder

# Smaller payloads are not deduplicated, since a revisit record would save no space.
MIN_REVISIT_BYTES = 100

# WARC and HTTP format constants.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"

# Records that start within the same byte range of this size are fetched together.
_RANGE_READ_BYTES = 1 << 20
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record: header fields and a content block holding an HTTP response."""

    fields: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, content: bytes) -> WarcRecord:
        header, _, body = content.partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = {
            name: value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        content_length = int(fields.pop("Content-Length", 0))
        if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
            raise ValueError("Not a whole WARC record")
        return cls(fields, body[:content_length])

    def __bytes__(self) -> bytes:
        fields = (
            f"{name}: {value}"
            for name, value in {
                **self.fields,
                "Content-Length": len(self.block),
            }.items()
        )
        return b"".join(
            (
                "\r\n".join((_VERSION, *fields)).encode(),
                _BLANK_LINE,
                self.block,
                _BLANK_LINE,
            )
        )

    @property
    def payload(self) -> bytes:
        return self.block.partition(_BLANK_LINE)[2]

    def number(self, field: str) -> int | None:
        return int(self.fields[field]) if field in self.fields else None


def write_archives(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row under ``path`` and return the capture index.

    Payloads of at least 100 bytes are deduplicated: the smallest id gets a response record and the rest get revisits.
    Each capture has ``page_id``, ``url``, ``payload_digest``, the ``record`` location and, for a revisit, the
    ``original`` location. Null html is treated as empty and a null URL is written as about:blank. Rows with a null id
    or a duplicate of the smallest id are written as responses. Empty input writes no files; extra columns are ignored.
    """
    folder = Folder(pages_df.sparkSession, path)
    folder.make()
    folder_uri = folder.uri
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        with closing(PackWriter(folder_uri, ".warc.gz", file_bytes)) as writer:
            for batch in batches:
                metadata = batch.drop_columns("html")
                pairs = zip(metadata.to_pylist(), iter_utf8_bytes(batch["html"]))
                locations = [
                    writer.append(bytes(_build_record(payload, date, **row)))
                    for row, payload in pairs
                ]
                yield {
                    **dict(zip(metadata.schema.names, metadata.columns)),
                    "record": locations,
                }

    html = F.coalesce("html", F.lit(""))
    hashed_df = pages_df.select(
        "page_id", "url", html.alias("html"), F.sha2(html, 256).alias("payload_digest")
    )
    digest_groups = hashed_df.filter(
        F.octet_length("html") >= MIN_REVISIT_BYTES
    ).groupBy("payload_digest")
    digest_groups = digest_groups.agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    with temporary_folder(pages_df.sparkSession, "captures") as temp_folder:
        duplicates_df = temp_folder.materialize(
            digest_groups.filter("first_id < last_id").drop("last_id")
        )
        schema = f"page_id bigint, url string, payload_digest string, first_id bigint, record struct<{LOCATION_SCHEMA}>"
        captures_df = temp_folder.materialize(
            map_batches(
                skew_safe_join(hashed_df, duplicates_df, ["payload_digest"]),
                write_partition,
                schema,
            )
        )
        originals_df = (
            captures_df.filter("page_id = first_id")
            .groupBy("payload_digest")
            .agg(F.min("record").alias("first"))
        )
        original_location = F.when(
            F.col("page_id") > F.col("first_id"), F.col("first")
        ).alias("original")
        resolved_df = skew_safe_join(
            captures_df, temp_folder.materialize(originals_df), ["payload_digest"]
        )
        return materialize(
            resolved_df.select(
                "page_id", "url", "payload_digest", "record", original_location
            )
        )


def read_records(captures_df: DataFrame, path: str) -> DataFrame:
    """Read each capture's archived ``page_id``, ``url``, ``record_type``, ``refers_to`` and full ``payload``.

    Only the location columns of ``captures_df`` are used. Revisits resolve to the original's payload, and a payload
    digest mismatch raises an error. URLs are returned with spaces and non-ASCII characters percent-encoded.
    """
    folder_uri = Folder(captures_df.sparkSession, path).uri
    range_index = F.floor(F.col("record.offset") / _RANGE_READ_BYTES).alias("stretch")
    locations_df = captures_df.select("record.file", range_index, "record", "original")
    locations_df = repartition_by(locations_df, "file", "stretch").sortWithinPartitions(
        "file", "stretch"
    )
    return map_batches(
        locations_df,
        lambda batches: _to_column_batches(_read(batches, folder_uri)),
        _RECORD_SCHEMA,
    )


def _build_record(
    payload: bytes,
    date: str,
    page_id: int | None,
    url: str | None,
    payload_digest: str,
    first_id: int | None,
) -> WarcRecord:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{record_page_id}/{payload_digest}').urn}>"

    is_revisit = page_id is not None and first_id is not None and page_id > first_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(first_id)
        fields["Refers-To-Page-ID"] = str(first_id)
    return WarcRecord(
        fields,
        _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
        + (b"" if is_revisit else payload),
    )


def _read(batches: Batches, folder_uri: str) -> Iterator[dict]:
    with closing(PackReader(folder_uri)) as reader, closing(
        PackReader(folder_uri)
    ) as originals_reader:

        @lru_cache(maxsize=16)
        def read_original_payload(location: Location) -> bytes:
            return WarcRecord.parse(next(originals_reader.read([location]))).payload

        captures = (capture for batch in batches for capture in batch.to_pylist())
        for _, group in groupby(
            captures, lambda capture: (capture["file"], capture["stretch"])
        ):
            group = list(group)
            raw_records = reader.read(
                [Location(**capture["record"]) for capture in group]
            )
            for capture, record in zip(group, map(WarcRecord.parse, raw_records)):
                record_type = record.fields["WARC-Type"]
                is_revisit = record_type == "revisit"
                payload = (
                    read_original_payload(Location(**capture["original"]))
                    if is_revisit
                    else record.payload
                )
                if (
                    record.fields["WARC-Payload-Digest"]
                    != f"sha256:{hashlib.sha256(payload).hexdigest()}"
                ):
                    raise ValueError(
                        f"The payload of {record.fields['WARC-Record-ID']} doesn't match its digest"
                    )
                yield {
                    "page_id": record.number("Page-ID"),
                    "url": record.fields["WARC-Target-URI"],
                    "record_type": record_type,
                    "refers_to": record.number("Refers-To-Page-ID"),
                    "payload": payload,
                }


def _to_column_batches(rows: Iterator[dict]) -> Iterator[Columns]:
    """Convert rows to columnar batches, flushing each batch once it reaches ``BLOCK_BYTES``."""
    columns, batch_bytes = {}, 0
    for row in rows:
        for name, value in row.items():
            columns.setdefault(name, []).append(value)
        batch_bytes += len(row["url"]) + len(row["payload"])
        if batch_bytes >= BLOCK_BYTES:
            yield columns
            columns, batch_bytes = {}, 0
    if columns:
        yield columns
