"""List CSV extracts in a landing folder, read them with line numbers, and parse their records.

Extracts are read as lines and parsed with ``from_csv`` using the channel's all-string schema. Records
never span lines, so large files are splittable across tasks and a malformed line cannot corrupt adjacent
records. An extract is either a single file or a folder of chunks written by :func:`write_extracts`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import is_blank
from tillhouse.functions.measures import or_zero
from tillhouse.model.channels import CHANNELS, Channel
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.joins import skew_safe_join
from tillhouse.operators.numbering import with_block_row_numbers
from tillhouse.sources.folders import Folder, materialize

MIN_PIECE_LINES = 2_000
MAX_PIECE_LINES = 1_000_000
CHUNK_LINE_SEP = "\r\n"

# A chunk's partition folders encode its extract's path, over several levels if it is too long for one name.
_NAME_SEGMENT_LENGTH = 200
_NAME_PARTITION_PATTERN = r"/extract_\d+=_"
_CHUNK_PATH_PATTERN = (
    rf"((?:{_NAME_PARTITION_PATTERN}[^/]*)+)/first_line=(-?\d+)/[^/]+$"
)
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"'}
_MODIFICATION_TIME_COLUMN = "_metadata.file_modification_time"


def write_extracts(
    lines_df: DataFrame, folder: str, piece_lines: int | None = None
) -> None:
    """Restore archived lines (``file_path``, ``line_no``, ``line_text``) as CSV files in a landing folder.

    Each extract is written in chunks of ``piece_lines`` lines, by default a few chunks per core, so large
    extracts are processed in parallel. Missing lines are written blank to preserve line numbers. Read
    the result with ``line_sep=CHUNK_LINE_SEP``.
    """
    spark = lines_df.sparkSession
    encoded_path = F.translate(
        F.replace(F.url_encode("file_path"), F.lit("*"), F.lit("%2A")), "%", "~"
    )
    line_counts_df = lines_df.groupBy("file_path").count()
    total_lines, max_path_length = line_counts_df.agg(
        or_zero(F.sum("count")), or_zero(F.max(F.length(encoded_path)))
    ).first()
    target_chunk_lines = total_lines // (4 * spark.sparkContext.defaultParallelism)
    piece_lines = piece_lines or min(
        max(target_chunk_lines, MIN_PIECE_LINES), MAX_PIECE_LINES
    )
    partition_cols = {
        f"extract_{level}": F.concat(
            F.lit("_"),
            F.substring(
                encoded_path, level * _NAME_SEGMENT_LENGTH + 1, _NAME_SEGMENT_LENGTH
            ),
        )
        for level in range(max_path_length // _NAME_SEGMENT_LENGTH + 1)
    }
    partition_cols["first_line"] = F.col("line_no") - F.pmod(
        F.col("line_no") - 1, F.lit(piece_lines)
    )

    prev_line_no = F.lag("line_no").over(
        Window.partitionBy(*partition_cols).orderBy("line_no")
    )
    missing_line_count = (
        F.col("line_no") - F.coalesce(prev_line_no + 1, "first_line")
    ).cast("int")
    normalized_text = F.regexp_replace(
        F.coalesce("line_text", F.lit("")), "\r+\n", "\n"
    )
    Folder(spark, folder).make()
    (
        lines_df.withColumns(partition_cols)
        .withColumn(
            "value",
            F.concat(
                F.repeat(F.lit(CHUNK_LINE_SEP), missing_line_count), normalized_text
            ),
        )
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "value")
        .write.mode("append")
        .partitionBy(*partition_cols)
        .text(folder, lineSep=CHUNK_LINE_SEP)
    )


def _extract_path(location: Column) -> Column:
    """Resolve the location of a whole file or a chunk to the path of its extract."""
    encoded_path = F.regexp_replace(
        F.regexp_extract(location, _CHUNK_PATH_PATTERN, 1), _NAME_PARTITION_PATTERN, ""
    )
    escaped_location = F.replace(location, F.lit("+"), F.lit("%2B"))
    return F.url_decode(
        F.when(encoded_path != "", F.translate(encoded_path, "~", "%")).otherwise(
            escaped_location
        )
    )


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def channel_name(path: Column) -> Column:
    """Return a file's source channel based on its suffix, or null if the file is not an extract."""
    return F.coalesce(
        *(
            F.when(path.endswith(channel.file_suffix), channel.name)
            for channel in CHANNELS
        )
    )


def list_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per extract under a folder, with its ``modified`` timestamp. File contents are not read.

    ``is_hidden`` flags extracts that Spark skips because a file or folder name starts with '_' or '.'.
    """
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    files_df = files_df.select(
        _scanned_extract_path().alias("file_path"),
        F.col(_MODIFICATION_TIME_COLUMN).alias("modified"),
    )
    suffixes = tuple(channel.file_suffix for channel in CHANNELS)
    skipped_files = (
        file
        for file in Folder(spark, folder).passed_over_files()
        if file[0].endswith(suffixes)
    )
    skipped_rows = [
        {"file_path": path, "is_hidden": size > 0} for path, size in skipped_files
    ]
    return (
        union_all(
            [
                files_df,
                create_literal_df(
                    spark, skipped_rows, "file_path string, is_hidden boolean"
                ),
            ]
        )
        .groupBy("file_path")
        .agg(
            F.min("modified").alias("modified"),
            F.bool_or(F.col("is_hidden").eqNullSafe(True)).alias("is_hidden"),
        )
        .withColumns(
            {
                "source_name": channel_name(F.col("file_path")),
                "file_name": file_name("file_path"),
            }
        )
        .filter(F.col("source_name").isNotNull())
    )


def _scanned_extract_path() -> Column:
    return _extract_path(F.col("_metadata.file_path"))


def _located(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("value").alias("line_text"),
        F.col("_metadata.file_path").alias("location"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def read_lines(
    extracts_df: DataFrame, folder: str, channel: Channel, line_sep: str | None = None
) -> DataFrame:
    """Read a channel's files from the given :func:`list_extracts` rows. By default any line ending is accepted.

    Spark prunes the other channel's files, and those older than every requested file, before opening any.
    """
    requested_df = extracts_df.filter(F.col("source_name") == channel.name)
    (min_modified,) = requested_df.agg(F.unix_micros(F.min("modified"))).first()
    text_df = extracts_df.sparkSession.read.text(
        folder, lineSep=line_sep, recursiveFileLookup=True
    )
    text_df = text_df.filter(
        (channel_name(_scanned_extract_path()) == channel.name)
        & (F.unix_micros(_MODIFICATION_TIME_COLUMN) >= min_modified)
    )
    return skew_safe_join(
        _add_extract_and_position(_located(text_df)),
        requested_df.select("file_path"),
        ["file_path"],
        "left_semi",
    )


def _add_extract_and_position(lines_df: DataFrame) -> DataFrame:
    """Add the extract path and capture the read order of the lines. Must run before any shuffle."""
    if "place" in lines_df.columns:
        return lines_df
    return lines_df.withColumns(
        {
            "place": F.monotonically_increasing_id(),
            "file_path": _extract_path(F.col("location")),
        }
    )


def stream_lines(
    spark: SparkSession,
    folder: str,
    line_sep: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream lines from files as they arrive under a folder, processing each file once."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _located(reader.text(folder, lineSep=line_sep, recursiveFileLookup=True))


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``file_path``, ``source_name``, ``line_no`` and ``well_formed`` to freshly read lines.

    The files are scanned and validated once; line numbering and parsing then use a materialized Parquet copy.
    """
    file_path = F.col("file_path")
    format_checks = (
        F.when(
            file_path.endswith(channel.file_suffix),
            F.col("line_text").rlike(build_record_pattern(channel)),
        )
        for channel in CHANNELS
    )
    staged_df = materialize(
        _add_extract_and_position(lines_df)
        .withColumns(
            {
                "source_name": channel_name(file_path),
                "well_formed": F.coalesce(*format_checks),
            }
        )
        .filter(F.col("source_name").isNotNull())
    )
    line_offset = F.coalesce(
        F.regexp_extract("location", _CHUNK_PATH_PATTERN, 2).try_cast("bigint") - 1,
        F.lit(0),
    )
    return with_block_row_numbers(
        staged_df, ["location"], "block", "place", "line_no"
    ).select(
        "file_path",
        "source_name",
        (F.col("line_no") + line_offset).alias("line_no"),
        "line_text",
        "well_formed",
    )


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first line of every file under a folder. Each task keeps one line per file; nothing is materialized."""
    lines_df = _add_extract_and_position(
        _located(spark.read.text(folder, recursiveFileLookup=True)).filter("block = 0")
    )
    return lines_df.groupBy("file_path").agg(
        F.min_by("line_text", "place").alias("line_text"), F.lit(1).alias("line_no")
    )


def build_record_pattern(channel: Channel) -> str:
    """Build a regex that matches a correctly quoted record with exactly the channel's field count."""
    return rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(channel.columns) - 1}}}\z"


def is_record() -> Column:
    """Return a predicate that excludes the header and blank lines."""
    return (F.col("line_no") != 1) & ~is_blank(F.col("line_text"))


def _parse_fields(record: Column, channel: Channel) -> Column:
    """Parse a CSV record, falling back to a regex if it contains U+FFFF, which ``from_csv`` treats as end of input."""
    schema = ", ".join(f"{name} string" for name in channel.raw_names)

    def unquote(field: Column) -> Column:
        text = F.replace(
            F.regexp_replace(field, r'^"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.when(text != "", text)

    values = F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
        ),
        unquote,
    )
    regex_parsed = F.from_json(
        F.to_json(F.map_from_arrays(F.lit(channel.raw_names), values)), schema
    )
    return F.when(record.contains("\uffff"), regex_parsed).otherwise(
        F.from_csv(record, schema, _CSV_OPTIONS)
    )


def parse_records(lines_df: DataFrame, channel: Channel) -> DataFrame:
    """Parse the channel's well-formed records into string columns by position. Empty fields become null."""
    records_df = lines_df.filter(
        (F.col("source_name") == channel.name) & is_record() & F.col("well_formed")
    )
    parsed_df = records_df.select(
        "file_path",
        "line_no",
        _parse_fields(F.col("line_text"), channel).alias("fields"),
    )
    return parsed_df.select(
        "fields.*",
        "file_path",
        file_name("file_path").alias("source_file_name"),
        (F.col("line_no") - 1).alias("source_row_num"),
    )
