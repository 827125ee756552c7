"""The landing zone: incoming CSV files, each with its own header and column order.

Each file is one load. A file named ``<yyyyMMddTHHmmssSSSSSS>_<load id>.csv`` supplies its own
ingestion time and load ID. Other files use their modification time and a path-derived ID.

Small uncompressed files are read whole in a single pass, many per task. Other files are read line
by line so that large ones can be split across tasks. A task starting mid-file cannot tell whether
it is inside a quoted field, so a file with multiline records is read by a single task.
"""

import datetime as dt
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import csv_text
from forecourt.functions.text import null_if_missing
from forecourt.runtime.folder import Folder, escape_glob
from forecourt.runtime.scratch import materialize
from forecourt.runtime.session import (
    get_file_listing_conf,
    limit_listing_parallelism,
    override_conf,
    get_conf_bytes,
    read_stream_with_conf,
)
from forecourt.schemas import FIELDS

_FILE_NAME_TEMPLATE = "{:%Y%m%dT%H%M%S%f}_{}.{}"
_TIMESTAMPED_NAME_PATTERN = (
    r"^.*/(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)(\d{6})_(-?\d+)\.[^/]*$"
)
# Any other extension may indicate compression, which only Spark's text reader handles.
_UNCOMPRESSED_NAME_PATTERN = r"(?i)\.(csv|txt)$"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_TASKS_PER_CORE = 2


def read_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read raw rows from a file, directory or glob. Raises if the location does not exist.

    Returns one row per CSV record, with the five fields as strings, or null where missing.
    Each row also has its ``load_id`` and ``ingested_at``, all parsed ``fields``, the file's
    ``header``, the ``absent_fields`` missing from that header, and a ``too_many_fields`` flag.
    """
    return _read_raw_rows(_scan_files(spark, location))


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List the ``path``, ``load_id`` and ``ingested_at`` of each non-empty file."""
    files_df = (
        _scan_files(spark, location)
        .select(*_file_identity_cols())
        .coalesce(_get_task_count(spark))
    )
    return files_df.select("path", *_load_id_and_time_cols())


def read_listed_files(files_df: DataFrame) -> DataFrame:
    """Read raw rows from a subset of the files returned by :func:`list_files`."""
    spark = files_df.sparkSession
    paths = _paths(files_df)
    with override_conf(spark, get_file_listing_conf(spark, paths)):
        return _read_raw_rows(_scan_files(spark, paths))


def stream_files(spark: SparkSession, location: str, bytes_per_batch: int) -> DataFrame:
    """Stream the ``path`` of each new file. Read each batch with :func:`read_listed_files`."""

    def create_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d")
        return reader.load(location, recursiveFileLookup=True).select(
            *_file_identity_cols()
        )

    listing_conf = get_file_listing_conf(spark, [Folder(spark, location).location])
    return (
        read_stream_with_conf(spark, listing_conf, create_stream)
        .select("path")
        .coalesce(_get_task_count(spark))
    )


def _scan_files(spark: SparkSession, locations: str | list[str]) -> DataFrame:
    """Return one row per file. Files are opened only if ``content`` is selected."""
    with limit_listing_parallelism(spark):
        return spark.read.format("binaryFile").load(locations, recursiveFileLookup=True)


def _get_task_count(spark: SparkSession) -> int:
    """Return the task count for small files. By default, Spark starts one task per 32 files."""
    return _TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def _read_raw_rows(files_df: DataFrame) -> DataFrame:
    """Read raw rows from :func:`_scan_files`. Small files cost more to open than to read."""
    spark = files_df.sparkSession
    num_tasks = _get_task_count(files_df.sparkSession)
    file_size = F.col("_metadata.file_size")
    file_name = F.col("_metadata.file_name")
    open_cost_bytes = get_conf_bytes(spark, "spark.sql.files.openCostInBytes")
    is_small = (file_size <= open_cost_bytes) & file_name.rlike(
        _UNCOMPRESSED_NAME_PATTERN
    )
    small_files_df = (
        files_df.filter(is_small)
        .select(*_file_identity_cols(), "content")
        .coalesce(num_tasks)
    )
    texts_df = small_files_df.select(
        "path", "modified", F.col("content").cast("string").alias("text")
    )
    # The scan orders files by size, so repartition to balance the more expensive parsing step.
    records_df = _parse_records_from_texts(texts_df.repartition(num_tasks))
    if remaining_paths := _paths(
        files_df.filter(~is_small).select(*_file_identity_cols())
    ):
        records_df = records_df.union(
            _parse_records_from_lines(_read_texts(spark, remaining_paths, lineSep="\n"))
        )
    return _map_fields_by_header(records_df)


def _parse_records_from_lines(lines_df: DataFrame) -> DataFrame:
    files_df = materialize(_describe_files(lines_df))
    is_linewise = F.col("is_linewise")
    header_line = F.col("header_line")
    headers_df = (
        files_df.filter(is_linewise)
        .withColumn("header", csv_text.values(header_line))
        .select("path", "header_line", "repeats", _load_metadata_col().alias("load"))
    )
    data_lines_df = (
        lines_df.join(headers_df, "path")
        .filter(F.col("text") != header_line)
        .select("load", "text")
    )
    records_df = data_lines_df.union(
        headers_df.select("load", F.explode(F.array_repeat(header_line, "repeats")))
    )
    if whole_file_paths := _paths(files_df.filter(~is_linewise)):
        texts_df = _read_texts(lines_df.sparkSession, whole_file_paths, wholetext=True)
        records_df = records_df.union(_parse_records_from_texts(texts_df))
    return records_df


def _file_identity_cols() -> list[Column]:
    path = F.col("_metadata.file_path")
    modified = F.col("_metadata.file_modification_time")
    return [path.alias("path"), modified.alias("modified")]


def _add_file_metadata(texts_df: DataFrame) -> DataFrame:
    in_first_block = (F.col("_metadata.file_block_start") == 0).alias("in_first_block")
    return texts_df.select(
        *_file_identity_cols(), in_first_block, F.col("value").alias("text")
    )


def _paths(files_df: DataFrame) -> list[str]:
    """Collect file paths to the driver, where Spark keeps the file list for any scan anyway."""
    return [escape_glob(unquote(path)) for (path,) in files_df.select("path").collect()]


def _read_texts(spark: SparkSession, paths: list[str], **options) -> DataFrame:
    with limit_listing_parallelism(spark):
        return _add_file_metadata(spark.read.text(paths, **options))


def _describe_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header_line``, its number of ``repeats`` and an ``is_linewise`` flag.

    A file is linewise if every line is a complete record and the first looks like a header: it
    contains the year column name or has no digits. Only header-like lines are grouped by their
    text, which avoids shuffling the data rows.
    """
    text = F.col("text")
    header_candidate = F.when(
        text.contains(FIELDS["year"]) | ~text.rlike("[0-9]"), text
    )
    first_line = F.min_by(F.struct("line", "count"), "place")
    return (
        lines_df.filter(~csv_text.is_blank(text))
        .withColumn(
            "place", F.when(F.col("in_first_block"), F.monotonically_increasing_id())
        )
        .groupBy("path", "modified", header_candidate.alias("line"))
        .agg(
            F.min("place").alias("place"),
            F.count("*").alias("count"),
            F.bool_or(csv_text.ends_inside_quotes(text)).alias("runs_on"),
        )
        .groupBy("path", "modified")
        .agg(
            first_line["line"].alias("header_line"),
            (first_line["count"] - 1).cast("int").alias("repeats"),
            (first_line["line"].isNotNull() & ~F.bool_or("runs_on")).alias(
                "is_linewise"
            ),
        )
    )


def _parse_records_from_texts(texts_df: DataFrame) -> DataFrame:
    text = F.col("text")
    return (
        texts_df.withColumn("text", csv_text.without_preamble(text))
        .withColumn("header", csv_text.values(csv_text.first_record(text)))
        .select(_load_metadata_col().alias("load"), "text")
        .select("load", F.posexplode(csv_text.records(text)).alias("position", "text"))
        .filter(F.col("position") > 0)
        .drop("position")
    )


def _load_id_and_time_cols() -> list[Column]:
    """Derive ``load_id`` and ``ingested_at`` from a file's ``path`` and ``modified`` time."""
    file_ts = F.regexp_replace(
        "path", _TIMESTAMPED_NAME_PATTERN, "$1-$2-$3 $4:$5:$6.$7"
    )
    parsed_id = F.regexp_extract("path", _TIMESTAMPED_NAME_PATTERN, 8).try_cast("long")
    ingested_at = F.coalesce(
        file_ts.try_cast("timestamp_ntz"), F.to_timestamp_ntz("modified")
    )
    load_id = F.coalesce(parsed_id, F.xxhash64("path", "modified"))
    return [load_id.alias("load_id"), ingested_at.alias("ingested_at")]


def _load_metadata_col() -> Column:
    """Build the per-file metadata struct from ``path``, ``modified`` and ``header``."""
    field_indexes = {
        name: F.array_position("header", label) - 1 for name, label in FIELDS.items()
    }
    absent_fields = F.array_compact(
        F.array(*[F.when(index < 0, name) for name, index in field_indexes.items()])
    )
    return F.struct(
        *_load_id_and_time_cols(),
        "header",
        F.struct(
            *[index.cast("int").alias(name) for name, index in field_indexes.items()]
        ).alias("place"),
        absent_fields.alias("absent_fields"),
    )


def _map_fields_by_header(records_df: DataFrame) -> DataFrame:
    """Extract the five fields from each record using the column positions in its file's header."""
    non_blank_df = records_df.filter(~csv_text.is_blank(F.col("text")))
    parsed_df = non_blank_df.select(
        "load.*", csv_text.values(F.col("text")).alias("fields")
    )
    field_cols = {
        name: null_if_missing(F.get("fields", f"place.{name}")) for name in FIELDS
    }
    too_many_fields = F.size("fields") > F.size("header")
    return parsed_df.withColumns(
        {**field_cols, "too_many_fields": too_many_fields}
    ).drop("place")


def move_inbox_files(
    spark: SparkSession, inbox: str, location: str, landed_at: dt.datetime
) -> int:
    """Move files from an inbox to the landing zone and return the number moved.

    Each file is renamed with the timestamp and a load ID, so senders can reuse file names. Both
    directories must be on the same file system, and in-progress uploads must have hidden names.
    """
    inbox_folder = Folder(spark, inbox)
    landing_folder = Folder(spark, location)
    names = inbox_folder.names()
    for name in names:
        inbox_folder.move(
            name,
            _FILE_NAME_TEMPLATE.format(landed_at, uuid.uuid4().int % 2**62, name),
            into=landing_folder,
        )
    return len(names)


def unpack_archive(archive_df: DataFrame, location: str) -> int:
    """Write each ``file_id``, ``landed_at``, ``content`` row as a file in the landing zone.

    Files are written on the executors, and task retries are idempotent. Each file appears
    atomically, so a stream can safely watch the directory. Returns the number of files.
    """
    folder = Folder(archive_df.sparkSession, location)
    folder.make()
    # Arrow expects plain paths for local directories and s3:// rather than s3a://.
    target_uri = folder.location.removeprefix("file:").replace("s3a://", "s3://", 1)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = pyarrow.fs.FileSystem.from_uri(target_uri)
        for batch in batches:
            for file_id, landed_at, content in zip(*batch.columns):
                name = _FILE_NAME_TEMPLATE.format(
                    landed_at.as_py(), file_id.as_py(), "csv"
                )
                with file_system.open_output_stream(f"{root}/_{name}") as file:
                    file.write(content.as_buffer())
                file_system.move(f"{root}/_{name}", f"{root}/{name}")
            yield pa.record_batch({"files": [batch.num_rows]})

    file_counts_df = archive_df.select("file_id", "landed_at", "content").mapInArrow(
        write_files, "files long"
    )
    return file_counts_df.agg(F.sum("files")).first()[0] or 0
