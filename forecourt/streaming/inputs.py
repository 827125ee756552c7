"""Streaming Parquet sources and stream deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.runtime.folder import Folder, escape_glob
from forecourt.sources.dated_store import (
    DATE_COLUMN,
    DatePartitionedStore,
    ingested_at_col,
    partition_date_col,
    relative_file_path_col,
)
from forecourt.sources.stream_readers import Reader, follow
from forecourt.streaming.runner import get_or_create_stream_name

FILES_PER_BATCH = 10_000


def read_parquet_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, regardless of file age."""
    return spark.readStream.schema(schema).load(
        location,
        format="parquet",
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )


def read_bronze_stream(
    bronze: DatePartitionedStore,
    checkpoint: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> tuple[DataFrame, Reader]:
    """Stream bronze rows, each with its source ``file``, for the query at the given checkpoint.

    Compaction skips a file until the stream has acknowledged it through the returned reader.
    """
    checkpoint_folder = Folder(bronze.spark, checkpoint)
    reader = follow(
        bronze, get_or_create_stream_name(checkpoint_folder), checkpoint_folder.location
    )
    location = escape_glob(bronze.folder.location)
    # Partition discovery is not used because the stream may start before any partitions exist.
    stream_df = (
        read_parquet_stream(bronze.spark, location, bronze.schema, files_per_batch)
        .withColumns(
            {DATE_COLUMN: partition_date_col(), "file": relative_file_path_col()}
        )
        .withColumn("ingested_at", ingested_at_col())
    )
    return reader.needs(stream_df), reader


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send every copy of a hot row to one task, whereas an aggregation
    combines the copies before the shuffle. In a stream, ``current_timestamp`` is the batch
    timestamp, which is stable across retries.
    """
    grouped = stream_df.withColumn("_batch", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
    return grouped.agg(is_new).filter("_is_new").drop("_is_new")
