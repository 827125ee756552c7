"""Streaming equivalents of the hourly load and daily publish jobs."""

from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.figures import to_serving_schema
from forecourt.operators.gate import ValidationRule
from forecourt.plans.ingest import ingest_rows
from forecourt.runtime.scratch import cached, temporary_scratch
from forecourt.sources import landing
from forecourt.sources.lake import Lake
from forecourt.streaming.inputs import FILES_PER_BATCH, read_bronze_stream
from forecourt.streaming.runner import MicroBatch, start

BYTES_PER_BATCH = 8 * 1024**3


def start_ingest(
    lake: Lake,
    location: str,
    checkpoint: str,
    trigger_interval: str | None = None,
    rules: Sequence[ValidationRule] = (),
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Validate each landed CSV file and ingest it exactly once into bronze and quarantine.

    Files are identified by path. Senders that reuse file names should deliver to an inbox, from
    which ``landing.move_inbox_files`` moves each file to the landing zone under a unique name.
    """

    def ingest_batch(batch: MicroBatch) -> None:
        with temporary_scratch():
            ingest_rows(lake, landing.read_listed_files(batch.rows), batch.name, rules)

    lake.bronze.folder.make()
    lake.quarantine.folder.make()
    files_df = landing.stream_files(lake.spark, location, bytes_per_batch)
    return start(files_df, ingest_batch, checkpoint, trigger_interval)


def start_serving_refresh(
    lake: Lake,
    checkpoint: str,
    trigger_interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Upsert new bronze rows into the serving table. Late rows never overwrite newer ones."""
    stream_df, reader = read_bronze_stream(lake.bronze, checkpoint, files_per_batch)

    def upsert_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as sales_df:
            lake.serving.put_if_newer(to_serving_schema(sales_df))
            reader.confirm(sales_df, batch.number)

    return start(stream_df, upsert_batch, checkpoint, trigger_interval)
