"""Shared streaming setup: checkpointing, triggers and micro-batch handling.

No stream uses a watermark. A month can be revised years later, so late data is never dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt.runtime.folder import Folder, generate_unique_name
from forecourt.runtime.frames import create_empty_df
from forecourt.runtime.session import override_conf

_STREAM_NAME_FILE = "stream.json"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a failure, Spark replays the same rows with the same batch ID."""

    rows: DataFrame
    stream: str
    number: int

    @property
    def name(self) -> str:
        """A run name that is unique to this batch and stable across retries."""
        return f"{self.stream}-{self.number}"


def get_or_create_stream_name(checkpoint: Folder) -> str:
    """Return the stream name stored in the checkpoint, generating it on the first start."""
    if not checkpoint.exists(_STREAM_NAME_FILE):
        checkpoint.publish_json(_STREAM_NAME_FILE, generate_unique_name("stream"))
    return checkpoint.read_json(_STREAM_NAME_FILE)


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[MicroBatch], Any],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream, or resume it from its checkpoint, which must be on shared storage.

    ``every`` is the trigger interval, such as ``"1 hour"``. If omitted, the query processes all
    available data and stops. State is kept off-heap in RocksDB unless the session configures
    another state store provider.
    """
    spark = stream_df.sparkSession
    stream_name = get_or_create_stream_name(Folder(spark, checkpoint))

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Adaptive query execution (AQE) is disabled in a stateful stream's own session. The union
        # rebinds the rows to the caller's session, so joins and writes use AQE as in a batch job.
        batch_handler(
            MicroBatch(
                create_empty_df(spark, batch_df.schema).union(batch_df),
                stream_name,
                batch_id,
            )
        )

    writer = stream_df.writeStream.foreachBatch(on_batch).outputMode("update")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A stream copies the session config when it starts, so a temporary override is enough.
    with override_conf(
        spark,
        {
            _STATE_STORE_PROVIDER_KEY: spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            )
        },
    ):
        return writer.start(checkpointLocation=checkpoint)
