"""Idempotent ways to merge a micro-batch into a table, safe when Spark replays the batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.sources.versioned_table import VersionedTable
from forecourt.streaming.runner import MicroBatch


def upsert_by_key(
    table: VersionedTable, updates_df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Upsert rows into the table, replacing existing rows with the same key."""
    table.merge(
        updates_df,
        lambda existing_df, new_df: existing_df.join(
            new_df, list(key_columns), "left_anti"
        ).unionByName(new_df),
    )


def add_batch_idempotently(
    table: VersionedTable,
    batch: MicroBatch,
    increments_df: DataFrame,
    key_columns: Sequence[str],
) -> None:
    """Add a batch's increments to the stored totals, committing the batch ID along with them.

    Raises ``ValueError`` for a stream with a different checkpoint, which would double-count rows.
    """
    base_version = table.current()
    if base_version.marks.get("stream", batch.stream) != batch.stream:
        raise ValueError(
            f"{table.folder.location} belongs to a stream with another checkpoint"
        )
    if base_version.marks.get("batch", -1) >= batch.number:
        # Upstream stateful operators commit their state only when all their rows are consumed.
        batch.rows.write.format("noop").mode("append").save()
        return
    sum_exprs = [
        F.sum(name).alias(name)
        for name in increments_df.columns
        if name not in key_columns
    ]
    table.merge(
        increments_df,
        lambda existing_df, new_df: existing_df.unionByName(new_df)
        .groupBy(*key_columns)
        .agg(*sum_exprs),
        {"stream": batch.stream, "batch": batch.number},
        base_version,
    )
