"""Count each owner's keys that also occur elsewhere, scaling to hundreds of keys per document.

Most keys are unique, and one row per key would cost far more than the documents themselves. Tasks
therefore shuffle keys as packed arrays, one per hash bucket (``slot``), and pack counts similarly.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.arrays import is_duplicated, find_run_starts, assign_hash_buckets
from forecourt.llm.steps import chunk_by_size, pack_slices, records, unpack_slices

_KEY_BATCH_SIZE = 1 << 20
_BUCKETS_PER_OWNER_GROUP = 4
_POSTINGS_SCHEMA = "slot long, tags binary, owners binary, settled binary"
_COUNTS_SCHEMA = "group long, owners binary, counts binary"


def count_shared_keys(
    df: DataFrame, keys_of: Callable[[bytes], list[np.ndarray]], slot_count: int
) -> DataFrame:
    """Return an upper bound on the ``shared`` key count per ``owner``, omitting owners with none.

    ``df`` has a 64-bit owner id and a value, from which ``keys_of`` derives arrays of uniformly
    distributed 64-bit keys. A task holds one bucket in memory at a time, so ``slot_count`` should
    scale with the number of keys. Within a bucket, keys are compared by their low 32 bits, so rare
    collisions can cause an overcount.
    """
    postings_df = df.mapInArrow(
        partial(_build_postings, keys_of, slot_count), _POSTINGS_SCHEMA
    )
    group_count = 1 + slot_count // _BUCKETS_PER_OWNER_GROUP
    partial_counts_df = postings_df.groupBy("slot").applyInArrow(
        lambda bucket: _count_shared_in_bucket(bucket, group_count), _COUNTS_SCHEMA
    )
    return partial_counts_df.groupBy("group").applyInArrow(
        _sum_counts_by_owner, "owner long, shared long"
    )


def _build_postings(
    keys_of: Callable, slot_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    owner_keys = (
        (owner, keys) for owner, value in records(batches) for keys in keys_of(value)
    )
    for chunk in chunk_by_size(
        owner_keys, lambda entry: len(entry[1]), _KEY_BATCH_SIZE
    ):
        yield _pack_keys_by_bucket(chunk, slot_count)


def _pack_keys_by_bucket(
    owner_keys: list[tuple[int, np.ndarray]], slot_count: int
) -> pa.RecordBatch:
    """Pack keys by hash bucket, emitting each key at most twice per batch to limit skew.

    Further occurrences are already known to be shared, so their owners go in the ``settled``
    column and are distributed evenly across the buckets.
    """
    owners, key_arrays = zip(*owner_keys)
    keys = np.concatenate(key_arrays).view(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    owners = np.repeat(owners, list(map(len, key_arrays)))[order]
    emit_mask = np.ones(len(keys), bool)
    emit_mask[2:] = keys[2:] != keys[:-2]
    keys = keys[emit_mask]
    known_shared_owners = owners[~emit_mask]
    bucket_ids = assign_hash_buckets(keys, slot_count).astype(np.int64)
    starts = find_run_starts(bucket_ids)
    return pa.record_batch(
        {
            "slot": bucket_ids[starts],
            "tags": pack_slices(keys.astype(np.uint32), starts),
            "owners": pack_slices(owners[emit_mask], starts),
            "settled": pack_slices(
                known_shared_owners,
                np.arange(len(starts)) * len(known_shared_owners) // len(starts),
            ),
        }
    )


def _count_shared_in_bucket(bucket: pa.Table, group_count: int) -> pa.Table:
    """Count each owner's shared keys in one bucket and pack the counts by owner group."""
    matched_owners = unpack_slices(bucket["owners"], np.uint64)[
        is_duplicated(unpack_slices(bucket["tags"], np.uint32))
    ]
    known_shared_owners = unpack_slices(bucket["settled"], np.uint64)
    owners, counts = np.unique(
        np.concatenate([matched_owners, known_shared_owners]), return_counts=True
    )
    group_ids = assign_hash_buckets(owners, group_count).astype(np.int64)
    starts = find_run_starts(group_ids)
    return pa.table(
        {
            "group": group_ids[starts],
            "owners": pack_slices(owners, starts),
            "counts": pack_slices(counts, starts),
        }
    )


def _sum_counts_by_owner(group: pa.Table) -> pa.Table:
    owners, owner_indices = np.unique(
        unpack_slices(group["owners"], np.int64), return_inverse=True
    )
    shared_counts = np.bincount(
        owner_indices, unpack_slices(group["counts"], np.int64)
    ).astype(np.int64)
    return pa.table({"owner": owners, "shared": shared_counts})
