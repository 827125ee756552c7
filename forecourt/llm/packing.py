"""Pack documents into fixed-length training sequences, splitting only those that do not fit."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.bin_completion import solve_bin_packing
from forecourt.llm.expressions import text_bytes
from forecourt.llm.steps import (
    chunk_by_size,
    records,
    get_unused_column_name,
    repartition_for_compute,
    store,
    join_document_facts,
)
from forecourt.llm.token_ids import TOKEN_ID_DTYPE, TokenEncoder

_BYTES_AT_ONCE, _TOKENS_AT_ONCE = 1 << 25, 1 << 20
_LONG = pa.int64()
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "piece": pa.int32(),
        "start": _LONG,
        "length": _LONG,
        "ids": pa.binary(),
    }
)
_PLACEMENT_SCHEMA = pa.schema({"key": _LONG, "sequence_id": _LONG, "offset": _LONG})


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Each row has ``doc_id``, a 0-based
    ``piece`` index, its ``start`` in the document, its ``length`` and its ``ids`` as little-endian
    32-bit integers. The tokenizer's JSON file is read once and broadcast to the executors.

    Every row is treated as a document, including duplicates and rows with a null id. A null or empty
    text yields only ``end_id``. Other columns are ignored, and empty input returns no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts.mapInArrow(
        partial(_tokenize_batches, definition, capacity, end_id),
        from_arrow_schema(_PIECE_SCHEMA),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, group_size: int = 10_000, max_steps: int = 10_000
) -> DataFrame:
    """Bin-pack pieces contiguously into sequences, adding ``sequence_id`` and ``offset``.

    Each ``length`` must be from 1 to ``capacity``. Pieces shorter than ``capacity`` are hashed into
    groups of about ``group_size``, and each group is packed by bin completion. ``max_steps`` limits
    a group's search for an improvement on best fit; every piece is placed regardless. Pieces of
    equal length are interchangeable, duplicate rows are each placed, and other columns are preserved.
    """
    row_id_name = get_unused_column_name(pieces, "number")
    row_id = F.col(row_id_name)
    length = F.col("length")
    indexed_pieces = store(
        pieces.withColumn(row_id_name, F.monotonically_increasing_id())
    )
    partial_pieces = indexed_pieces.where(~length.eqNullSafe(capacity)).select(
        row_id.alias("key"), length
    )
    num_groups = 1 + partial_pieces.count() // group_size

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity, max_steps)

    bucketed = partial_pieces.withColumn(
        "group", F.pmod(F.xxhash64("key"), F.lit(num_groups))
    )
    grouped = repartition_for_compute(bucketed, "group").groupBy("group")
    placements = grouped.applyInArrow(pack, from_arrow_schema(_PLACEMENT_SCHEMA))
    return join_document_facts(
        indexed_pieces,
        row_id,
        store(placements),
        lambda placement: {
            "sequence_id": F.coalesce(placement["sequence_id"], row_id),
            "offset": F.coalesce(placement["offset"], F.lit(0)),
        },
    ).drop(row_id_name)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its pieces' start ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["offset"].alias("offsets")
    )


def _tokenize_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def generate_pieces() -> Iterator[tuple]:
        encoder = None
        for rows in chunk_by_size(
            records(batches), lambda row: 100 + len(row[1]), _BYTES_AT_ONCE
        ):
            encoder = encoder or TokenEncoder(definition.value)
            doc_ids, texts = zip(*rows)
            for doc_id, text_ids in zip(doc_ids, encoder.encode(texts)):
                ids = np.append(text_ids, end_id).astype(TOKEN_ID_DTYPE)
                boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
                for piece_index, (start, end) in enumerate(pairwise(boundaries)):
                    yield doc_id, piece_index, start, end - start, ids[
                        start:end
                    ].tobytes()

    for chunk in chunk_by_size(
        generate_pieces(), lambda piece: piece[3], _TOKENS_AT_ONCE
    ):
        yield pa.record_batch(list(zip(*chunk)), schema=_PIECE_SCHEMA)


def _pack_group(group: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    """Pack one group. Each sequence uses its first piece's key as its id, so ids never collide."""
    lengths = group["length"].to_pylist()
    keys_by_length = defaultdict(list)
    for key, length in sorted(zip(group["key"].to_pylist(), lengths)):
        if length not in range(1, capacity + 1):
            raise ValueError(
                f"a piece of length {length} cannot be packed into {capacity}"
            )
        keys_by_length[length].append(key)
    placements = []
    for bin_lengths in solve_bin_packing(lengths, capacity, max_steps):
        bin_keys = [keys_by_length[length].pop() for length in bin_lengths]
        offsets = accumulate(bin_lengths, initial=0)
        placements += [
            (key, bin_keys[0], offset) for key, offset in zip(bin_keys, offsets)
        ]
    return pa.table(list(zip(*placements)), schema=_PLACEMENT_SCHEMA)
