"""Exact substring deduplication: remove long byte strings that repeat anywhere in the corpus.

A suffix array of the whole corpus would be many times its size, so it is built in buckets. Each
suffix is assigned an anchor (a minimizer): the half-length substring with the smallest hash in its
first ``length`` bytes. Suffixes with the same prefix get the same anchor at the same offset, and so
land in one bucket. Adjacent suffixes usually share an anchor and are shuffled as one text segment.

1. Count the anchors. A suffix with a unique anchor cannot repeat, which filters out most text.
2. Shuffle the remaining segments by anchor and sort their suffixes within each task.
3. Remove the ``length``-byte prefixes that match between adjacent sorted suffixes.

The bucket of a skewed anchor is salted into parts that are sorted separately. Each part emits a
128-bit digest per distinct substring, so that duplicates across parts are detected as well.

Repeated passages are detected by the same algorithm, using words as symbols instead of bytes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm.arrays import is_duplicated, find_run_starts, assign_hash_buckets
from forecourt.llm.expressions import text_bytes
from forecourt.llm.steps import (
    make_arrow_udf,
    chunk_by_size,
    pack_slices,
    records,
    store,
    unpack_slices,
    join_document_facts,
)
from forecourt.llm.suffix_sort import PolynomialHasher, sort_suffixes

SymbolEncoder = Callable[[bytes], np.ndarray]

_SUFFIX_BATCH_SIZE = 1 << 14
_SORT_BATCH_BYTES = 1 << 20
_SEGMENTS_SCHEMA = (
    "array<struct<anchor: long, lead: int, segment: binary, starts: array<long>>>"
)
_RUNS_SCHEMA = "array<struct<start: long, end: long>>"
_SPANS_SCHEMA = pa.schema({"key": pa.binary(), "start": pa.int64(), "end": pa.int64()})
_MATCHES_SCHEMA = pa.schema(
    [*_SPANS_SCHEMA, ("slot", pa.int64()), ("strings", pa.binary())]
)
_SUBSTRING_DTYPE = np.dtype([("digest", "S16"), ("key", "V16"), ("start", np.int32)])


def drop_repeated_bytes(
    docs_df: DataFrame,
    length: int = 400,
    part_size: int = 512,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    Texts are treated as UTF-8. All occurrences are removed, including the first; they may overlap
    or be in the same document, but never cross documents. Adds ``removed_spans``, the maximal
    removed byte ranges as ``start`` and exclusive ``end``, and ``kept_bytes``. The kept bytes also
    replace ``text``, where a split character becomes U+FFFD. ``part_size`` is the number of an
    anchor's segments that are sorted together and does not affect the result.

    A duplicated passage of short words can fall below the byte threshold. Setting ``passage_words``
    also adds ``repeated_passages``: the maximal word ranges covered by repeated n-grams of that
    many words, as ``start`` and exclusive ``end`` word offsets into the input. Words are split on
    ASCII whitespace and compared by 64-bit hash. Passages are only reported and do not affect what
    is removed.

    All rows are returned and ids are ignored, so duplicate rows count as repeats too. Texts shorter
    than ``length`` are unchanged; a null text stays null and has null ``kept_bytes``. Long texts
    are never truncated. Empty input gives empty output. Other columns are preserved unless their
    names collide with the added ones.
    """
    if length < 2:
        raise ValueError("repeats must be at least 2 bytes long")
    if passage_words is not None and passage_words < 2:
        raise ValueError("passages must be at least 2 words long")
    join_key = _hash_text(text_bytes())
    removals_df = _find_repeated_spans(docs_df, _to_byte_symbols, length, part_size)
    if passage_words is None:
        return join_document_facts(
            docs_df,
            join_key,
            removals_df,
            _build_cleaned_columns,
            through=_remove_spans_if_present,
        )
    passages_df = _find_repeated_spans(
        docs_df, _to_word_symbols, passage_words, part_size
    )
    repeats_df = removals_df.join(
        passages_df.withColumnRenamed("spans", "passages"), "key", "full"
    )
    return join_document_facts(
        docs_df,
        join_key,
        repeats_df,
        _build_cleaned_columns_with_passages,
        through=_remove_spans_and_mark_passages,
    )


def _to_byte_symbols(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _to_word_symbols(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def _find_repeated_spans(
    docs_df: DataFrame, encoder: SymbolEncoder, length: int, part_size: int
) -> DataFrame:
    """Return the ``spans`` covered by repeats of ``length`` symbols for each text ``key``."""
    selector = _AnchorSelector(encoder, length)
    texts_df = docs_df.select(text_bytes().alias("text")).where(
        F.length("text") >= length
    )
    counts_df = _count_anchors(texts_df, selector, part_size)
    part_count = F.ceil(F.col("count") / part_size).alias("parts")
    skewed_df = store(
        counts_df.where(F.col("count") > part_size).select("anchor", part_count)
    )
    slot_count = 1 + (skewed_df.agg(F.sum("parts")).first()[0] or 0)

    salt = F.pmod(F.xxhash64("key", "starts"), F.col("parts"))
    sort_partition = partial(_sort_buckets, encoder(b"").dtype, length, slot_count)
    matches_df = store(
        _build_candidate_segments(texts_df, counts_df, selector)
        .join(skewed_df, "anchor", "left")
        .withColumn("part", salt)
        .select(*_Segment._fields)
        .repartition("anchor", "part")
        .sortWithinPartitions("anchor", "part")
        .mapInArrow(sort_partition, from_arrow_schema(_MATCHES_SCHEMA))
    )
    cross_part_df = (
        matches_df.where(F.col("slot").isNotNull())
        .groupBy("slot")
        .applyInArrow(
            lambda table: _find_cross_part_duplicates(table, length),
            from_arrow_schema(_SPANS_SCHEMA),
        )
    )
    spans_df = (
        matches_df.where(F.col("slot").isNull())
        .select(*_SPANS_SCHEMA.names)
        .union(cross_part_df)
    )
    distinct_spans = F.collect_set(F.array("start", "end")).alias("spans")
    return store(spans_df.groupBy("key").agg(distinct_spans))


class _AnchorSelector:
    """Selects the anchor (minimizer) of each suffix of a text for a given repeat length."""

    def __init__(self, encoder: SymbolEncoder, length: int):
        self._symbols = encoder
        self._length = length
        self._core = length // 2
        self._polynomial = PolynomialHasher(_SUFFIX_BATCH_SIZE + length)

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the hash of each anchor in the text."""
        return self._choose(self._symbols(text))[0]

    def segments(self, text: bytes, unique_anchors: list[int] | None) -> list[tuple]:
        """Return the anchor, anchor offset, content and start offsets of each distinct segment.

        Segments whose anchor is in ``unique_anchors`` are skipped.
        """
        symbols = self._symbols(text)
        hashes, positions, starts = (
            values.tolist() for values in self._choose(symbols)
        )
        ends = [start + self._length - 1 for start in starts[1:]] + [len(symbols)]
        excluded = set(unique_anchors or ())
        starts_by_segment = {}
        for anchor, position, start, end in zip(hashes, positions, starts, ends):
            if anchor not in excluded:
                segment = anchor, position - start, symbols[start:end].tobytes()
                starts_by_segment.setdefault(segment, []).append(start)
        return [(*segment, starts) for segment, starts in starts_by_segment.items()]

    def _choose(self, symbols: np.ndarray) -> np.ndarray:
        """Return three rows: anchor hashes, anchor positions, and each anchor's first suffix."""
        if len(symbols) < self._length:
            return np.empty((3, 0), np.int64)
        block_starts = range(0, len(symbols) - self._length + 1, _SUFFIX_BATCH_SIZE)
        anchors = np.concatenate(
            [self._choose_in_block(symbols, start) for start in block_starts], axis=1
        )
        return anchors.take(find_run_starts(anchors[1]), axis=1)

    def _choose_in_block(self, symbols: np.ndarray, start: int) -> list[np.ndarray]:
        sums = self._polynomial.prefix_sums(
            symbols[start:][: _SUFFIX_BATCH_SIZE + self._length - 1]
        )
        hashes = sums[self._core :] - sums[: -self._core]
        hashes *= self._polynomial.scales[: len(hashes)]
        hashes = hashes.view(np.int64)
        # Pack the position into the low 32 bits, so the minimum also gives the leftmost argmin.
        minima = (hashes & ~0xFFFFFFFF) | np.arange(len(hashes))
        covered = 1
        window_size = self._length - self._core + 1
        while step := min(covered, window_size - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        run_starts = find_run_starts(minima)
        positions = minima[run_starts] & 0xFFFFFFFF
        return [hashes[positions], positions + start, run_starts + start]


def _hash_text(text: Column) -> Column:
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _count_anchors(
    texts_df: DataFrame, selector: _AnchorSelector, part_size: int
) -> DataFrame:
    """Return the skewed anchors, and the unique anchors with their text's hash and anchor count."""
    hashes_udf = make_arrow_udf(selector.hashes, "array<long>")
    return store(
        texts_df.select(
            F.xxhash64("text").alias("owner"), hashes_udf("text").alias("anchors")
        )
        .select(
            "owner",
            F.size("anchors").alias("owned"),
            F.explode("anchors").alias("anchor"),
        )
        .groupBy("anchor")
        .agg(
            F.count("*").alias("count"),
            *[F.min(name).alias(name) for name in ("owner", "owned")],
        )
        .where((F.col("count") == 1) | (F.col("count") > part_size))
    )


def _build_candidate_segments(
    texts_df: DataFrame, counts_df: DataFrame, selector: _AnchorSelector
) -> DataFrame:
    """Return the segments of non-unique anchors, deduplicating texts into a ``copies`` count."""
    unique_anchors = F.collect_list("anchor")
    all_unique = F.count("*") == F.max("owned")
    unique_anchors_df = (
        counts_df.where(F.col("count") == 1)
        .groupBy("owner")
        .agg(
            all_unique.alias("is_settled"),
            F.when(~all_unique, unique_anchors).alias("unique"),
        )
    )
    segments_udf = make_arrow_udf(selector.segments, _SEGMENTS_SCHEMA)
    return (
        texts_df.withColumn("owner", F.xxhash64("text"))
        .join(store(unique_anchors_df), "owner", "left")
        .where(~F.col("is_settled").eqNullSafe(True))
        .groupBy(_hash_text(F.col("text")).alias("key"))
        .agg(
            F.count("*").alias("copies"),
            *[F.first(c).alias(c) for c in ("text", "unique")],
        )
        .select("key", "copies", segments_udf("text", "unique").alias("segments"))
        .select("key", "copies", F.inline("segments"))
    )


def _sort_buckets(
    dtype: np.dtype, length: int, slot_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort whole parts in chunks, yielding repeated spans and salted buckets' substring digests."""
    segments = map(_Segment._make, records(batches))
    parts = (list(part) for _, part in groupby(segments, attrgetter("anchor", "part")))
    for chunk in chunk_by_size(
        parts, len, 1 + _SORT_BATCH_BYTES // (length * dtype.itemsize)
    ):
        suffix_array = _SuffixArray(chunk, dtype, length)
        if spans := list(suffix_array.repeated_spans()):
            yield _to_matches_batch(**dict(zip(_SPANS_SCHEMA.names, zip(*spans))))
        if len(substrings := suffix_array.strings_of_split_buckets()):
            yield _pack_substrings_by_bucket(substrings, slot_count)


class _Segment(NamedTuple):
    """A text slice whose suffixes share an ``anchor`` at offset ``lead``, with its locations."""

    anchor: int
    part: int | None
    lead: int
    segment: bytes
    key: bytes
    starts: list[int]
    copies: int


class _SuffixArray:
    """Suffix array over the segments of several parts, deduplicated per part before sorting."""

    def __init__(self, parts: list[list[_Segment]], dtype: np.dtype, length: int):
        rows_by_segment = defaultdict(list)
        for part_id, part in enumerate(parts):
            for row in part:
                rows_by_segment[part_id, row.lead, row.segment].append(row)
        part_ids, leads, contents = zip(*rows_by_segment)
        self._length = length
        self._rows = list(rows_by_segment.values())
        self._text = np.frombuffer(b"".join(contents), dtype)
        self._offsets = np.cumsum([0, *map(len, contents)]) // dtype.itemsize
        # No suffix starts in the last length - 1 symbols of a segment.
        skipped = self._per_suffix(np.arange(len(contents)) * (length - 1))
        self._suffixes = np.arange(len(skipped)) + skipped
        anchor_offsets = self._per_suffix(self._offsets[:-1] + leads) - self._suffixes
        buckets = self._per_suffix(part_ids) * length + anchor_offsets
        sorted_suffixes, match_indices = sort_suffixes(
            self._text, self._suffixes, buckets, length
        )
        self._equal_to_next = sorted_suffixes[match_indices]
        self._equal_to_previous = sorted_suffixes[match_indices + 1]

    def repeated_spans(self) -> Iterator[tuple[bytes, int, int]]:
        """Yield the key, start and end of each span covered by duplicate substrings."""
        occurrences = [
            sum(len(row.starts) * row.copies for row in rows) for rows in self._rows
        ]
        is_repeated = np.zeros(len(self._text), bool)
        is_repeated[self._suffixes] = self._per_suffix(occurrences) > 1
        is_repeated[self._equal_to_next] = is_repeated[self._equal_to_previous] = True
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        segment_ids, starts = self._locate(run_starts)
        ends = starts + (run_ends - run_starts) + self._length - 1
        for segment_id, start, end in zip(
            segment_ids.tolist(), starts.tolist(), ends.tolist()
        ):
            for row in self._rows[segment_id]:
                for span in _merge_spans(
                    (offset + start, offset + end) for offset in row.starts
                ):
                    yield row.key, *span

    def strings_of_split_buckets(self) -> np.ndarray:
        """Return the digest and one location of each distinct substring in a salted bucket."""
        rows = [first for first, *_ in self._rows]
        positions = self._suffixes[
            self._per_suffix([row.part is not None for row in rows])
        ]
        positions = positions[
            ~np.isin(positions, self._equal_to_previous, kind="table")
        ]
        segment_ids, starts = self._locate(positions)
        text = memoryview(self._text)
        contents = (
            text[position : position + self._length] for position in positions.tolist()
        )
        substrings = np.empty(len(positions), _SUBSTRING_DTYPE)
        substrings["digest"] = list(map(xxhash.xxh3_128_digest, contents))
        substrings["key"] = np.array([row.key for row in rows], "V16")[segment_ids]
        substrings["start"] = (
            np.array([row.starts[0] for row in rows])[segment_ids] + starts
        )
        return substrings

    def _per_suffix(self, segment_values: Iterable) -> np.ndarray:
        return np.repeat(segment_values, np.diff(self._offsets) - self._length + 1)

    def _locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in the concatenated text to segment ids and offsets within the segments."""
        segment_ids = self._offsets.searchsorted(positions, "right") - 1
        return segment_ids, positions - self._offsets[segment_ids]


def _pack_substrings_by_bucket(
    substrings: np.ndarray, slot_count: int
) -> pa.RecordBatch:
    slots = assign_hash_buckets(
        substrings["digest"].astype("S8").view(np.uint64), slot_count
    ).astype(np.int64)
    order = np.argsort(slots, kind="stable")
    starts = find_run_starts(slots[order])
    return _to_matches_batch(
        slot=slots[order[starts]], strings=pack_slices(substrings[order], starts)
    )


def _to_matches_batch(**columns) -> pa.RecordBatch:
    nulls = [None] * min(map(len, columns.values()))
    values = [columns.get(name, nulls) for name in _MATCHES_SCHEMA.names]
    return pa.record_batch(values, schema=_MATCHES_SCHEMA)


def _find_cross_part_duplicates(table: pa.Table, length: int) -> pa.Table:
    """Return the spans of substrings that occur in more than one part."""
    substrings = unpack_slices(table["strings"], _SUBSTRING_DTYPE)
    duplicates = substrings[is_duplicated(substrings["digest"])]
    starts = duplicates["start"].astype(np.int64)
    return pa.table(
        [duplicates["key"].tolist(), starts, starts + length], schema=_SPANS_SCHEMA
    )


def _merge_spans(spans: Iterable) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans. The input must be sorted by start."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    text: bytes | None, spans: list[list[int]] | None
) -> tuple[bytes | None, list]:
    if text is None:
        return None, []
    merged = _merge_spans(sorted(spans))
    starts, ends = zip(*merged)
    return b"".join(text[a:b] for a, b in zip((0, *ends), (*starts, len(text)))), merged


def _remove_spans_if_present(removal: Column) -> Column:
    remove_udf = make_arrow_udf(_remove_spans, f"kept binary, runs {_RUNS_SCHEMA}")
    return remove_udf(
        F.when(removal["spans"].isNotNull(), text_bytes()), removal["spans"]
    )


def _remove_spans_and_mark_passages(repeats: Column) -> Column:
    merge_udf = make_arrow_udf(
        lambda spans: _merge_spans(sorted(spans or ())), _RUNS_SCHEMA
    )
    passages = merge_udf(repeats["passages"]).alias("passages")
    return F.struct(_remove_spans_if_present(repeats).alias("rest"), passages)


def _build_cleaned_columns(rest: Column) -> dict[str, Column]:
    return {
        "text": F.coalesce(F.make_valid_utf8(rest["kept"].cast("string")), "text"),
        "kept_bytes": F.coalesce(rest["kept"], text_bytes()),
        "removed_spans": rest["runs"],
    }


def _build_cleaned_columns_with_passages(found: Column) -> dict[str, Column]:
    return _build_cleaned_columns(found["rest"]) | {
        "repeated_passages": found["passages"]
    }
