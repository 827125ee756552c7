"""Deduplicate multi-sentence spans across the corpus, keeping the first occurrence of each."""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import find_run_starts
from forecourt.llm.expressions import document_key, text_or_empty
from forecourt.llm.steps import make_arrow_udf, store, join_document_facts
from forecourt.operators.joins import join_null_safe

_SENTENCE_END = re.compile(r"""[.!?\n。！？](?:(?<![.!?])|["'”’)\]]{0,2}\s)\s*""")
_SPANS_SCHEMA = (
    "struct<high: array<long>, low: array<long>, start: array<int>, end: array<int>>"
)


def sentences(text: str) -> list[str]:
    """Split text after sentence-ending punctuation and newlines, keeping trailing whitespace."""
    boundaries = [
        0,
        *[match.end() for match in _SENTENCE_END.finditer(text)],
        len(text),
    ]
    return [text[start:end] for start, end in pairwise(boundaries) if start < end]


@dataclass(frozen=True)
class SentenceSpanConfig:
    """Settings for the sentence spans to compare. One span starts and one ends at every sentence.

    A span normally has ``sentences`` sentences. It is extended until it reaches ``min_chars``,
    since shorter spans repeat by chance, and ends early once it reaches ``enough_chars``.
    """

    sentences: int = 3
    min_chars: int = 100
    enough_chars: int = 200

    def spans(self, text: str) -> tuple[np.ndarray, ...]:
        """Return the high and low digest halves and start and end sentence indices of all spans."""
        normalised = [
            " ".join(sentence.lower().split()) for sentence in sentences(text)
        ]
        char_offsets = np.cumsum([0, *map(len, normalised)])
        boundaries = np.arange(len(char_offsets))
        starts = np.concatenate(
            [
                boundaries,
                len(normalised)
                - self._ends(char_offsets[-1] - char_offsets[::-1])[::-1],
            ]
        )
        ends = np.concatenate([self._ends(char_offsets), boundaries])
        encoded_spans = np.sort(
            (starts * len(char_offsets) + ends)[
                (starts >= 0) & (ends <= len(normalised))
            ]
        )
        starts, ends = np.divmod(
            encoded_spans[find_run_starts(encoded_spans)], len(char_offsets)
        )
        span_texts = [
            " ".join(normalised[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        digest_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, span_texts)), np.int64
        )
        return (
            digest_halves[::2],
            digest_halves[1::2],
            starts.astype(np.int32),
            ends.astype(np.int32),
        )

    def _ends(self, char_offsets: np.ndarray) -> np.ndarray:
        """Return the exclusive end index of the span that starts at each sentence offset."""
        default_ends = np.arange(len(char_offsets)) + self.sentences
        extended_ends = np.maximum(
            default_ends, char_offsets.searchsorted(char_offsets + self.min_chars)
        )
        return np.minimum(
            extended_ends, char_offsets.searchsorted(char_offsets + self.enough_chars)
        )


def drop_repeated_sentences(
    docs: DataFrame, config: SentenceSpanConfig = SentenceSpanConfig()
) -> DataFrame:
    """Remove every sentence in a previously seen span from ``text`` and count the removals.

    Spans are compared by 128-bit digest after normalising case and whitespace. Occurrences are
    ordered by document id, then by position in the document. Null ids sort last, and ties on id are
    broken by text hash. Rows with the same id and text count as one document and get the same
    result.

    All rows are returned, with an added ``n_sentences_removed`` column. Texts that are null, empty
    or too short to form a span are left unchanged. Texts are never truncated. Empty input returns
    no rows. An existing ``n_sentences_removed`` column is overwritten, and others are preserved.
    """
    span_hashes = make_arrow_udf(config.spans, _SPANS_SCHEMA)(text_or_empty())
    hashed_df = store(
        docs.select(document_key().alias("key"), span_hashes.alias("spans"))
    )
    spans_df = hashed_df.select("key", "spans.*").select(
        "key", F.inline(F.arrays_zip("high", "low", "start", "end"))
    )
    # Most spans are unique, and half of the digest is enough to filter those out.
    duplicate_hashes_df = store(
        spans_df.groupBy("high").count().filter(F.col("count") > 1).select("high")
    )
    candidates_df = store(spans_df.join(duplicate_hashes_df, "high"))
    position = F.struct("key", "start")
    first_seen_df = candidates_df.groupBy("high", "low").agg(
        F.min(position).alias("first")
    )
    duplicates_df = join_null_safe(
        candidates_df, first_seen_df, ["high", "low"], "inner"
    ).filter(position != F.col("first"))
    removals_df = store(
        duplicates_df.groupBy("key").agg(
            F.collect_set(F.array("start", "end")).alias("runs")
        )
    )

    def apply_removal(removal: Column) -> Column:
        affected_text = F.when(removal.isNotNull(), F.col("text"))
        return make_arrow_udf(_remove_sentence_spans, "text string, removed long")(
            affected_text, removal["runs"]
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "text": F.coalesce(result["text"], "text"),
            "n_sentences_removed": result["removed"],
        }

    return join_document_facts(
        docs, document_key(), removals_df, build_output_columns, through=apply_removal
    )


def _remove_sentence_spans(
    text: str | None, runs: list[list[int]] | None
) -> tuple[str | None, int]:
    """Return the text without the spans in ``runs``, and the number of sentences removed.

    A line keeps its line break even if its last sentence is removed.
    """
    if text is None:
        return None, 0
    removed_indices = {index for start, end in runs for index in range(start, end)}
    kept_sentences = []
    for index, sentence in enumerate(sentences(text)):
        if index not in removed_indices:
            kept_sentences.append(sentence)
        elif kept_sentences and "\n" in sentence and "\n" not in kept_sentences[-1]:
            kept_sentences[-1] = kept_sentences[-1].rstrip() + "\n"
    return "".join(kept_sentences), len(removed_indices)
