"""Reject documents that are too short, too repetitive or mostly host-level boilerplate.

Boilerplate is detected by the document frequency of each line. Only hashes are shuffled to compute
it, and all logic runs as native column expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.expressions import (
    WORD_PATTERN,
    document_key,
    bind_once,
    text_or_empty,
    remove_lines,
    split_words,
)
from forecourt.llm.steps import (
    disable_broadcast,
    store,
    with_derived_columns,
    join_document_facts,
)
from forecourt.operators.joins import join_null_safe

_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for :func:`apply_quality_rules`.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of them are in repeated n-grams of ``repeat_window`` words. A
    line is boilerplate if it appears in more than ``max_line_documents`` of a host's documents,
    regardless of host size. A document is also rejected if boilerplate removal leaves fewer than
    ``min_words_left`` words, or less than ``min_share_left`` of its original words.

    Set ``max_line_share`` to exempt lines found in at most that fraction of a host's documents.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_documents: int = 4
    max_line_share: float | None = None
    min_words_left: int = 10
    min_share_left: float = 0.25


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add a ``kept`` flag to each document.

    Also adds metrics of the original text (``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``), whether those metrics alone reject it (``base_failed``),
    ``n_lines_removed`` and ``n_words_removed``. Lines are compared after normalising case, numbers
    and whitespace. Blank lines are never removed.

    Identical texts count as one document per host, so duplicates do not inflate line frequencies
    and all get the same result. Null hosts are grouped as one host, and ids may be null. Null and
    empty texts are left unchanged, have no words and fail. Texts are never truncated. Empty input
    returns no rows. Existing columns with the same name as an output column are overwritten, and
    all others are preserved.
    """
    key = document_key(F.col(host_col))
    removals_df = disable_broadcast(
        _find_boilerplate_lines(docs, key, F.col(host_col), limits)
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        n_words = F.col("n_words")
        n_words_removed = F.coalesce(removal["words"], F.lit(0))
        is_repetitive = (
            100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
        )
        base_failed = (n_words < limits.min_words) | is_repetitive
        min_remaining_words = F.greatest(
            F.lit(limits.min_words_left), limits.min_share_left * n_words
        )
        return {
            "text": remove_lines(F.col("text"), removal["numbers"]),
            "base_failed": base_failed,
            "n_lines_removed": F.coalesce(
                F.array_size(removal["numbers"]), F.lit(0)
            ).cast("long"),
            "n_words_removed": n_words_removed,
            "kept": ~base_failed
            & (
                (n_words_removed == 0)
                | (n_words - n_words_removed >= min_remaining_words)
            ),
        }

    return join_document_facts(
        _with_text_metrics(docs, limits.repeat_window),
        key,
        removals_df,
        build_output_columns,
    )


def _find_boilerplate_lines(
    docs: DataFrame, key: Column, host: Column, limits: QualityThresholds
) -> DataFrame:
    """Return the boilerplate line ``numbers`` and their total ``words`` per document ``key``."""
    hashed_df = store(
        docs.select(key.alias("key"), F.xxhash64(host).alias("host"), _hash_lines())
    )
    lines_df = hashed_df.select("key", "host", F.inline("lines")).filter(
        F.col("words") > 0
    )
    doc_count = F.count_distinct("key.content")
    frequent_lines_df = (
        lines_df.groupBy("host", "line")
        .agg(doc_count.alias("documents"))
        .filter(F.col("documents") > limits.max_line_documents)
    )
    if limits.max_line_share is not None:
        host_counts_df = hashed_df.groupBy("host").agg(doc_count.alias("of_host"))
        max_doc_count = limits.max_line_share * F.col("of_host")
        frequent_lines_df = join_null_safe(
            frequent_lines_df, host_counts_df, ["host"], "inner"
        ).filter(F.col("documents") > max_doc_count)
    boilerplate_df = store(frequent_lines_df.select("host", "line"))
    return store(
        lines_df.join(boilerplate_df, ["host", "line"])
        .select("key", "number", "words")
        .distinct()
        .groupBy("key")
        .agg(F.collect_list("number").alias("numbers"), F.sum("words").alias("words"))
    )


def _hash_lines() -> Column:
    """Build the ``lines`` array of each line's index, normalised hash and word count."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return bind_once(
            split_words(line),
            lambda words: F.struct(
                line_number.alias("number"),
                F.xxhash64(F.array_join(words, " ")).alias("line"),
                F.size(words).alias("words"),
            ),
        )

    normalised = F.regexp_replace(F.lower(text_or_empty()), "[0-9]+", "0")
    return F.transform(F.split(normalised, "\n"), build_line_struct).alias("lines")


def _with_text_metrics(docs: DataFrame, repeat_window: int) -> DataFrame:
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metric_fns = {
        "n_words": F.size,
        "word_chars": lambda words: F.length(F.array_join(words, "")),
        "n_symbols": lambda _: F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": lambda _: bind_once(lines, _count_duplicates),
        "n_repeat_words": lambda words: _count_repeated_ngram_words(
            words, repeat_window
        ),
    }
    values = bind_once(
        split_words(text),
        lambda words: F.array(*[fn(words) for fn in metric_fns.values()]),
    )
    return with_derived_columns(
        docs,
        values,
        lambda metrics: {
            name: metrics[i].cast("long") for i, name in enumerate(metric_fns)
        },
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_ngram_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return (ngram["window"] == prev_hash) | (ngram["window"] == next_hash)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.lit(ngram_size), start - F.get(starts, i - 1)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(ngram_hashes: Column) -> Column:
        indexed_ngrams = F.transform(
            ngram_hashes, lambda h, i: F.struct(h.alias("window"), i.alias("start"))
        )
        n_covered = bind_once(
            bind_once(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
        return F.when(_count_duplicates(ngram_hashes) > 0, n_covered).otherwise(0)

    return bind_once(_hash_ngrams(words, ngram_size), count_repeated_words)


def _hash_ngrams(words: Column, ngram_size: int) -> Column:
    """Hash each word n-gram by recursively combining the hashes of two half-size n-grams.

    ``slice`` copies its whole input array, so slicing once per n-gram would be quadratic.
    """
    if ngram_size == 1:
        return words
    shift = ngram_size // 2

    def combine_hashes(half_hashes: Column) -> Column:
        ngram_count = F.greatest(F.size(half_hashes) - shift, F.lit(0))
        left = F.slice(half_hashes, 1, ngram_count)
        right = F.slice(half_hashes, shift + 1, ngram_count)
        return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))

    return bind_once(_hash_ngrams(words, ngram_size - shift), combine_hashes)
