"""Text column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the document text, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the document text as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def document_key(*extra_cols: Column) -> Column:
    """Build a composite key that handles null or duplicate ids. It sorts by id, nulls last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("lacks_id"),
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64(text_or_empty(), *extra_cols).alias("content"),
    )


def split_words(text: Column) -> Column:
    """Split a text into an array of words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all uses in ``body``.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array from 0 to ``count - 1``, or an empty array if the count is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running aggregate of an array, such as its prefix sums, with a leading 0.

    Each append copies the array, so results are built in blocks to limit copying on long inputs.
    """
    block_size = 256

    def append_next(acc: Column, x: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), x))

    def scan(values: Column) -> Column:
        def append_block(acc: Column, block_index: Column) -> Column:
            block = F.slice(values, block_index * block_size + 1, block_size)
            block_scan = F.aggregate(block, F.array(F.element_at(acc, -1)), append_next)
            return F.concat(acc, F.slice(block_scan, 2, block_size))

        block_indices = indices(F.ceil(F.size(values) / block_size).cast("int"))
        return F.aggregate(
            block_indices, F.array(F.lit(0)).cast("array<int>"), append_block
        )

    return bind_once(numbers, scan)


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove lines by zero-based index. If ``line_numbers`` is null, the text is unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(indices(F.size(lines)), line_numbers)
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        bind_once(F.split(text, "\n"), join_remaining_lines)
    )
