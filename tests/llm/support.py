"""Synthetic corpora and helpers for testing the corpus operators."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key _key _fact _value _number count row path host line number leaf tokens domain epoch kept "
    "n_words N_TOKENS secrets spans owner node digest first length offset score fingerprint a.b"
).split()

_SYLLABLES = "ka lo mi ren tu sha vel or in é dü ña".split()


def generate_text(seed, word_count: int, sentence: int = 9, line: int = 27) -> str:
    """Generate random text with ``sentence`` words per sentence and ``line`` words per line.

    Texts generated from different seeds have no passages in common.
    """
    rng = random.Random(seed)
    parts = []
    for position in range(1, word_count + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = (
            ".\n" if position % line == 0 else ". " if position % sentence == 0 else " "
        )
        parts.append(word + separator)
    return "".join(parts).rstrip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {()}


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blank and very long texts, a duplicate row and a duplicate ID.

    IDs start at 900.
    """
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "one"),
        (
            904,
            "😀 no break \x00 İstanbul\r\n\n" + generate_text("wide", 40),
            None,
            None,
        ),
        (905, generate_text("long", 60_000)),
        (906, generate_text("repeated", 90)),
        (906, generate_text("repeated", 90)),
        (907, generate_text("reused", 30)),
        (907, generate_text("again", 30)),
        (None, generate_text("nameless", 50)),
        (None, None, None, None),
    ]


def make_documents_table(rows) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text[, lang[, source]]) tuples."""

    def make_document(doc_id, text, lang="en", source="site"):
        return doc_id, text, lang, source, None if text is None else len(text)

    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, make_document(*row))) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def make_documents_df(spark, rows, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame that also includes all ``CONFLICTING_COLUMN_NAMES``."""
    docs = spark.createDataFrame(make_documents_table(rows)).repartition(partitions)
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())
