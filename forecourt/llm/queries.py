"""Queries that run each operator, with production settings, on all documents in a corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import production
from forecourt.llm.corpus import read_documents, read_labels
from forecourt.llm.jaccard_join import cluster_near_duplicates
from forecourt.llm.line_templates import drop_template_lines
from forecourt.llm.mixing import mix_sources
from forecourt.llm.packing import tokenize_and_split, pack_pieces
from forecourt.llm.quality_ranker import classify_quality
from forecourt.llm.quality_rules import apply_quality_rules
from forecourt.llm.sentence_dedup import drop_repeated_sentences
from forecourt.llm.suffix_dedup import drop_repeated_bytes


def training_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the production mixture, with one row per document per epoch in which it is sampled."""
    docs = read_documents(spark, corpus_dir).withColumn("domain", production.domain())
    return mix_sources(docs, production.MIXTURE)


def quality_rule_results(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text metrics, quality flags and boilerplate removal counts."""
    return apply_quality_rules(read_documents(spark, corpus_dir)).select(
        "doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        *["base_failed", "kept", "n_lines_removed", "n_words_removed"],
    )


def texts_without_templates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with recurring template lines removed."""
    cleaned_df = drop_template_lines(read_documents(spark, corpus_dir))
    return cleaned_df.select("doc_id", "text", "n_lines_removed")


def repeated_bytes_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's coverage by repeated 400-byte substrings and a digest of the rest.

    ``n_repeated_words`` counts the words in repeated passages of at least 50 words, whether or not
    they were removed.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(
            spans_col, zero, lambda acc, span: acc + span["end"] - span["start"]
        )

    docs = read_documents(spark, corpus_dir).select("doc_id", "text")
    n_removed = sum_span_lengths("removed_spans")
    return drop_repeated_bytes(docs, passage_words=50).select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        sum_span_lengths("repeated_passages").alias("n_repeated_words"),
    )


def texts_without_repeated_sentences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with previously seen sentence spans removed."""
    return drop_repeated_sentences(
        read_documents(spark, corpus_dir).select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate cluster."""
    return cluster_near_duplicates(read_documents(spark, corpus_dir))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score. One fifth of the ids are ``held_out`` from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    train_labels_df = read_labels(spark, corpus_dir).filter(fold != 0)
    scored_df = classify_quality(read_documents(spark, corpus_dir), train_labels_df)
    return scored_df.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_sequence_layout(read_documents(spark, corpus_dir))


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack documents with production settings, replacing each piece's token ids with a checksum."""
    sequence_length = production.SEQUENCE_LENGTH
    pieces_df = tokenize_and_split(
        docs,
        production.get_tokenizer_path(),
        sequence_length,
        production.END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), sequence_length
    )
