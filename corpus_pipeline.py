"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, regardless of name, and keep ``n_chars`` in sync with the
text. Any column may contain nulls, rows may be duplicated, and texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import production
from forecourt.llm.corpus import read_documents
from forecourt.llm.expressions import WORD_PATTERN
from forecourt.llm.jaccard_join import drop_near_duplicates
from forecourt.llm.line_templates import drop_template_lines
from forecourt.llm.mixing import mix_sources
from forecourt.llm.quality_rules import apply_quality_rules
from forecourt.llm.queries import build_sequence_layout
from forecourt.llm.steps import store
from forecourt.runtime.scratch import temporary_scratch


def apply_quality_filters(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Strip per-source boilerplate and drop rejected documents, including null and empty texts."""
    return _restore_original_columns(
        apply_quality_rules(_nest_original_row(docs)).filter("kept")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines and drop documents that contained nothing else.

    Texts that were already null or empty have no template lines, so they are kept.
    """
    cleaned_df = drop_template_lines(_nest_original_row(docs))
    return _restore_original_columns(
        cleaned_df.filter(
            (F.col("n_lines_removed") == 0) | F.col("text").rlike(WORD_PATTERN)
        )
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and one copy of each duplicated row."""
    return drop_near_duplicates(docs)


def sample_training_mixture(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the production mixture, one row per draw. Documents without words are excluded."""
    with_domain_df = _nest_original_row(docs).withColumn("domain", production.domain())
    return _restore_original_columns(mix_sources(with_domain_df, production.MIXTURE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including duplicate and empty rows, into training sequences."""
    return build_sequence_layout(docs)


STAGES = [
    ("quality_rules", apply_quality_filters),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("source_mixing", sample_training_mixture),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory, materializing each as Parquet on shared storage.

    If the input or any intermediate result is empty, the stages still run and return no rows.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline. The Spark session is configured through ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    with temporary_scratch():
        run(spark, options.corpus).write.parquet(options.output)


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the original ``row`` so it cannot be overwritten."""
    row = F.struct("*").withField("text", F.lit(""))
    return docs.select("doc_id", "text", "lang", "source", row.alias("row"))


def _restore_original_columns(cleaned_df: DataFrame) -> DataFrame:
    row = F.col("row").withField("text", F.col("text"))
    docs = cleaned_df.select(row.alias("row")).select("row.*")
    return docs.withColumn("n_chars", F.length("text").cast("long"))


if __name__ == "__main__":
    main()
