"""A corpus folder: ``documents.parquet``, and ``labels.parquet`` for some of its documents."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read all documents. Repartition a single file, since it may have only one row group."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    if len(docs.inputFiles()) == 1:
        return docs.repartition(spark.sparkContext.defaultParallelism)
    return docs


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``quality`` of each labelled document: 1 for good and 0 for bad."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet").select(
        "doc_id", "quality"
    )
