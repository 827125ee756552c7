"""Ranking and row numbering that avoid shuffling all brands into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import join_within_partition
from forecourt.runtime.scratch import materialize

SortOrder = Sequence[Column | str]


def count_referencing_all_columns(df: DataFrame) -> Column:
    """Return an equivalent of ``count(*)`` that references every column of ``df``.

    When an aggregate is joined back to its input, Spark reuses the scan and shuffle only if both
    branches need the same columns. A plain count would cause the table to be read twice.
    """
    return F.greatest(F.count("*"), *[F.count(column) for column in df.columns])


def add_rank_columns(df: DataFrame, partition_col: str, **measures: str) -> DataFrame:
    """Add a rank column per keyword: 1 plus the number of rows in the group with a greater measure.

    Only the distinct values of a measure are sorted. Unit counts that sum to ``n`` have at most
    about ``sqrt(2 * n)`` distinct values, regardless of the number of brands.
    """
    ranked = df
    for name, measure in measures.items():
        ties = df.groupBy(partition_col, measure).agg(
            count_referencing_all_columns(df).alias("tied")
        )
        running_count = F.sum("tied").over(
            Window.partitionBy(partition_col).orderBy(F.desc(measure))
        )
        ranks = ties.select(
            partition_col, measure, (running_count - F.col("tied") + 1).alias(name)
        )
        ranked = join_within_partition(ranked, ranks, partition_col, measure)
    return ranked


def add_row_numbers(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort a small DataFrame, such as a top ten or one row per year, and prepend ``row_no``."""
    row_no = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.select(row_no.alias("row_no"), "*")


def add_row_numbers_distributed(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort a DataFrame of any size across the cluster and prepend ``row_no``.

    Each task numbers its own range partition; only the partition sizes are summed in a single task.
    Range bounds are sampled, so the sorted rows are materialized before being read twice.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_place").alias("last")
    )
    running_count = F.sum("size").over(Window.orderBy("_range"))
    offsets = stats.select("_range", (running_count - F.col("last")).alias("_shift"))
    row_no = (F.col("_place") + F.col("_shift")).alias("row_no")
    return (
        sorted_df.join(offsets, "_range").select(row_no, *df.columns).orderBy("row_no")
    )


def get_top_n(df: DataFrame, order_by: SortOrder, limit: int | None) -> DataFrame:
    """Return the first ``limit`` rows in sort order, or all rows if ``None``, with ``row_no``."""
    if limit is None:
        return add_row_numbers_distributed(df, order_by)
    return add_row_numbers(df.orderBy(*order_by).limit(limit), order_by)
