"""Row and unit counts across several tables, for reconciling a job's output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import sum_or_zero
from forecourt.operators.figures import to_serving_schema
from forecourt.runtime.frames import union_by_name


def sum_sources_by_key(
    key: str, *sources: tuple[DataFrame, dict[str, Column]]
) -> DataFrame:
    """Sum each source's named metrics by a shared key. A source that lacks a key contributes zeros.

    A union needs only one shuffle of partial sums, whereas outer joins would need several.
    """
    unioned = union_by_name(
        df.withColumns(metrics).select(key, *metrics) for df, metrics in sources
    )
    return unioned.groupBy(key).agg(
        *[sum_or_zero(name).alias(name) for name in unioned.columns[1:]]
    )


def summarize_validation(
    key: str,
    bronze: DataFrame,
    quarantine: DataFrame,
    expected_keys: DataFrame | None = None,
) -> DataFrame:
    """Return ``valid``, ``quarantined`` and ``valid_units`` totals by load or date.

    Keys in ``expected_keys`` are included even if no rows were stored for them.
    """
    sources = [
        (bronze, {"valid": F.lit(1), "valid_units": F.col("quantity")}),
        (quarantine, {"quarantined": F.lit(1)}),
    ]
    if expected_keys is not None:
        sources.append((expected_keys, {}))
    return sum_sources_by_key(key, *sources).select(
        key, "valid", "quarantined", "valid_units"
    )


def summarize_publish(key: str, silver: DataFrame, serving: DataFrame) -> DataFrame:
    """Return row and unit counts for silver and serving, by ``manufacturer`` or ``year_month``."""
    return sum_sources_by_key(
        key,
        (
            to_serving_schema(silver),
            {"silver_count": F.lit(1), "silver_units": F.col("quantity")},
        ),
        (serving, {"serving_count": F.lit(1), "serving_units": F.col("quantity")}),
    )
