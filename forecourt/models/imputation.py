"""Impute missing months as the brand's size times the market level in that month.

The two factors are fitted alternately (iterative proportional fitting). With one market level per
month, the levels are small enough to inline as a literal, so each pass is a scan without a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import period_to_month, period_to_year
from forecourt.functions.numbers import array_literal
from forecourt.runtime.scratch import materialize


def impute_missing_months(sales_df: DataFrame, passes: int = 10) -> DataFrame:
    """Return ``estimated_units`` for gaps in a brand's history that another brand has data for."""
    if passes < 1:
        raise ValueError("at least one pass is needed")
    brands_df = materialize(
        sales_df.groupBy("make")
        .agg(
            F.sort_array(F.collect_list(F.struct("period", "quantity"))).alias(
                "figures"
            ),
            F.sum("quantity").alias("units"),
        )
        .withColumn("periods", F.col("figures.period"))
    )
    units_by_period = dict(
        brands_df.select(F.inline("figures"))
        .groupBy("period")
        .sum("quantity")
        .collect()
    )

    levels = dict.fromkeys(units_by_period, 1.0)
    for _ in range(passes):
        brand_sizes_df = brands_df.withColumn("size", _estimate_brand_size(levels))
        reported_df = brand_sizes_df.select(
            "size", F.explode("periods").alias("period")
        )
        period_sizes = reported_df.groupBy("period").sum("size").collect()
        levels = {
            period: units_by_period[period] / size if size else 0.0
            for period, size in period_sizes
        }

    period = F.col("period")
    missing_periods = F.array_except(
        F.sequence(F.array_min("periods"), F.array_max("periods")), "periods"
    )
    estimate = F.col("size") * _get_period_level(levels, period)
    return (
        brand_sizes_df.select(
            "make", "size", F.explode(missing_periods).alias("period")
        )
        .select(
            "make",
            period_to_year(period).alias("year"),
            period_to_month(period).alias("month"),
            estimate.alias("estimated_units"),
        )
        .filter(F.col("estimated_units").isNotNull())
    )


def _estimate_brand_size(levels: dict[int, float]) -> Column:
    exposure = F.aggregate(
        "periods",
        F.lit(0.0),
        lambda acc, period: acc + _get_period_level(levels, period),
    )
    return F.coalesce(F.try_divide("units", exposure), F.lit(0.0))


def _get_period_level(levels: dict[int, float], period: Column) -> Column:
    """Look up a period's market level in an array literal. Null if no brand reported the period."""
    periods = range(min(levels, default=0), max(levels, default=0) + 1)
    level_lookup = array_literal(list(map(levels.get, periods)), "array<double>")
    return F.get(level_lookup, period - periods[0])
