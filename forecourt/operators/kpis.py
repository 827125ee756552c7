"""KPIs computed from the serving table, which has one row per brand-month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import DEFAULT_YEARS
from forecourt.functions.numbers import argmax_label, percent, sum_or_zero
from forecourt.operators.lookups import filter_by_brands


def brand_group_overview(
    serving: DataFrame, brands: DataFrame | Sequence[str]
) -> DataFrame:
    """Return one row with the brands' total units, top brand and mean share across their rows."""
    per_brand = (
        filter_by_brands(serving, brands)
        .groupBy("manufacturer")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("market_share_pct").alias("share_sum"),
            F.count("market_share_pct").alias("share_count"),
        )
    )
    return per_brand.agg(
        sum_or_zero("units").alias("total_units"),
        argmax_label(F.col("manufacturer"), F.col("units")).alias("leader"),
        F.try_divide(F.sum("share_sum"), F.sum("share_count")).alias("avg_share_pct"),
    )


def distribution(serving: DataFrame, brands: DataFrame | Sequence[str]) -> DataFrame:
    """Return each brand's units and its percentage of the group total."""
    units = F.sum("quantity").alias("total_units")
    per_brand = filter_by_brands(serving, brands).groupBy("manufacturer").agg(units)
    group_units = per_brand.agg(F.sum("total_units")).scalar()
    return per_brand.withColumn("slice_pct", percent(F.col("total_units"), group_units))


def kpis_by_brand_and_period(
    serving: DataFrame, years: range = DEFAULT_YEARS
) -> DataFrame:
    """Return each brand's units, mean share and best month, for ``all`` and each of ``years``."""
    year = F.substring("year_month", 1, 4)
    in_year_range = year.isin([str(y) for y in years])
    periods = F.when(in_year_range, F.array(F.lit("all"), year)).otherwise(
        F.lit(["all"])
    )
    return (
        serving.withColumn("period", F.explode(periods))
        .groupBy("manufacturer", "period")
        .agg(
            F.sum("quantity").alias("total_units"),
            F.avg("market_share_pct").alias("avg_share_pct"),
            argmax_label(F.col("year_month"), F.col("quantity")).alias("best_month"),
        )
    )
