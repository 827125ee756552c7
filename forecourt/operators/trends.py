"""Per-brand time series analysis on the output of ``figures.get_monthly_quantities``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import period_to_month, period_to_year
from forecourt.functions.numbers import growth_percent

_MONTHS = range(1, 13)
_EPSILON = 1e-9


def compute_seasonality(monthly_sales: DataFrame) -> DataFrame:
    """Compute each calendar month's sales relative to the average month, per brand and market-wide."""
    brand_indexes = _compute_seasonal_indexes(monthly_sales, "make")
    market_sales = monthly_sales.groupBy("period").agg(
        F.sum("quantity").alias("quantity")
    )
    market_indexes = _compute_seasonal_indexes(market_sales).select("indexes").scalar()
    exploded = brand_indexes.select(
        "*", F.posexplode("indexes").alias("place", "seasonal_index")
    )
    return exploded.select(
        "make",
        (F.col("place") + 1).cast("long").alias("month"),
        "years_used",
        "seasonal_index",
        F.get(market_indexes, "place").alias("market_index"),
    )


def _compute_seasonal_indexes(monthly_sales: DataFrame, *group_cols: str) -> DataFrame:
    """Compute an array of 12 seasonal indexes per group, averaged over its complete years with sales."""
    period = F.col("period")
    quantity = F.col("quantity")
    by_month = [
        F.sum(F.when(period_to_month(period) == month, quantity)) for month in _MONTHS
    ]
    complete_years = (
        monthly_sales.groupBy(*group_cols, period_to_year(period))
        .agg(
            F.count("*").alias("months"),
            F.sum(quantity).alias("units"),
            F.array(*by_month).alias("by_month"),
        )
        .filter((F.col("months") == 12) & (F.col("units") > 0))
    )
    indexes = [
        F.avg(F.col("by_month")[month - 1] * 12.0 / F.col("units")) for month in _MONTHS
    ]
    return complete_years.groupBy(*group_cols).agg(
        F.count("*").alias("years_used"), F.array(*indexes).alias("indexes")
    )


def compute_trailing_year_growth(monthly_sales: DataFrame) -> DataFrame:
    """Compare the trailing 12 calendar months with the prior 12, for each brand and month."""
    brand_window = Window.partitionBy("make").orderBy("period")
    trailing = brand_window.rangeBetween(-11, 0)
    prior = brand_window.rangeBetween(-23, -12)
    return monthly_sales.select(
        "make",
        period_to_year(F.col("period")).alias("year"),
        period_to_month(F.col("period")).alias("month"),
        F.sum("quantity").over(trailing).alias("trailing_units"),
        F.count("*").over(trailing).alias("months_present"),
        F.sum("quantity").over(prior).alias("prior_units"),
    ).withColumn(
        "growth_pct", growth_percent(F.col("trailing_units"), F.col("prior_units"))
    )


def fit_trend_lines(monthly_sales: DataFrame, min_months: int = 12) -> DataFrame:
    """Fit a least-squares trend line for each brand with at least ``min_months`` months of data."""
    slope = F.regr_slope("quantity", "period")
    latest_level = F.avg("quantity") + slope * (F.max("period") - F.avg("period"))
    r_squared = F.when(
        F.min("quantity") < F.max("quantity"), F.regr_r2("quantity", "period")
    )
    trend_lines = monthly_sales.groupBy("make").agg(
        F.count("*").alias("months_used"),
        _snap_to_zero(slope).alias("units_per_month"),
        _snap_to_zero(latest_level).alias("latest_level"),
        _snap_to_zero(r_squared).alias("r_squared"),
    )
    return trend_lines.filter(F.col("months_used") >= min_months)


def _snap_to_zero(value: Column) -> Column:
    """Replace near-zero values with 0 so that floating-point error does not give a misleading sign."""
    return F.when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)
