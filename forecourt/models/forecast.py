"""Forecast each brand's next calendar year from its recent level, damped trend and seasonality.

The model uses ``log(1 + units)`` to put brands of all sizes on the same scale. It is fitted in
closed form with window functions and aggregations, after a single repartition by brand.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.functions.dates import period_to_month, to_period, period_to_year

_MONTHS = range(1, 13)


@dataclass(frozen=True)
class SmoothingParams:
    """Smoothing and regularization parameters for the forecast. Half-lives are in months."""

    level_half_life: float = 4
    trend_half_life: float = 12
    # Fraction of the fitted slope that is extrapolated.
    trend_damping: float = 0.7
    # Ridge penalty, in squared months, that shrinks the slope of a short history towards 0.
    trend_ridge: float = 100
    # Weight of the market seasonality prior, in years of the brand's own history.
    market_season_years: float = 1
    # Log values are clipped to within this distance of the yearly median to limit digit errors.
    max_log_deviation: float = 0.7
    # Years with fewer reported months are excluded from the seasonality estimate.
    min_months_for_season: int = 6


def forecast_year(
    sales_df: DataFrame, year: int, smoothing: SmoothingParams = SmoothingParams()
) -> DataFrame:
    """Return twelve monthly ``forecast_units`` for each brand with data in ``year - 1``.

    The model is trained on earlier years only. For evaluation, each row also has the previous
    year's mean as ``baseline_units`` and, where available, the month's ``actual_units``.
    """
    period = F.col("period")
    quantity = F.col("quantity")
    time = F.col("time")
    series_df = (
        sales_df.filter(period_to_year(period) <= year)
        .repartition("make")
        .withColumns({"year": period_to_year(period), "month": period_to_month(period)})
        .withColumn("time", period - to_period(F.lit(year), F.lit(1)))
        .withColumn("log_units", F.when(time < 0, F.log1p(quantity)))
    )
    clipped_df = _with_deviations(series_df, smoothing)
    market_seasonality = _compute_market_seasonality(clipped_df)

    month_window = _unbounded_window("make", "month")
    prior_weight = smoothing.market_season_years
    seasonality = (
        F.coalesce(F.sum("deviation").over(month_window), F.lit(0))
        + prior_weight * F.col("market_season")
    ) / (F.count("deviation").over(month_window) + prior_weight)
    deseasonalized_df = (
        clipped_df.withColumn("market_season", _get_month_value(market_seasonality))
        .withColumn("season", seasonality)
        .withColumn("level", F.col("log_units") - F.col("season"))
    )

    brands_df = deseasonalized_df.groupBy("make").agg(
        F.avg(F.when(F.col("year") == year - 1, quantity)).alias("baseline_units"),
        _exp_weighted_mean(F.col("level"), smoothing.level_half_life).alias("level"),
        _exp_weighted_mean(time, smoothing.level_half_life).alias("level_time"),
        _estimate_trend_slope(smoothing).alias("slope"),
        _collect_by_month(F.col("season")).alias("seasons"),
        _collect_by_month(F.when(time >= 0, quantity)).alias("actuals"),
    )
    log_forecast = (
        F.col("level")
        + F.col("slope")
        * smoothing.trend_damping
        * (F.col("month") - 1 - F.col("level_time"))
        + F.coalesce(
            _get_month_value(F.col("seasons")), _get_month_value(market_seasonality)
        )
    )
    return (
        brands_df.filter(F.col("baseline_units").isNotNull())
        .withColumn("month", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(12))))
        .select(
            "make",
            "month",
            F.expm1(F.greatest(log_forecast, F.lit(0.0))).alias("forecast_units"),
            "baseline_units",
            _get_month_value(F.col("actuals")).alias("actual_units"),
        )
    )


def _unbounded_window(*partition_cols: str) -> WindowSpec:
    """Return a window over the whole partition, ordered so that sums are deterministic."""
    frame_bounds = (Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        Window.partitionBy(*partition_cols).orderBy("period").rowsBetween(*frame_bounds)
    )


def _with_deviations(series_df: DataFrame, smoothing: SmoothingParams) -> DataFrame:
    """Clip outliers and add each row's ``deviation`` from the brand's yearly mean."""
    year_window = _unbounded_window("make", "year")
    log_units = F.col("log_units")
    median = F.col("median")
    max_deviation = smoothing.max_log_deviation
    clipped = F.greatest(
        median - max_deviation, F.least(log_units, median + max_deviation)
    )
    has_enough_data = (
        F.count("*").over(year_window) >= smoothing.min_months_for_season
    ) & (median > 0)
    return (
        series_df.withColumn("median", F.percentile(log_units, 0.5).over(year_window))
        .withColumn("log_units", clipped)
        .withColumn(
            "deviation",
            F.when(has_enough_data, log_units - F.avg(log_units).over(year_window)),
        )
    )


def _compute_market_seasonality(clipped_df: DataFrame) -> Column:
    """Return each calendar month's mean deviation. Decimals make sums independent of row order."""
    deviation = F.col("deviation").cast("decimal(8,6)")
    means = [
        F.avg(F.when(F.col("month") == month, deviation)).cast("double")
        for month in _MONTHS
    ]
    return clipped_df.agg(
        F.array(*[F.coalesce(mean, F.lit(0.0)) for mean in means])
    ).scalar()


def _exp_weighted_sum(value: Column, half_life: float) -> Column:
    time = F.col("time")
    return F.sum(F.when(time < 0, F.pow(2.0, time / half_life) * value))


def _exp_weighted_mean(value: Column, half_life: float) -> Column:
    return F.try_divide(
        _exp_weighted_sum(value, half_life), _exp_weighted_sum(F.lit(1), half_life)
    )


def _estimate_trend_slope(smoothing: SmoothingParams) -> Column:
    """Return the ridge regression slope of level on time, weighting recent months more."""
    time = F.col("time")
    half_life = smoothing.trend_half_life

    def comoment_with_time(value: Column) -> Column:
        centering_term = _exp_weighted_mean(time, half_life) * _exp_weighted_sum(
            value, half_life
        )
        return _exp_weighted_sum(time * value, half_life) - centering_term

    ridge_denominator = comoment_with_time(time) + smoothing.trend_ridge
    return F.coalesce(
        F.try_divide(comoment_with_time(F.col("level")), ridge_denominator), F.lit(0.0)
    )


def _collect_by_month(value: Column) -> Column:
    return F.array(
        *[F.max(F.when(F.col("month") == month, value)) for month in _MONTHS]
    )


def _get_month_value(values: Column) -> Column:
    return F.element_at(values, F.col("month").cast("int"))
