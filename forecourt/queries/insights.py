"""Seasonality, trend, estimation and prediction queries over the sales history."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.models import forecast, imputation, segments, survival
from forecourt.operators import gold, sketches, spelling, trends
from forecourt.operators.figures import get_monthly_quantities
from forecourt.queries.dashboards import REPORT_YEAR
from forecourt.queries.definitions import MONTHLY_FIGURES_SQL
from forecourt.sources.snapshot import Snapshot


def _load_monthly_figures(spark: SparkSession, folder: str) -> DataFrame:
    return get_monthly_quantities(Snapshot(spark, folder).bronze())


SEASONALITY_PROFILE_SQL = f"""
WITH {MONTHLY_FIGURES_SQL},
series AS (
    SELECT make, year, month, quantity FROM figures
    UNION ALL SELECT NULL, year, month, sum(quantity) FROM figures GROUP BY year, month),
complete AS (
    SELECT *, 12 * quantity / sum(quantity) OVER y AS ratio FROM series
    WINDOW y AS (PARTITION BY make, year)
    QUALIFY count(*) OVER y = 12 AND sum(quantity) OVER y > 0),
indexes AS (
    SELECT make, month, count(*) AS years_used, avg(ratio) AS seasonal_index
    FROM complete GROUP BY ALL)
SELECT brand.*, market.seasonal_index AS market_index
FROM indexes brand LEFT JOIN (SELECT * FROM indexes WHERE make IS NULL) market USING (month)
WHERE brand.make IS NOT NULL"""


def seasonality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each brand's seasonal index per calendar month, alongside the market index."""
    return trends.compute_seasonality(_load_monthly_figures(spark, folder))


TRAILING_YEAR_GROWTH_SQL = f"""
WITH {MONTHLY_FIGURES_SQL},
spans AS (
    SELECT f.make, f.year, f.month,
           (sum(e.quantity) FILTER (e.period > f.period - 12))::BIGINT AS trailing_units,
           count(*) FILTER (e.period > f.period - 12) AS months_present,
           (sum(e.quantity) FILTER (e.period <= f.period - 12))::BIGINT AS prior_units
    FROM figures f JOIN figures e ON e.make = f.make AND e.period BETWEEN f.period - 23 AND f.period
    GROUP BY ALL)
SELECT *, (trailing_units - prior_units) / nullif(prior_units, 0) * 100 AS growth_pct FROM spans"""


def trailing_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compare trailing 12-month units with the prior 12 months for each brand-month."""
    return trends.compute_trailing_year_growth(_load_monthly_figures(spark, folder))


BRAND_TREND_FIT_SQL = f"""
WITH {MONTHLY_FIGURES_SQL},
lines AS (
    SELECT make, count(*) AS months_used, regr_slope(quantity, period) AS slope,
           avg(quantity) + slope * (max(period) - avg(period)) AS level,
           CASE WHEN count(DISTINCT quantity) > 1 THEN corr(quantity, period) ^ 2 END AS fit
    FROM figures GROUP BY make HAVING count(*) >= 12)
SELECT make, months_used, if(abs(slope) <= 1e-9, 0, slope) AS units_per_month,
       if(abs(level) <= 1e-9, 0, level) AS latest_level, if(fit <= 1e-9, 0, fit) AS r_squared
FROM lines"""


def brand_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend per brand to distinguish sustained growth from a one-year spike."""
    return trends.fit_trend_lines(_load_monthly_figures(spark, folder))


_FITTING_PASSES_SQL = ",".join(f"""
sizes_{n} AS MATERIALIZED (
    SELECT make, coalesce(sum(quantity) / nullif(sum(level), 0), 0) AS size
    FROM figures JOIN levels_{n - 1} USING (year, month) GROUP BY ALL),
levels_{n} AS MATERIALIZED (
    SELECT year, month, coalesce(sum(quantity) / nullif(sum(size), 0), 0) AS level
    FROM figures JOIN sizes_{n} USING (make) GROUP BY ALL)""" for n in range(1, 11))
MISSING_MONTH_ESTIMATES_SQL = f"""
WITH {MONTHLY_FIGURES_SQL},
levels_0 AS (SELECT DISTINCT year, month, 1::DOUBLE AS level FROM figures),
{_FITTING_PASSES_SQL},
spans AS (SELECT make, min(period) AS earliest, max(period) AS latest FROM figures GROUP BY ALL)
SELECT make, year, month, size * level AS estimated_units
FROM spans JOIN sizes_10 USING (make)
JOIN levels_10 ON year * 12 + month BETWEEN earliest AND latest
ANTI JOIN figures USING (make, year, month)"""


def missing_month_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Impute units for months missing between each brand's first and last reported month."""
    return imputation.impute_missing_months(_load_monthly_figures(spark, folder))


def brand_sales_forecast(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Forecast each brand's sales for a holdout year and return them alongside the actuals."""
    return forecast.forecast_year(_load_monthly_figures(spark, folder), year)


def brand_season_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster brands into four segments by seasonal sales profile."""
    return segments.cluster_seasonal_profiles(_load_monthly_figures(spark, folder))


def entrant_survival_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the four-year survival probability of each brand that entered from 2015 to 2019."""
    return survival.predict_survival(Snapshot(spark, folder).bronze())


def brand_spelling_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Map each brand spelling to its likely canonical name."""
    return spelling.cluster_brand_spellings(Snapshot(spark, folder).bronze())


def canonical_market_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Rank brands per year after mapping misspelled names to their canonical names."""
    silver_df = Snapshot(spark, folder).bronze()
    return gold.market_leaders_by_canonical_make(
        silver_df, spelling.cluster_brand_spellings(silver_df)
    )


def approx_active_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the monthly and cumulative distinct counts of reporting brands."""
    return sketches.estimate_active_brands(Snapshot(spark, folder).bronze())


def approx_quantity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantity quantiles per year, for use in setting validation thresholds."""
    return sketches.estimate_quantity_quantiles(Snapshot(spark, folder).bronze())
