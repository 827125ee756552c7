"""Queries for the lists and charts on the overview and analytics pages."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import reports
from forecourt.queries import market
from forecourt.queries.definitions import BRAND_YEARS_SQL, LATEST_SERVING_ROWS_SQL
from forecourt.sources.snapshot import Sandbox, Snapshot

REPORT_YEAR = 2023

TOP_LEADERS_SQL = f"""
SELECT row_number() OVER (ORDER BY ranking, make) AS row_no, * FROM ({market.MARKET_LEADERS_SQL})
WHERE year = {REPORT_YEAR} QUALIFY row_no <= 10"""


def top_leaders(spark: SparkSession, folder: str, year: int = REPORT_YEAR) -> DataFrame:
    """Return the top 10 brands by units sold in the given year."""
    return reports.get_top_leaders(Snapshot(spark, folder).bronze(), year)


GROWTH_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY yoy_growth_pct DESC NULLS LAST, make) AS row_no, *
FROM ({market.YOY_GROWTH_SQL}) WHERE year = {REPORT_YEAR} QUALIFY row_no <= 20"""


def growth_ranking(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the top 20 brands by year-over-year growth in the given year."""
    return reports.rank_brands_by_growth(Snapshot(spark, folder).bronze(), year)


LATEST_MONTHS_SQL = f"""
SELECT row_number() OVER (ORDER BY year DESC, month DESC) AS row_no, *
FROM ({market.MONTHLY_TREND_SQL}) QUALIFY row_no <= 24"""


def latest_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return market volume for the 24 most recent months that have data."""
    return reports.get_latest_months(Snapshot(spark, folder).bronze())


CONCENTRATION_HISTORY_SQL = f"""
SELECT row_number() OVER (ORDER BY year DESC) AS row_no, years.*, bands.band
FROM ({market.BRAND_CONCENTRATION_SQL}) years
JOIN ({market.CONCENTRATION_BAND_SQL}) bands USING (year)"""


def concentration_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return market concentration and its band for each year, newest first."""
    return reports.get_concentration_history(Snapshot(spark, folder).bronze())


TOP_EMERGING_SQL = f"""
SELECT row_number() OVER (ORDER BY total_units DESC, make) AS row_no, *
FROM ({market.EMERGING_BRANDS_SQL}) WHERE year = {REPORT_YEAR} QUALIFY row_no <= 8"""


def top_emerging(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the top 8 emerging brands by units sold in the given year."""
    return reports.get_top_emerging_brands(Snapshot(spark, folder).bronze(), year)


YEAR_LISTS_SQL = "\nUNION ALL BY NAME\n".join(
    f"""SELECT '{list_name}' AS list_name, row_number() OVER (ORDER BY {order_by}, make) AS row_no, *
        FROM ({query}) WHERE year = {REPORT_YEAR}"""
    for list_name, order_by, query in [
        ("leaders", "ranking", market.MARKET_LEADERS_SQL),
        ("growth", "yoy_growth_pct DESC NULLS LAST", market.YOY_GROWTH_SQL),
        ("emerging", "total_units DESC", market.EMERGING_BRANDS_SQL),
    ]
)


def year_lists(spark: SparkSession, folder: str, year: int = REPORT_YEAR) -> DataFrame:
    """Build a year's full leader, growth and emerging rankings from year-partitioned silver."""
    lake = Sandbox(spark, silver=Snapshot(spark, folder).bronze())
    return reports.build_yearly_rankings(lake.silver.read(), year)


BRAND_TREND_SQL = f"""
WITH {LATEST_SERVING_ROWS_SQL}
SELECT row_number() OVER (ORDER BY year_month, manufacturer, quantity) AS row_no,
       year_month, manufacturer, quantity
FROM keyed JOIN featured_brands USING (manufacturer) QUALIFY row_no <= 300"""


def brand_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest 300 rows of the featured brands for the volume chart."""
    snapshot = Snapshot(spark, folder)
    return reports.get_brand_trend(snapshot.bronze(), snapshot.featured_brands())


ANALYTICS_PANELS_SQL = f"""
WITH {BRAND_YEARS_SQL},
listed AS (
    SELECT *, 'leaders' AS panel,
           row_number() OVER (PARTITION BY year ORDER BY total_units DESC, make) AS row_no
    FROM brand_years QUALIFY row_no <= 10
    UNION ALL
    SELECT *, 'growth', row_number() OVER (
        PARTITION BY year ORDER BY yoy_growth_pct DESC NULLS LAST, make) AS row_no
    FROM brand_years QUALIFY row_no <= 10
    UNION ALL
    SELECT *, 'emerging',
           row_number() OVER (PARTITION BY year ORDER BY total_units DESC, make) AS row_no
    FROM brand_years WHERE entry_year >= 2015 QUALIFY row_no <= 8)
SELECT year, panel, row_no, make, total_units, yoy_growth_pct FROM listed
WHERE year BETWEEN 2007 AND 2027"""


def analytics_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute the three analytics page panels for every selectable year."""
    return reports.build_analytics_panels(Snapshot(spark, folder).bronze())
