"""Gold-layer market aggregates. A snapshot's bronze rows serve as the silver input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import gold
from forecourt.queries.definitions import BRAND_YEARS_SQL
from forecourt.sources.snapshot import Snapshot

BRAND_YEARLY_UNITS_SQL = """
SELECT year, make, sum(quantity)::BIGINT AS total_units FROM bronze_rows GROUP BY ALL"""


def brand_yearly_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return total units sold per brand and year."""
    return gold.yearly_units(Snapshot(spark, folder).bronze())


MARKET_LEADERS_SQL = f"""
WITH {BRAND_YEARS_SQL}
SELECT year, make, total_units, total_market_share, ranking FROM brand_years"""


def market_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Rank brands by units sold within each year."""
    return gold.market_leaders(Snapshot(spark, folder).bronze())


YOY_GROWTH_SQL = f"""
WITH {BRAND_YEARS_SQL}
SELECT year, make, total_units, prev_year_units, yoy_growth_pct FROM brand_years"""


def yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each brand's year-over-year unit growth between consecutive calendar years."""
    return gold.yoy_growth(Snapshot(spark, folder).bronze())


MONTHLY_TREND_SQL = """
SELECT year, month, sum(units)::BIGINT AS total_market_units, count(*) AS active_brands
FROM (SELECT year, month, make, sum(quantity) AS units FROM bronze_rows GROUP BY ALL)
GROUP BY ALL"""


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return total market units and the number of active brands per month."""
    return gold.monthly_trend(Snapshot(spark, folder).bronze())


BRAND_CONCENTRATION_SQL = f"WITH {BRAND_YEARS_SQL} SELECT * FROM concentration"


def brand_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly market concentration, including the Herfindahl-Hirschman Index (HHI)."""
    return gold.brand_concentration(Snapshot(spark, folder).bronze())


CONCENTRATION_BAND_SQL = f"""
SELECT year, hhi_index,
       CASE WHEN hhi_index < 1500 THEN 'competitive' WHEN hhi_index <= 2500 THEN 'moderate'
            WHEN hhi_index > 2500 THEN 'high' END AS band
FROM ({BRAND_CONCENTRATION_SQL})"""


def concentration_band(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each year's market by HHI as competitive, moderately or highly concentrated."""
    band = gold.concentration_band(F.col("hhi_index")).alias("band")
    return brand_concentration(spark, folder).select("year", "hhi_index", band)


EMERGING_BRANDS_SQL = f"""
WITH {BRAND_YEARS_SQL}
SELECT year, make, entry_year, total_units, yoy_growth_pct FROM brand_years
WHERE entry_year >= 2015"""


def emerging_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly units and growth for brands that entered the market in 2015 or later."""
    return gold.emerging_brands(Snapshot(spark, folder).bronze())


MARKET_SHARE_SQL = f"""
WITH {BRAND_YEARS_SQL} SELECT year, make, total_units, market_share_pct FROM brand_years"""


def market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each brand's yearly market share from units rather than reported shares."""
    return gold.market_share(Snapshot(spark, folder).bronze())


BRAND_ENTRY_YEAR_SQL = (
    f"WITH {BRAND_YEARS_SQL} SELECT DISTINCT make, entry_year FROM brand_years"
)


def brand_entry_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first year in which each brand appears."""
    return gold.entry_years(Snapshot(spark, folder).bronze())


MARKET_ENTRIES_EXITS_SQL = f"""
WITH {BRAND_YEARS_SQL},
gone AS (
    SELECT p.year::HUGEINT + 1 AS next_year, count(*) AS leavers
    FROM yearly p ANTI JOIN yearly y ON y.make = p.make AND y.year = p.year::HUGEINT + 1
    GROUP BY ALL)
SELECT year, count(*) AS active_brands,
       count(*) FILTER (year = entry_year) AS entrants,
       count(prev_year_units) AS stayers,
       count(*) FILTER (year > entry_year AND prev_year_units IS NULL) AS returners,
       coalesce(any_value(leavers), 0) AS leavers,
       coalesce(sum(total_units) FILTER (year = entry_year), 0)::BIGINT AS entrant_units
FROM brand_years LEFT JOIN gone ON next_year = year
GROUP BY year"""


def market_entries_exits(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, returning and exiting brands per year."""
    return gold.entries_and_exits(Snapshot(spark, folder).bronze())


LATEST_FIGURE_LEADERS_SQL = """
WITH aged AS (
    SELECT *, row_number() OVER (
        PARTITION BY make, year, month ORDER BY ingested_at DESC, quantity DESC) AS age
    FROM bronze_rows),
yearly AS (
    SELECT year, make, sum(quantity)::BIGINT AS silver_units,
           (sum(quantity) FILTER (age = 1))::BIGINT AS latest_units
    FROM aged GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY year ORDER BY silver_units DESC) AS silver_ranking,
       rank() OVER (PARTITION BY year ORDER BY latest_units DESC) AS latest_ranking
FROM yearly"""


def latest_figure_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Compare yearly rankings before and after deduplicating to the latest row per brand-month."""
    return gold.deduplicated_market_leaders(Snapshot(spark, folder).bronze())
