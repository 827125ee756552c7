"""Lookup and KPI queries on the serving table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import kpis, lookups, sketches
from forecourt.sources.snapshot import Snapshot

DEFAULT_BRAND = "Orvanta"

BRAND_LOOKUP_SQL = f"""
SELECT row_number() OVER (ORDER BY year_month) AS row_no, * FROM serving_rows
WHERE manufacturer = '{DEFAULT_BRAND}'"""


def brand_lookup(
    spark: SparkSession, folder: str, brand: str = DEFAULT_BRAND
) -> DataFrame:
    """Return a brand's full sales history, ordered by month."""
    return lookups.get_brand_history(Snapshot(spark, folder).serving(), brand)


BRAND_PREFIX_LOOKUP_SQL = f"""
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY year_month) AS row_no, s.*
FROM serving_rows s JOIN (VALUES ('2023'), ('201')) asked(prefix) ON starts_with(year_month, prefix)
WHERE manufacturer = '{DEFAULT_BRAND}'"""


def brand_prefix_lookup(
    spark: SparkSession,
    folder: str,
    brand: str = DEFAULT_BRAND,
    prefixes: Sequence[str] = ("2023", "201"),
) -> DataFrame:
    """Return a brand's rows matching each ``year_month`` prefix, such as a year or a decade."""
    return lookups.get_brand_history_by_prefix(
        Snapshot(spark, folder).serving(), brand, prefixes
    )


MULTI_BRAND_LOOKUP_SQL = (
    "SELECT * FROM serving_rows JOIN featured_brands USING (manufacturer)"
)


def multi_brand_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales history of every featured brand."""
    snapshot = Snapshot(spark, folder)
    return lookups.filter_by_brands(snapshot.serving(), snapshot.featured_brands())


MANUFACTURER_LIST_SQL = """
SELECT row_number() OVER (ORDER BY manufacturer) AS row_no, manufacturer,
       count(*) OVER () AS manufacturer_count
FROM serving_rows GROUP BY manufacturer"""


def manufacturer_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct brands in the serving table, sorted by name."""
    return lookups.list_manufacturers(Snapshot(spark, folder).serving())


def brand_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build each brand's lookup response for loading into a cache or key-value store."""
    return lookups.build_brand_documents(Snapshot(spark, folder).serving())


OVERVIEW_KPIS_SQL = f"""
WITH featured AS ({MULTI_BRAND_LOOKUP_SQL})
SELECT coalesce(sum(quantity), 0)::BIGINT AS total_units,
       (SELECT manufacturer FROM featured GROUP BY manufacturer
        ORDER BY sum(quantity) DESC, manufacturer LIMIT 1) AS leader,
       avg(market_share_pct) AS avg_share_pct
FROM featured"""


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return total units, the top seller and average market share for the featured brands."""
    snapshot = Snapshot(spark, folder)
    return kpis.brand_group_overview(snapshot.serving(), snapshot.featured_brands())


BRAND_DISTRIBUTION_SQL = f"""
SELECT manufacturer, sum(quantity)::BIGINT AS total_units,
       sum(quantity) / nullif(sum(sum(quantity)) OVER (), 0) * 100 AS slice_pct
FROM ({MULTI_BRAND_LOOKUP_SQL}) GROUP BY manufacturer"""


def brand_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each featured brand's units and its percentage of the featured brands' total."""
    snapshot = Snapshot(spark, folder)
    return kpis.distribution(snapshot.serving(), snapshot.featured_brands())


BRAND_KPIS_SQL = """
WITH periods AS (SELECT range::VARCHAR AS period FROM range(2007, 2028) UNION ALL SELECT 'all')
SELECT manufacturer, period, sum(quantity)::BIGINT AS total_units,
       avg(market_share_pct) AS avg_share_pct,
       first(year_month ORDER BY quantity DESC, year_month) AS best_month
FROM serving_rows JOIN periods ON period = 'all' OR starts_with(year_month, period)
GROUP BY ALL"""


def brand_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the explorer page's KPIs for every brand, overall and by year."""
    return kpis.kpis_by_brand_and_period(Snapshot(spark, folder).serving())


LOOKUP_RESPONSES_SQL = """
WITH calls AS (
    SELECT DISTINCT request_id, path_parameters.manufacturer AS brand,
           coalesce(query_parameters.year, '') AS prefix,
           route_key = 'GET /sales' OR coalesce(path_parameters.manufacturer, '') = '' AS lists
    FROM lookup_requests)
SELECT request_id, 'brand' AS kind, if(count(year_month) > 0, 200, 404)::BIGINT AS status_code,
       count(year_month) AS item_count, sum(quantity)::BIGINT AS total_units,
       min(year_month) AS first_month, max(year_month) AS last_month
FROM calls LEFT JOIN serving_rows ON manufacturer = brand AND starts_with(year_month, prefix)
WHERE NOT lists GROUP BY request_id
UNION ALL
SELECT request_id, 'list', 200, (SELECT count(DISTINCT manufacturer) FROM serving_rows),
       NULL, NULL, NULL
FROM calls WHERE lists"""


def lookup_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lookup service's response to each logged request."""
    snapshot = Snapshot(spark, folder)
    return lookups.build_request_responses(
        snapshot.lookup_requests(), snapshot.serving()
    )


def approx_hot_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which brands are hot keys, receiving at least 1% of lookup requests."""
    return sketches.find_hot_brands(Snapshot(spark, folder).lookup_requests())
