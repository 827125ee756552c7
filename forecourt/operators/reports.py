"""Sorted reports for dashboards. Ties are broken by name, so results are deterministic.

A ``limit`` of ``None`` returns all rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import DEFAULT_YEARS
from forecourt.operators import gold
from forecourt.operators.figures import to_serving_schema
from forecourt.operators.lookups import filter_by_brands
from forecourt.operators.ranking import get_top_n, add_row_numbers
from forecourt.runtime.frames import union_by_name
from forecourt.runtime.session import run_concurrently

# Row limit for each panel on the analytics page.
PANEL_SIZES = {"leaders": 10, "growth": 10, "emerging": 8}


def get_top_leaders(silver: DataFrame, year: int, limit: int | None = 10) -> DataFrame:
    """Return the best-selling brands of a year."""
    year_sales = silver.filter(F.col("year") == year)
    if limit is None:
        return get_top_n(gold.market_leaders(year_sales), ["ranking", "make"], None)
    # Any brand that outsells a top-N brand is also in the top N, so it is safe to rank after the limit.
    top = get_top_n(
        gold.yearly_units_and_share(year_sales), [F.desc("total_units"), "make"], limit
    )
    ranking = F.rank().over(Window.orderBy(F.desc("total_units")))
    return top.withColumn("ranking", ranking.cast("long")).orderBy("row_no")


def build_leaderboard(yearly_units: DataFrame, places: int = 10) -> DataFrame:
    """Rank brands by units within each year and keep those with a ``ranking`` of at most ``places``.

    Spark applies the limit within each task before the shuffle, so only candidate rows are shuffled.
    """
    ranking = F.rank().over(Window.partitionBy("year").orderBy(F.desc("total_units")))
    top_brands = yearly_units.withColumn("ranking", ranking).filter(
        F.col("ranking") <= places
    )
    return top_brands.withColumn("ranking", F.col("ranking").cast("long"))


def rank_brands_by_growth(
    silver: DataFrame, year: int, limit: int | None = 20
) -> DataFrame:
    """Return the fastest-growing brands of a year, reading only that year and the previous one."""
    growth = gold.yoy_growth(silver, year)
    return get_top_n(growth, [F.desc_nulls_last("yoy_growth_pct"), "make"], limit)


def get_latest_months(silver: DataFrame, limit: int | None = 24) -> DataFrame:
    """Return the monthly trend for the most recent months that have data, newest first.

    A cheap scan of the year and month columns first narrows down the years to count brands in.
    """
    newest_first = [F.desc("year"), F.desc("month")]
    if limit is not None:
        months = (
            silver.select("year", "month")
            .distinct()
            .orderBy(*newest_first)
            .limit(limit)
        )
        silver = silver.filter(F.col("year") >= months.agg(F.min("year")).scalar())
    return get_top_n(gold.monthly_trend(silver), newest_first, limit)


def get_concentration_history(
    silver: DataFrame, newest_first: bool = True
) -> DataFrame:
    """Return market concentration and its ``band`` for each year."""
    band = gold.concentration_band(F.col("hhi_index"))
    concentration = gold.brand_concentration(silver).withColumn("band", band)
    return add_row_numbers(
        concentration, [F.desc("year") if newest_first else F.asc("year")]
    )


def get_top_emerging_brands(
    silver: DataFrame,
    year: int,
    limit: int | None = 8,
    since: int = gold.EMERGING_SINCE,
) -> DataFrame:
    """Return a year's best-selling brands among those that entered in ``since`` or later."""
    entrants = gold.yoy_metrics_as_of(silver, year).filter(F.col("entry_year") >= since)
    report = entrants.select(
        "year", "make", "entry_year", "total_units", "yoy_growth_pct"
    )
    return get_top_n(report, [F.desc("total_units"), "make"], limit)


def build_yearly_rankings(silver: DataFrame, year: int) -> DataFrame:
    """Union a year's full ``leaders``, ``growth`` and ``emerging`` lists, labeled by ``list_name``."""
    reports = {
        "leaders": get_top_leaders,
        "growth": rank_brands_by_growth,
        "emerging": get_top_emerging_brands,
    }

    def build_report(name: str) -> DataFrame:
        return reports[name](silver, year, limit=None).select(
            F.lit(name).alias("list_name"), "*"
        )

    return union_by_name(
        run_concurrently(
            silver.sparkSession, *[partial(build_report, name) for name in reports]
        )
    )


def get_brand_trend(
    silver: DataFrame, brands: DataFrame | Sequence[str], limit: int | None = 300
) -> DataFrame:
    """Return the earliest rows for the given brands, unaggregated, for a volume chart."""
    columns = ["year_month", "manufacturer", "quantity"]
    return get_top_n(
        filter_by_brands(to_serving_schema(silver), brands).select(*columns),
        columns,
        limit,
    )


def build_analytics_panels(
    silver: DataFrame, years: range = DEFAULT_YEARS, since: int = gold.EMERGING_SINCE
) -> DataFrame:
    """Build the leaders, growth and emerging panels for each of ``years`` in one scan of silver."""
    panel, row_no = F.col("panel"), F.col("row_no")
    candidates = (
        gold.with_yoy_metrics(
            gold.yearly_units(silver.filter(F.col("year") <= years[-1]))
        )
        .filter(F.col("year") >= years[0])
        .withColumn("panel", F.explode(F.lit(list(PANEL_SIZES))))
        .filter((panel != "emerging") | (F.col("entry_year") >= since))
    )
    panel_window = Window.partitionBy("year", "panel").orderBy(
        F.when(panel == "growth", F.col("yoy_growth_pct")).desc_nulls_last(),
        F.when(panel != "growth", F.col("total_units")).desc(),
        "make",
    )
    panel_sizes = F.create_map(
        *[F.lit(item) for pair in PANEL_SIZES.items() for item in pair]
    )
    # Spark can push only the constant bound down into each task before the shuffle.
    is_within_limit = (row_no <= max(PANEL_SIZES.values())) & (
        row_no <= panel_sizes[panel]
    )
    return (
        candidates.withColumn("row_no", F.row_number().over(panel_window))
        .filter(is_within_limit)
        .select(
            "year",
            "panel",
            row_no.cast("long"),
            "make",
            "total_units",
            "yoy_growth_pct",
        )
    )
