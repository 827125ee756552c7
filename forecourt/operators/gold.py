"""Market aggregates of the gold layer.

Every silver row counts, including resent duplicates. Each function first aggregates silver by
brand and year, so each task emits only one row per year even for a dominant brand.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import (
    growth_percent,
    percent,
    sum_or_zero,
    round_two_decimals,
)
from forecourt.operators.joins import join_null_safe, join_within_partition
from forecourt.operators.ranking import add_rank_columns

# A brand is emerging if it first appears in this year or later.
EMERGING_SINCE = 2015
# Herfindahl-Hirschman index (HHI) bounds of a moderately concentrated market.
MODERATE_HHI = (1500, 2500)


def yearly_units(silver: DataFrame) -> DataFrame:
    """Return ``total_units`` per year and make."""
    return silver.groupBy("year", "make").agg(F.sum("quantity").alias("total_units"))


def yearly_units_and_share(silver: DataFrame) -> DataFrame:
    """Return yearly units and ``total_market_share``, the sum of reported monthly percentages."""
    return silver.groupBy("year", "make").agg(
        F.sum("quantity").alias("total_units"),
        round_two_decimals(F.sum("pct")).alias("total_market_share"),
    )


def with_yoy_metrics(yearly: DataFrame) -> DataFrame:
    """Add ``prev_year_units``, ``entry_year`` and ``yoy_growth_pct`` to yearly units.

    Growth is relative to the previous calendar year only, and is null if that year is missing.
    """
    year_window = Window.partitionBy("make").orderBy("year")
    is_consecutive_year = F.lag("year").over(year_window) + 1 == F.col("year")
    return yearly.withColumns(
        {
            "prev_year_units": F.when(
                is_consecutive_year, F.lag("total_units").over(year_window)
            ),
            "entry_year": F.min("year").over(year_window),
        }
    ).withColumn("yoy_growth_pct", _compute_yoy_growth_pct())


def yoy_metrics_as_of(silver: DataFrame, year: int) -> DataFrame:
    """Return the :func:`with_yoy_metrics` rows for one year, using a single aggregation."""

    def sum_year_units(target_year: int) -> Column:
        return F.sum(F.when(F.col("year") == target_year, F.col("quantity")))

    return (
        silver.filter(F.col("year") <= year)
        .groupBy("make")
        .agg(
            sum_year_units(year).alias("total_units"),
            sum_year_units(year - 1).alias("prev_year_units"),
            F.min("year").alias("entry_year"),
        )
        .filter(F.col("total_units").isNotNull())
        .select(
            F.lit(year).cast("long").alias("year"),
            "*",
            _compute_yoy_growth_pct().alias("yoy_growth_pct"),
        )
    )


def _compute_yoy_growth_pct() -> Column:
    return round_two_decimals(
        growth_percent(F.col("total_units"), F.col("prev_year_units"))
    )


def market_leaders(silver: DataFrame) -> DataFrame:
    """Rank brands by units within each year. Ties share a rank and leave a gap."""
    return add_rank_columns(
        yearly_units_and_share(silver), "year", ranking="total_units"
    )


def market_leaders_by_canonical_make(
    silver: DataFrame, make_mapping: DataFrame
) -> DataFrame:
    """Rank market leaders after mapping each make to its ``canonical_make``, if it has one."""
    sum_exprs = [F.sum(name).alias(name) for name in ("quantity", "pct")]
    yearly = silver.groupBy("year", "make").agg(*sum_exprs)
    with_canonical = join_null_safe(
        yearly, make_mapping.select("make", "canonical_make"), ["make"]
    )
    return market_leaders(
        with_canonical.withColumn("make", F.coalesce("canonical_make", "make"))
    )


def yoy_growth(silver: DataFrame, year: int | None = None) -> DataFrame:
    """Compute each brand's year-over-year growth in units.

    Given a ``year``, only its rows are returned, and only that year and the one before are read.
    """
    if year is None:
        return with_yoy_metrics(yearly_units(silver)).drop("entry_year")
    return yoy_metrics_as_of(silver.filter(F.col("year") >= year - 1), year).drop(
        "entry_year"
    )


def monthly_trend(silver: DataFrame) -> DataFrame:
    """Return total market units and the exact distinct count of brands per month."""
    return silver.groupBy("year", "month").agg(
        F.sum("quantity").alias("total_market_units"),
        F.count_distinct("make").alias("active_brands"),
    )


def market_share(silver: DataFrame) -> DataFrame:
    """Compute each brand's percentage of a year's total units; null in a year without sales."""
    yearly = yearly_units(silver)
    market_totals = yearly.groupBy("year").agg(
        F.sum("total_units").alias("market_units")
    )
    share = percent(F.col("total_units"), F.col("market_units")).alias(
        "market_share_pct"
    )
    return join_within_partition(yearly, market_totals, "year").select(
        "year", "make", "total_units", share
    )


def brand_concentration(silver: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index and the top brand's share per year.

    The sum of squared shares equals the sum of squared units over the squared market total, so
    one aggregation is enough and the total does not have to be joined back to each brand.
    """
    units = F.col("total_units")
    hhi = F.try_divide(F.sum(F.pow(units, 2)) * 10_000, F.pow(F.sum(units), 2))
    return (
        yearly_units(silver)
        .groupBy("year")
        .agg(
            F.count("*").alias("total_brands"),
            round_two_decimals(hhi).alias("hhi_index"),
            round_two_decimals(percent(F.max(units), F.sum(units))).alias(
                "top_brand_share_pct"
            ),
        )
    )


def concentration_band(hhi: Column) -> Column:
    """Classify an HHI value as ``competitive``, ``moderate`` or ``high``; null stays null."""
    low, high = MODERATE_HHI
    return (
        F.when(hhi < low, "competitive")
        .when(hhi <= high, "moderate")
        .when(hhi > high, "high")
    )


def entry_years(silver: DataFrame) -> DataFrame:
    """Return the first year in which each brand has a row, even one with zero units."""
    return silver.groupBy("make").agg(F.min("year").alias("entry_year"))


def emerging_brands(silver: DataFrame, since: int = EMERGING_SINCE) -> DataFrame:
    """Return all yearly rows of the brands that entered the market in ``since`` or later."""
    return (
        with_yoy_metrics(yearly_units(silver))
        .filter(F.col("entry_year") >= since)
        .select("year", "make", "entry_year", "total_units", "yoy_growth_pct")
    )


def entries_and_exits(silver: DataFrame) -> DataFrame:
    """Count the new, retained, returning and exiting brands per year."""
    is_entrant = F.col("year") == F.col("entry_year")
    is_retained = F.col("prev_year_units").isNotNull()
    yearly_counts = (
        with_yoy_metrics(yearly_units(silver))
        .groupBy("year")
        .agg(
            F.count("*").alias("active_brands"),
            F.count_if(is_entrant).alias("entrants"),
            F.count_if(is_retained).alias("stayers"),
            F.count_if(~is_entrant & ~is_retained).alias("returners"),
            sum_or_zero(F.when(is_entrant, F.col("total_units"))).alias(
                "entrant_units"
            ),
        )
    )
    year_window = Window.orderBy("year")
    is_consecutive_year = F.lag("year").over(year_window) + 1 == F.col("year")
    exit_count = F.when(
        is_consecutive_year, F.lag("active_brands").over(year_window) - F.col("stayers")
    )
    return yearly_counts.select(
        "year",
        "active_brands",
        "entrants",
        "stayers",
        "returners",
        exit_count.otherwise(0).alias("leavers"),
        "entrant_units",
    )


def deduplicated_market_leaders(silver: DataFrame) -> DataFrame:
    """Rank brands per year both over all rows and over only the latest record of each month."""
    monthly = silver.groupBy("make", "year", "month").agg(
        F.sum("quantity").alias("all_units"),
        F.max(F.struct("ingested_at", "quantity")).alias("latest"),
    )
    yearly = monthly.groupBy("year", "make").agg(
        F.sum("all_units").alias("silver_units"),
        F.sum("latest.quantity").alias("latest_units"),
    )
    return add_rank_columns(
        yearly, "year", silver_ranking="silver_units", latest_ranking="latest_units"
    )
