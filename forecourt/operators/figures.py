"""Deduplicate sales by brand-month. Sources resend and revise months, and silver keeps all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import (
    DEFAULT_YEARS,
    is_calendar_month,
    to_period,
    year_month,
)
from forecourt.operators.joins import join_null_safe
from forecourt.schemas import SERVING_KEY

BRAND_MONTH_KEY = ["make", "year", "month"]
SERVING_PRECEDENCE = ("ingested_at", "quantity", "market_share_pct")


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the greatest tuple of the ``precedence`` columns per key, with nulls ranked lowest.

    Uses an aggregate rather than a window, so a hot key's duplicates are reduced before the shuffle.
    """
    max_record = F.max(F.struct(*precedence)).alias("winner")
    return df.groupBy(*keys).agg(max_record).select(*keys, "winner.*")


def to_serving_schema(sales: DataFrame) -> DataFrame:
    """Map sales rows to the key and column names of the serving table."""
    return sales.select(
        F.col("make").alias("manufacturer"),
        year_month(F.col("year"), F.col("month")).alias("year_month"),
        "quantity",
        F.col("pct").alias("market_share_pct"),
        "ingested_at",
    )


def get_latest_serving_records(sales: DataFrame) -> DataFrame:
    """Return the latest record per serving key, breaking ties by highest quantity, then share."""
    return deduplicate_by_precedence(
        to_serving_schema(sales), SERVING_KEY, SERVING_PRECEDENCE
    )


def get_latest_records(sales: DataFrame) -> DataFrame:
    """Return the latest full record per brand-month, using the serving table's precedence."""
    precedence = ["ingested_at", "quantity", "pct"]
    other_cols = [
        name for name in sales.columns if name not in BRAND_MONTH_KEY + precedence
    ]
    return deduplicate_by_precedence(sales, BRAND_MONTH_KEY, precedence + other_cols)


def upsert_brand_months(sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``sales``. Each update replaces all rows of its brand-month."""
    unchanged = join_null_safe(
        sales, updates.select(*BRAND_MONTH_KEY), BRAND_MONTH_KEY, "left_anti"
    )
    return unchanged.unionByName(updates)


def get_monthly_quantities(sales: DataFrame, years: range = DEFAULT_YEARS) -> DataFrame:
    """Return the latest ``quantity`` per ``make`` and ``period`` for valid months in ``years``.

    A brand has at most twelve rows per year, which bounds every per-brand window and array.
    """
    year, month = F.col("year"), F.col("month")
    valid_sales = sales.filter(is_calendar_month(year, month, years))
    with_period = valid_sales.withColumn("period", to_period(year, month))
    latest = deduplicate_by_precedence(
        with_period, ["make", "period"], ["ingested_at", "quantity"]
    )
    return latest.drop("ingested_at")
