"""Audits of validated rows: revisions, gaps, outliers and serving table drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import (
    DEFAULT_YEARS,
    truncate_to_hour,
    is_calendar_month,
    period_to_month,
    to_period,
    year_month,
    period_to_year,
)
from forecourt.operators.figures import BRAND_MONTH_KEY, get_latest_serving_records
from forecourt.operators.joins import join_null_safe
from forecourt.runtime.frames import union_by_name
from forecourt.runtime.scratch import materialize
from forecourt.schemas import SERVING_KEY


def detect_serving_drift(bronze: DataFrame, serving: DataFrame) -> DataFrame:
    """Return the serving keys that are ``absent``, ``stale`` or ``orphan`` (not in bronze)."""
    expected = get_latest_serving_records(bronze).select(
        *SERVING_KEY,
        F.col("quantity").alias("bronze_quantity"),
        F.col("market_share_pct").alias("bronze_pct"),
    )
    actual = serving.withColumnsRenamed(
        {"quantity": "served_quantity", "market_share_pct": "served_pct"}
    )
    same_quantity = F.col("bronze_quantity") == F.col("served_quantity")
    same_share = F.col("bronze_pct").eqNullSafe(F.col("served_pct"))
    status = (
        F.when(F.col("served_quantity").isNull(), "absent")
        .when(F.col("bronze_quantity").isNull(), "orphan")
        .when(~(same_quantity & same_share), "stale")
    )
    value_cols = ["bronze_quantity", "bronze_pct", "served_quantity", "served_pct"]
    return (
        expected.join(actual, list(SERVING_KEY), "full")
        .select(*SERVING_KEY, status.alias("status"), *value_cols)
        .filter(F.col("status").isNotNull())
    )


def build_revision_history(
    bronze: DataFrame, max_loads_per_task: int = 1_000_000
) -> DataFrame:
    """Return the versions of each brand-month with their validity intervals (SCD Type 2).

    A brand-month may be resent in nearly every load, causing skew. For hot keys with more than
    ``max_loads_per_task`` load timestamps, changes are detected within hourly buckets, and only
    one summary row per hour is sorted across buckets.
    """
    snapshots = materialize(
        bronze.groupBy(*BRAND_MONTH_KEY, F.col("ingested_at").alias("valid_from")).agg(
            F.max(F.struct("quantity", "pct")).alias("figure")
        )
    )
    load_counts = snapshots.groupBy(*BRAND_MONTH_KEY).count()
    hot_keys = materialize(
        load_counts.filter(F.col("count") > max_loads_per_task).drop("count")
    )
    if hot_keys.isEmpty():
        versions = _build_versions(snapshots, BRAND_MONTH_KEY)
    else:
        unskewed = _build_versions(
            join_null_safe(snapshots, hot_keys, BRAND_MONTH_KEY, "left_anti"),
            BRAND_MONTH_KEY,
        )
        versions = union_by_name(
            [
                unskewed,
                _build_versions_by_hour(
                    join_null_safe(snapshots, hot_keys, BRAND_MONTH_KEY, "semi")
                ),
            ]
        )
    return versions.select(
        *BRAND_MONTH_KEY, "version_no", "figure.*", "valid_from", "valid_to"
    )


def _build_versions(snapshots: DataFrame, keys: list[str]) -> DataFrame:
    """Drop consecutive duplicate values per key, then add ``version_no`` and ``valid_to``."""
    time_window = Window.partitionBy(*keys).orderBy("valid_from")
    return (
        snapshots.withColumn(
            "repeats", F.col("figure").eqNullSafe(F.lag("figure").over(time_window))
        )
        .filter(~F.col("repeats"))
        .select(
            *snapshots.columns,
            F.row_number().over(time_window).cast("long").alias("version_no"),
            F.lead("valid_from").over(time_window).alias("valid_to"),
        )
    )


def _build_versions_by_hour(snapshots: DataFrame) -> DataFrame:
    """Build versions within each hour, then adjust ``version_no`` and ``valid_to`` across hours.

    If an hour's first value equals the previous hour's last, it is marked ``carried`` and does not
    start a new version.
    """
    keys = [*BRAND_MONTH_KEY, "hour"]
    hourly_versions = materialize(
        _build_versions(
            snapshots.withColumn("hour", truncate_to_hour(F.col("valid_from"))), keys
        )
    )
    hourly_summary = hourly_versions.groupBy(*keys).agg(
        F.count("*").alias("steps"),
        F.min(F.struct("valid_from", "valid_to", "figure")).alias("opening"),
        F.max_by("figure", "valid_from").alias("closing"),
    )
    hour_window = Window.partitionBy(*BRAND_MONTH_KEY).orderBy("hour")
    is_carried = F.col("opening.figure").eqNullSafe(F.lag("closing").over(hour_window))
    first_change = F.when(is_carried, F.col("opening.valid_to")).otherwise(
        F.col("opening.valid_from")
    )
    cumulative_versions = F.sum(F.col("steps") - F.col("carried").cast("int")).over(
        hour_window
    )
    adjustments = hourly_summary.withColumns(
        {"carried": is_carried, "first_change": first_change}
    ).select(
        *keys,
        "carried",
        (cumulative_versions - F.col("steps")).alias("shift"),
        F.expr("lead(first_change) IGNORE NULLS")
        .over(hour_window)
        .alias("next_change"),
    )
    return (
        join_null_safe(hourly_versions, adjustments, keys)
        .filter((F.col("version_no") > 1) | ~F.col("carried"))
        .withColumn("version_no", F.col("version_no") + F.col("shift"))
        .withColumn("valid_to", F.coalesce("valid_to", "next_change"))
    )


def find_missing_months(bronze: DataFrame, years: range = DEFAULT_YEARS) -> DataFrame:
    """Return the ranges of missing calendar months between a brand's reported months."""
    year, month = F.col("year"), F.col("month")
    reported = (
        bronze.filter(is_calendar_month(year, month, years))
        .select("make", to_period(year, month).alias("period"))
        .distinct()
    )
    next_period = F.lead("period").over(Window.partitionBy("make").orderBy("period"))
    gap_start = F.col("period") + 1
    gap_end = F.col("following") - 1
    return (
        reported.withColumn("following", next_period)
        .filter(gap_start <= gap_end)
        .select(
            "make",
            year_month(period_to_year(gap_start), period_to_month(gap_start)).alias(
                "gap_start"
            ),
            year_month(period_to_year(gap_end), period_to_month(gap_end)).alias(
                "gap_end"
            ),
            (gap_end - gap_start + 1).cast("long").alias("months_missing"),
        )
    )


def find_quantity_outliers(bronze: DataFrame, factor: float = 5) -> DataFrame:
    """Return rows whose quantity exceeds ``factor`` times the median of their brand and year.

    The exact median is computed from the counts of distinct quantities, so a dominant brand's rows
    are never sorted. Only the outlier quantities are joined back. They are materialized first, so
    that Spark knows their size and can use a broadcast join when they are small.
    """
    group_cols = ["make", "year"]
    quantity_counts = bronze.groupBy(*group_cols, "quantity").agg(
        F.count("*").alias("n")
    )
    running_window = Window.partitionBy(*group_cols).orderBy("quantity")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint_offset = 2 * F.sum("n").over(running_window) - F.sum("n").over(full_window)
    with_offsets = quantity_counts.withColumn("past_half", midpoint_offset)

    quantity = F.col("quantity")
    median = F.col("median_quantity")
    lower_median = F.min(F.when(F.col("past_half") >= 0, quantity)).over(full_window)
    upper_median = F.min(F.when(F.col("past_half") > 0, quantity)).over(full_window)
    outliers = with_offsets.select(
        *group_cols,
        "quantity",
        ((lower_median.cast("double") + upper_median) / 2).alias("median_quantity"),
    ).filter((median > 0) & (quantity > median * factor))
    sales = bronze.select(*group_cols, "month", "quantity", "ingested_at")
    return join_null_safe(
        sales, materialize(outliers), [*group_cols, "quantity"], "inner"
    )
