"""Reports on the publish run log, which grows by only one or two rows a day."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import seconds_between
from forecourt.functions.numbers import sum_or_zero
from forecourt.operators.figures import to_serving_schema
from forecourt.operators.joins import asof_join_next_event
from forecourt.operators.quality import total_rejects
from forecourt.operators.ranking import get_top_n
from forecourt.runtime.frames import union_by_name
from forecourt.schemas import SERVING_KEY

SUCCEEDED = "SUCCEEDED"
FRESHNESS_SLA_SECONDS = 24 * 60 * 60


def get_recent_runs(runs: DataFrame, now: dt.datetime, limit: int = 5) -> DataFrame:
    """Return the latest runs of any status, newest first, with times truncated to the minute.

    Runs that have not stopped use ``now`` as their stop time.
    """
    stopped_at = F.coalesce("stopped_at", F.lit(now.isoformat()).cast("timestamp_ntz"))
    return _get_latest_runs(runs, limit).select(
        "row_no",
        "run_id",
        "run_name",
        "status",
        F.substring_index(F.col("started_at").cast("string"), ":", 2).alias("started"),
        F.substring_index(stopped_at.cast("string"), ":", 2).alias("stopped"),
    )


def _get_latest_runs(runs: DataFrame, limit: int) -> DataFrame:
    return get_top_n(runs, [F.desc("started_at"), F.desc("run_id")], limit)


def build_health_summary(quarantine: DataFrame, runs: DataFrame) -> DataFrame:
    """Return a single row with the reject count and the latest run's state (null if no runs exist)."""
    duration = seconds_between(F.col("started_at"), F.col("stopped_at")).alias(
        "seconds"
    )
    latest_run = (
        _get_latest_runs(runs, 1)
        .select(F.struct("status", "started_at", duration))
        .scalar()
    )
    return (
        total_rejects(quarantine)
        .withColumn("latest", latest_run)
        .select(
            "total_rejects",
            F.col("latest.status").alias("last_run_status"),
            F.col("latest.started_at").alias("last_run_started_at"),
            F.col("latest.seconds").alias("last_run_seconds"),
        )
    )


def compute_publish_history(bronze: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the expected row and unit counts of silver and serving after each successful run.

    Each row is attributed once, as a delta, to the first run that sees it. A running sum of the
    deltas then gives the table totals, which avoids rescanning bronze for every run.
    """
    successful = runs.filter(F.col("status") == SUCCEEDED).select(
        "run_id", "started_at"
    )
    start_times = successful.select("started_at").distinct()
    key_updates = (
        asof_join_next_event(
            to_serving_schema(bronze), "ingested_at", start_times, "started_at"
        )
        .filter(F.col("started_at").isNotNull())
        .groupBy(*SERVING_KEY, "started_at")
        .agg(
            F.count("*").alias("rows"),
            F.sum("quantity").alias("units"),
            F.max(F.struct("ingested_at", "quantity"))["quantity"].alias("served"),
        )
    )
    previous_quantity = F.lag("served").over(
        Window.partitionBy(*SERVING_KEY).orderBy("started_at")
    )
    deltas = (
        key_updates.withColumn("displaced", previous_quantity)
        .groupBy("started_at")
        .agg(
            F.sum("rows").alias("silver_count"),
            F.sum("units").alias("silver_units"),
            F.count_if(F.col("displaced").isNull()).alias("serving_count"),
            F.sum(F.col("served") - F.coalesce("displaced", F.lit(0))).alias(
                "serving_units"
            ),
        )
    )
    running_window = Window.orderBy("started_at")
    totals = [
        F.coalesce(F.sum(name).over(running_window), F.lit(0)).alias(name)
        for name in deltas.columns[1:]
    ]
    return (
        union_by_name([successful, deltas])
        .select("run_id", *totals)
        .filter(F.col("run_id").isNotNull())
    )


def compute_publish_freshness(
    bronze: DataFrame, runs: DataFrame, sla_seconds: float = FRESHNESS_SLA_SECONDS
) -> DataFrame:
    """Summarize the delay from ingestion to the end of the publishing run, per ingestion date."""
    successful = (
        runs.filter((F.col("status") == SUCCEEDED) & F.col("stopped_at").isNotNull())
        .groupBy("started_at")
        .agg(F.min_by("stopped_at", "run_id").alias("published_at"))
    )
    loads = bronze.groupBy("ingestion_date", "ingested_at").agg(
        F.count("*").alias("rows")
    )
    row_count, delay = F.col("rows"), F.col("delay")
    published_count = F.sum(F.when(delay.isNotNull(), row_count))
    return (
        asof_join_next_event(loads, "ingested_at", successful, "started_at")
        .withColumn(
            "delay", seconds_between(F.col("ingested_at"), F.col("published_at"))
        )
        .groupBy("ingestion_date")
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_or_zero(F.when(delay.isNull(), row_count)).alias("unpublished_count"),
            sum_or_zero(F.when(delay > sla_seconds, row_count)).alias("overdue_count"),
            F.try_divide(F.sum(delay * row_count), published_count).alias(
                "mean_delay_seconds"
            ),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
