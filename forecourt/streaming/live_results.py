"""Streams that update result tables incrementally. Each batch rewrites only affected partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.dates import to_date_key
from forecourt.functions.numbers import sum_or_zero
from forecourt.operators import gate, gold, lookups, quality, reports
from forecourt.plans.ingest import show_quarantine_change
from forecourt.runtime.frames import union_by_name
from forecourt.runtime.scratch import cached
from forecourt.runtime.session import override_conf
from forecourt.schemas import (
    LEADERBOARD,
    LONG,
    SERVED_MONTHS,
    TEXT,
    TIME,
    YEARLY_UNITS,
    columns,
)
from forecourt.sources.lake import Lake
from forecourt.sources.versioned_table import VersionedTable
from forecourt.streaming.inputs import (
    FILES_PER_BATCH,
    read_bronze_stream,
    deduplicate_stream,
)
from forecourt.streaming.outputs import add_batch_idempotently, upsert_by_key
from forecourt.streaming.runner import MicroBatch, start

_ERROR_COUNTERS = {f"{name}_errors": LONG for name in (*quality.COUNTED_FIELDS, "pct")}
_TRACK_STATE_ROWS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

# Maps each live result to its schema and partition column.
LIVE_RESULTS = {
    "yearly_units": (YEARLY_UNITS, "year"),
    "leaderboard": (LEADERBOARD, "year"),
    "monthly_trend": (
        columns(year=LONG, month=LONG, total_market_units=LONG, active_brands=LONG),
        "year",
    ),
    "gate_metrics": (
        columns(
            hour_start=TIME,
            processed=LONG,
            rejected_count=LONG,
            **_ERROR_COUNTERS,
            day=TEXT,
        ),
        "day",
    ),
    "lookup_traffic": (
        columns(
            request_date=TEXT, manufacturer=TEXT, request_count=LONG, miss_count=LONG
        ),
        "request_date",
    ),
    "served_months": (SERVED_MONTHS, "serving_version"),
}


def get_live_table(lake: Lake, name: str) -> VersionedTable:
    """Return the versioned table for the given ``LIVE_RESULTS`` entry."""
    return VersionedTable(
        lake.spark, f"{lake.location('live')}/{name}", *LIVE_RESULTS[name]
    )


def start_leaderboard(
    lake: Lake,
    raw_stream: DataFrame,
    history_df: DataFrame,
    checkpoint: str,
    every: str | None = None,
    places: int = 10,
) -> StreamingQuery:
    """Start a stream that updates each year's top brands and quarantines rejected rows.

    Any brand can enter the leaderboard, so totals are stored for all brands. On the first start
    they are backfilled from ``history_df``, the valid rows that ``raw_stream`` will not replay.
    """
    totals_table = get_live_table(lake, "yearly_units")
    leaderboard_table = get_live_table(lake, "leaderboard")
    if totals_table.current().number == 0:
        totals_table.replace(gold.yearly_units(history_df))
    _rank_changed_years(totals_table, leaderboard_table, places)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as validated_df:
            show_quarantine_change(
                lake,
                lake.quarantine.append(
                    batch.name, gate.get_rejected_rows(validated_df)
                ),
            )
            add_batch_idempotently(
                totals_table,
                batch,
                gold.yearly_units(gate.get_valid_rows(validated_df)),
                ["year", "make"],
            )
        _rank_changed_years(totals_table, leaderboard_table, places)

    return start(gate.validate_rows(raw_stream), process_batch, checkpoint, every)


def _rank_changed_years(
    totals_table: VersionedTable, leaderboard_table: VersionedTable, places: int
) -> None:
    """Re-rank the years whose totals have changed since the leaderboard was last built."""
    totals_version = totals_table.current()
    base_version = leaderboard_table.current()
    ranked_partitions = (
        base_version.marks.get("ranked", {})
        if base_version.marks.get("places") == places
        else {}
    )
    changed_years = [
        year
        for year, folder in totals_version.partitions.items()
        if ranked_partitions.get(year) != folder
    ]
    if changed_years:
        leaderboard_df = reports.build_leaderboard(
            totals_table.read(changed_years, totals_version), places
        )
        commit_metadata = {"ranked": totals_version.partitions, "places": places}
        leaderboard_table.replace(
            leaderboard_df, commit_metadata, base_version, partitions=changed_years
        )


def start_monthly_trend(
    lake: Lake,
    checkpoint: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start a stream that updates monthly units and exact distinct brand counts from bronze rows.

    The state store holds one small entry per brand-month rather than one set of brands per month.
    Progress reports count state rows only if the session opts in, as it costs an extra lookup each.
    """
    table = get_live_table(lake, "monthly_trend")
    key_columns = ["year", "month"]
    bronze_df, reader = read_bronze_stream(lake.bronze, checkpoint, files_per_batch)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            increments_df = batch_df.groupBy(*key_columns).agg(
                sum_or_zero("quantity").alias("total_market_units"),
                F.count_if("is_brand").alias("active_brands"),
            )
            add_batch_idempotently(table, batch, increments_df, key_columns)
            reader.confirm(batch_df, batch.number)

    # Strings are expensive to cache. Confirming a file needs its name only once, and counting
    # brands does not need their names.
    file_on_first_row = F.when(F.col("_metadata.row_index") == 0, F.col("file"))
    units_df = bronze_df.select(
        *key_columns,
        "quantity",
        file_on_first_row.alias("file"),
        F.lit(False).alias("is_brand"),
    )
    brand_months_df = deduplicate_stream(bronze_df.select(*key_columns, "make"))
    brands_df = brand_months_df.select(
        *key_columns, F.col("make").isNotNull().alias("is_brand")
    )
    with override_conf(
        lake.spark,
        {_TRACK_STATE_ROWS_KEY: lake.spark.conf.get(_TRACK_STATE_ROWS_KEY, "false")},
    ):
        return start(
            union_by_name([units_df, brands_df]), process_batch, checkpoint, every
        )


def start_gate_metrics(
    lake: Lake, raw_stream: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the hourly counts of processed and rejected raw rows."""
    hourly_df = quality.hourly_metrics(gate.validate_rows(raw_stream)).withColumn(
        "day", to_date_key(F.col("hour_start"))
    )
    table = get_live_table(lake, "gate_metrics")
    key_columns = ["hour_start"]
    return start(
        hourly_df,
        lambda batch: upsert_by_key(table, batch.rows, key_columns),
        checkpoint,
        every,
    )


def start_lookup_traffic(
    lake: Lake, request_stream: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the daily lookup request and miss counts per brand.

    Duplicate requests are counted once, against the serving table as it was when the request
    first arrived. The serving table itself is read only when it has changed.
    """
    table = get_live_table(lake, "lookup_traffic")

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as new_requests_df:
            traffic_df = lookups.compute_daily_traffic(
                new_requests_df, _load_served_months(lake)
            )
            add_batch_idempotently(
                table, batch, traffic_df, ["request_date", "manufacturer"]
            )

    requests_df = lookups.flatten_requests(request_stream).filter(
        F.col("manufacturer").isNotNull()
    )
    return start(deduplicate_stream(requests_df), process_batch, checkpoint, every)


def _load_served_months(lake: Lake) -> DataFrame:
    """Return each brand's served months, materialized once per version of the serving table."""
    months_table = get_live_table(lake, "served_months")
    serving_version = lake.serving.versions.current()
    if str(serving_version.number) not in months_table.current().partitions:
        months_df = lookups.served_months(
            lake.serving.versions.read(version=serving_version)
        )
        months_table.replace(
            months_df.withColumn("serving_version", F.lit(serving_version.number))
        )
    return months_table.read().drop("serving_version")
