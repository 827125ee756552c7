"""Pipeline health queries: rejected rows, duplicate loads, revisions, drift and publish runs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from forecourt.models import suspect_loads
from forecourt.operators import audits, gate, quality, runs
from forecourt.queries.definitions import (
    MONTHLY_FIGURES_SQL,
    WHITESPACE_PATTERN,
    LATEST_SERVING_ROWS_SQL,
    null_if_missing_sql,
)
from forecourt.sources.snapshot import Snapshot

QUALITY_METRICS_SQL = """
SELECT ingestion_date, count(*) AS rejected_count,
       count(*) FILTER (contains(validation_errors, 'Quantity')) AS quantity_errors,
       count(*) FILTER (contains(validation_errors, 'Make')) AS make_errors,
       count(*) FILTER (contains(validation_errors, 'Year')) AS year_errors,
       count(*) FILTER (contains(validation_errors, 'Month')) AS month_errors
FROM quarantine_rows GROUP BY ALL"""


def quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected rows per ingestion date, in total and by failing field."""
    return quality.daily_metrics(Snapshot(spark, folder).quarantine())


QUALITY_HISTORY_SQL = f"""
WITH accepted AS (SELECT ingestion_date, count(*) AS accepted_count FROM bronze_rows GROUP BY ALL),
dates AS (
    SELECT ingestion_date, coalesce(COLUMNS('_count$|_errors$'), 0)
    FROM accepted FULL JOIN ({QUALITY_METRICS_SQL}) USING (ingestion_date))
SELECT row_number() OVER (ORDER BY ingestion_date DESC) AS row_no, *,
       rejected_count / (accepted_count + rejected_count) * 100 AS reject_rate_pct
FROM dates"""


def quality_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reject rate per ingestion date, newest first."""
    snapshot = Snapshot(spark, folder)
    return quality.daily_reject_history(snapshot.quarantine(), snapshot.bronze())


TOTAL_REJECTS_SQL = "SELECT count(*) AS total_rejects FROM quarantine_rows"


def total_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in quarantine."""
    return quality.total_rejects(Snapshot(spark, folder).quarantine())


ERROR_TYPE_TOTALS_SQL = """
SELECT lower(label) || '_errors' AS error_type, count(validation_errors) AS error_count
FROM (VALUES ('Quantity'), ('Make'), ('Year'), ('Month')) fields(label)
LEFT JOIN quarantine_rows ON contains(validation_errors, label)
GROUP BY ALL"""


def error_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected rows by failing field across all dates, for the health chart."""
    return quality.error_type_totals(Snapshot(spark, folder).quarantine())


ERROR_REASON_BREAKDOWN_SQL = """
WITH numbered AS (SELECT *, row_number() OVER () AS id FROM quarantine_rows),
pieces AS (
    SELECT id, ingestion_date, unnest(string_split(validation_errors, '; ')) AS piece
    FROM numbered),
reasons AS (
    SELECT DISTINCT id, ingestion_date,
           if(contains(piece, ': '), split_part(piece, ': ', 1), '') AS field,
           if(contains(piece, ': '), substr(piece, instr(piece, ': ') + 2), piece) AS message
    FROM pieces WHERE piece <> '')
SELECT field, message, count(*) AS row_count, count(*) FILTER (per_row = 1) AS sole_count,
       min(ingestion_date) AS first_date, max(ingestion_date) AS last_date
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS per_row FROM reasons) GROUP BY ALL"""


def error_reason_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct rejection reason with its row counts and first and last dates."""
    return quality.reason_breakdown(Snapshot(spark, folder).quarantine())


FEED_PROFILE_SQL = f"""
WITH cells AS (
    SELECT field, {null_if_missing_sql("sent")} AS cell
    FROM feed_rows UNPIVOT INCLUDE NULLS (sent FOR field IN (year, month, make, quantity, pct))),
counted AS (SELECT *, count(*) OVER (PARTITION BY field, cell) AS n FROM cells)
SELECT field, count(n) AS row_count, count(n) - count(cell) AS missing_count,
       count(DISTINCT cell) AS distinct_count,
       count(*) FILTER (regexp_matches(cell, '^{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}$')) AS padded_count,
       max(length(cell)) AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value
FROM (SELECT unnest(['year', 'month', 'make', 'quantity', 'pct']) AS field)
LEFT JOIN counted USING (field) GROUP BY ALL"""


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw values of each feed field before validation."""
    return quality.profile_feed(Snapshot(spark, folder).feed())


REPEATED_LOADS_SQL = """
WITH loads AS (
    SELECT load_id, min(ingested_at) AS loaded_at, count(*) AS line_count,
           list_sort(list(to_json([year, month, make, quantity, pct])::VARCHAR)) AS lines
    FROM feed_rows GROUP BY ALL)
SELECT load_id,
       first_value(load_id) OVER (PARTITION BY lines ORDER BY loaded_at, load_id)
           AS original_load_id,
       line_count
FROM loads QUALIFY load_id <> original_load_id"""


def repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate loads, whose rows would be double-counted."""
    return quality.find_duplicate_loads(Snapshot(spark, folder).feed())


def suspect_load_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Score each pending load's valid rows for anomalies, using bronze loads as the baseline."""
    snapshot = Snapshot(spark, folder)
    model = suspect_loads.fit(snapshot.bronze())
    return suspect_loads.score(
        model, gate.get_valid_rows(gate.validate_rows(snapshot.feed()))
    )


def audited_load_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Return each audited load's anomaly score and audit verdict, which is not a model input.

    Auditors accept loads without market shares, so missing shares are not penalized.
    """
    snapshot = Snapshot(spark, folder)
    model = suspect_loads.fit(snapshot.bronze())
    valid_df = gate.get_valid_rows(gate.validate_rows(snapshot.audited_feed()))
    scores_df = suspect_loads.score(model, valid_df, excused=["missing_share"])
    return scores_df.join(
        snapshot.audited_loads().select("load_id", "verdict"), "load_id"
    )


SERVING_DRIFT_SQL = f"""
WITH {LATEST_SERVING_ROWS_SQL}
SELECT manufacturer, year_month,
       CASE WHEN s.quantity IS NULL THEN 'absent' WHEN b.quantity IS NULL THEN 'orphan'
            ELSE 'stale' END AS status,
       b.quantity AS bronze_quantity, b.market_share_pct AS bronze_pct,
       s.quantity AS served_quantity, s.market_share_pct AS served_pct
FROM winners b FULL JOIN serving_rows s USING (manufacturer, year_month)
WHERE b.quantity IS DISTINCT FROM s.quantity
   OR b.market_share_pct IS DISTINCT FROM s.market_share_pct"""


def serving_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the serving table against bronze and return the mismatched keys."""
    snapshot = Snapshot(spark, folder)
    return audits.detect_serving_drift(snapshot.bronze(), snapshot.serving())


FIGURE_REVISION_HISTORY_SQL = """
WITH kept AS (
    SELECT * FROM bronze_rows QUALIFY 1 = row_number() OVER (
        PARTITION BY make, year, month, ingested_at ORDER BY quantity DESC, pct DESC NULLS LAST)),
changes AS (
    SELECT * FROM kept WINDOW w AS (PARTITION BY make, year, month ORDER BY ingested_at)
    QUALIFY quantity IS DISTINCT FROM lag(quantity) OVER w OR pct IS DISTINCT FROM lag(pct) OVER w)
SELECT make, year, month, row_number() OVER v AS version_no, quantity, pct,
       ingested_at AS valid_from, lead(ingested_at) OVER v AS valid_to
FROM changes WINDOW v AS (PARTITION BY make, year, month ORDER BY ingested_at)"""


def figure_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each brand-month with its validity interval (SCD Type 2)."""
    return audits.build_revision_history(Snapshot(spark, folder).bronze())


MISSING_BRAND_MONTHS_SQL = f"""
WITH {MONTHLY_FIGURES_SQL},
reported AS (
    SELECT make, make_date(year, month, 1) AS this,
           lead(make_date(year, month, 1)) OVER (PARTITION BY make ORDER BY period) AS next
    FROM figures)
SELECT make, strftime(this + INTERVAL 1 MONTH, '%Y-%m') AS gap_start,
       strftime(next - INTERVAL 1 MONTH, '%Y-%m') AS gap_end,
       date_diff('month', this, next) - 1 AS months_missing
FROM reported WHERE months_missing > 0"""


def missing_brand_months(spark: SparkSession, folder: str) -> DataFrame:
    """Find the gaps in each brand's monthly time series."""
    return audits.find_missing_months(Snapshot(spark, folder).bronze())


QUANTITY_OUTLIERS_SQL = """
SELECT make, year, month, quantity, ingested_at,
       median(quantity::DOUBLE) OVER (PARTITION BY make, year) AS median_quantity
FROM bronze_rows QUALIFY median_quantity > 0 AND quantity > 5 * median_quantity"""


def quantity_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find valid rows with a quantity far above the brand-year median, e.g. from an extra digit."""
    return audits.find_quantity_outliers(Snapshot(spark, folder).bronze())


HEALTH_SUMMARY_SQL = f"""
SELECT total_rejects, status AS last_run_status, started_at AS last_run_started_at,
       (epoch_us(stopped_at) - epoch_us(started_at)) / 1e6 AS last_run_seconds
FROM ({TOTAL_REJECTS_SQL})
LEFT JOIN (SELECT * FROM publish_runs ORDER BY started_at DESC, run_id DESC LIMIT 1) ON true"""


def health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total reject count and the latest publish run's outcome for the health page."""
    snapshot = Snapshot(spark, folder)
    return runs.build_health_summary(snapshot.quarantine(), snapshot.publish_runs())


RECENT_RUNS_SQL = """
SELECT row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS row_no,
       run_id, run_name, status, strftime(started_at, '%Y-%m-%d %H:%M') AS started,
       strftime(coalesce(stopped_at, TIMESTAMP '2024-03-01'), '%Y-%m-%d %H:%M') AS stopped
FROM publish_runs QUALIFY row_no <= 5"""


def recent_runs(
    spark: SparkSession, folder: str, now: dt.datetime = dt.datetime(2024, 3, 1)
) -> DataFrame:
    """Return the five most recent publish runs for the health page."""
    return runs.get_recent_runs(Snapshot(spark, folder).publish_runs(), now)


PUBLISH_HISTORY_SQL = f"""
WITH {LATEST_SERVING_ROWS_SQL},
spans AS (
    SELECT *, lead(ingested_at) OVER (
        PARTITION BY manufacturer, year_month ORDER BY ingested_at, quantity) AS displaced_at
    FROM keyed),
seen AS (
    SELECT run_id, quantity, coalesce(displaced_at > started_at, true) AS wins
    FROM publish_runs LEFT JOIN spans ON ingested_at <= started_at WHERE status = 'SUCCEEDED')
SELECT run_id, count(quantity) AS silver_count, coalesce(sum(quantity), 0)::BIGINT AS silver_units,
       count(quantity) FILTER (wins) AS serving_count,
       coalesce(sum(quantity) FILTER (wins), 0)::BIGINT AS serving_units
FROM seen GROUP BY ALL"""


def publish_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the expected silver and serving row and unit totals after each successful publish."""
    snapshot = Snapshot(spark, folder)
    return runs.compute_publish_history(snapshot.bronze(), snapshot.publish_runs())


PUBLISH_FRESHNESS_SQL = """
WITH waits AS (
    SELECT ingestion_date, (
        SELECT (epoch_us(stopped_at) - epoch_us(ingested_at)) / 1e6 FROM publish_runs
        WHERE status = 'SUCCEEDED' AND stopped_at IS NOT NULL AND started_at >= ingested_at
        ORDER BY started_at, run_id LIMIT 1) AS delay
    FROM bronze_rows)
SELECT ingestion_date, count(*) AS row_count, count(*) - count(delay) AS unpublished_count,
       count(*) FILTER (delay > 86400) AS overdue_count,
       avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
FROM waits GROUP BY ALL"""


def publish_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure ingest-to-publish latency per ingestion date against the 24-hour SLA."""
    snapshot = Snapshot(spark, folder)
    return runs.compute_publish_freshness(snapshot.bronze(), snapshot.publish_runs())
