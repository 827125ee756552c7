"""Validation and ingestion of a snapshot's pending loads. Jobs that write rows run in a sandbox."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.operators import gate, tallies
from forecourt.plans import ingest, quarantine
from forecourt.queries.definitions import (
    VALIDATION_COUNTS_SQL,
    VALIDATION_SQL,
    VALIDATED_FEED_SQL,
    VALIDATED_FILES_SQL,
    raw_rows_sql,
)
from forecourt.runtime.frames import union_by_name
from forecourt.runtime.scratch import materialize
from forecourt.schemas import FIELDS
from forecourt.sources import landing
from forecourt.sources.catalog import QUARANTINE_TABLE
from forecourt.sources.snapshot import Sandbox, Snapshot

_RAW_FIELDS_SQL = ", ".join(f"sent_{name} AS {name}" for name in FIELDS)

CSV_SCAN_SQL = f"""
WITH {VALIDATED_FILES_SQL} SELECT load_id AS file_id, {_RAW_FIELDS_SQL}, too_many_fields FROM sent"""


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the landed CSV records as strings, mapping columns by each file's own header."""
    lake = Sandbox(spark, landed=Snapshot(spark, folder).landed_files())
    raw_df = landing.read_csv(spark, lake.landing)
    return raw_df.select(F.col("load_id").alias("file_id"), *FIELDS, "too_many_fields")


VALIDATION_ERRORS_SQL = f"""
WITH {VALIDATED_FEED_SQL} SELECT load_id, line_no, errors AS validation_errors FROM judged"""


def validation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation errors for each feed row, or an empty string if it is valid."""
    validated_df = gate.validate_rows(Snapshot(spark, folder).feed())
    return validated_df.select("load_id", "line_no", "validation_errors")


TYPED_FEED_SQL = f"""
WITH {VALIDATED_FEED_SQL} SELECT load_id, line_no, year, month, make, quantity, pct FROM valid"""


def typed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid feed rows with their five fields cast to the schema types."""
    valid_df = gate.get_valid_rows(gate.validate_rows(Snapshot(spark, folder).feed()))
    return valid_df.select("load_id", "line_no", *FIELDS)


INGEST_SUMMARY_SQL = f"""
WITH {VALIDATED_FEED_SQL}
SELECT * EXCLUDE (valid_units) FROM (SELECT count(*) AS processed, {VALIDATION_COUNTS_SQL} FROM judged)"""


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count processed, valid and rejected feed rows as a dry run. Nothing is written."""
    return gate.count_validation_results(
        gate.validate_rows(Snapshot(spark, folder).feed())
    )


CUSTOM_RULE_GATE_SQL = f"""
WITH {VALIDATED_FEED_SQL}
SELECT load_id, line_no,
       concat_ws('; ',
           'Year: ' || if(year NOT BETWEEN 2007 AND 2027, 'Out of range', year_error),
           'Month: ' || if(month NOT BETWEEN 1 AND 12, 'Out of range', month_error),
           'Make: ' || make_error,
           'Quantity: ' || quantity_error,
           'Pct: ' || if(pct NOT BETWEEN 0 AND 100, 'Out of range', pct_error)
       ) AS validation_errors,
       errors = '' AS newly_rejected
FROM judged WHERE validation_errors <> ''"""


def custom_rule_gate(
    spark: SparkSession,
    folder: str,
    rules: Sequence[gate.ValidationRule] = gate.RANGE_RULES,
) -> DataFrame:
    """Return the feed rows rejected with ``rules`` added, flagging those that fail only ``rules``."""
    rejected_df = gate.validate_rows(Snapshot(spark, folder).feed(), rules).filter(
        ~gate.is_valid()
    )
    newly_rejected = F.col("passes_regular_checks").alias("newly_rejected")
    return rejected_df.select("load_id", "line_no", "validation_errors", newly_rejected)


QUALITY_GATE_SQL = f"""
WITH {VALIDATED_FEED_SQL}
SELECT load_id, line_no, 'bronze' AS destination, year, month, make, quantity, pct, ingestion_date
FROM valid
UNION ALL BY NAME
SELECT load_id, line_no, 'quarantine' AS destination, ingestion_date FROM rejects"""


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed and return each row with its destination, bronze or quarantine."""
    lake = Sandbox(spark)
    ingest.ingest_rows(lake, Snapshot(spark, folder).feed())
    valid_df = lake.bronze.read().withColumn("destination", F.lit("bronze"))
    rejected_df = (
        lake.quarantine.read()
        .drop(*FIELDS)
        .withColumn("destination", F.lit("quarantine"))
    )
    combined_df = union_by_name([valid_df, rejected_df])
    return combined_df.select(
        "load_id", "line_no", "destination", *FIELDS, "ingestion_date"
    )


CSV_INGEST_SQL = f"""
WITH {VALIDATED_FILES_SQL}
SELECT file_id, count(errors) AS processed, {VALIDATION_COUNTS_SQL}
FROM landed_files LEFT JOIN judged ON load_id = file_id GROUP BY file_id"""


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all landed files and return per-file counts of the rows written."""
    files_df = Snapshot(spark, folder).landed_files()
    lake = Sandbox(spark, landed=files_df)
    ingest.ingest_csv(lake, lake.landing)
    load_ids_df = files_df.select(F.col("file_id").alias("load_id"))
    counts_df = tallies.summarize_validation(
        "load_id", lake.bronze.read(), lake.quarantine.read(), load_ids_df
    )
    processed = (F.col("valid") + F.col("quarantined")).alias("processed")
    return counts_df.select(
        F.col("load_id").alias("file_id"), processed, *counts_df.columns[1:]
    )


HISTORICAL_BOOTSTRAP_SQL = f"""
WITH {VALIDATED_FILES_SQL}
SELECT year, month, make, quantity, pct, ingested_at, ingestion_date FROM valid
WHERE feed = 'history'"""


def historical_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill an empty lake from the history files and return its bronze rows."""
    history_files_df = (
        Snapshot(spark, folder).landed_files().filter(F.col("feed") == "history")
    )
    lake = Sandbox(spark, landed=history_files_df)
    ingest.bootstrap(lake, lake.landing)
    return lake.bronze.read().select(*schemas.SALES.names)


HOURLY_INGEST_SQL = f"""
WITH {VALIDATED_FILES_SQL},
stored AS (
    SELECT ingestion_date, quantity FROM bronze_rows
    UNION ALL SELECT ingestion_date, NULL FROM quarantine_rows
    UNION ALL SELECT ingestion_date, if(errors = '', quantity, NULL)
    FROM judged WHERE feed = 'hourly')
SELECT ingestion_date, count(quantity) AS bronze_count,
       coalesce(sum(quantity), 0)::BIGINT AS bronze_units,
       count(*) - count(quantity) AS quarantine_count
FROM stored GROUP BY ALL"""


def hourly_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append the hourly files to the existing bronze and quarantine, and aggregate both by date."""
    snapshot = Snapshot(spark, folder)
    hourly_files_df = snapshot.landed_files().filter(F.col("feed") == "hourly")
    lake = Sandbox(
        spark,
        landed=hourly_files_df,
        bronze=snapshot.bronze(),
        quarantine=snapshot.quarantine(),
    )
    lake.catalog.declare(QUARANTINE_TABLE, lake.quarantine)
    ingest.ingest_csv(lake, lake.landing)
    return tallies.sum_sources_by_key(
        "ingestion_date",
        (
            lake.bronze.read(),
            {"bronze_count": F.lit(1), "bronze_units": F.col("quantity")},
        ),
        (lake.catalog.read(QUARANTINE_TABLE), {"quarantine_count": F.lit(1)}),
    )


BRONZE_APPEND_SQL = f"""
WITH {VALIDATED_FEED_SQL}
SELECT * FROM bronze_rows
UNION ALL SELECT year, month, make, quantity, pct, ingested_at, ingestion_date FROM valid"""


def bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed into the existing bronze table and return the full table."""
    snapshot = Snapshot(spark, folder)
    lake = Sandbox(spark, bronze=snapshot.bronze())
    ingest.ingest_rows(lake, snapshot.feed())
    return lake.bronze.read().select(*schemas.SALES.names)


BRONZE_SCAN_SQL = "SELECT * FROM bronze_rows"


def bronze_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write bronze partitioned by date and read it back, taking dates from the partition paths."""
    lake = Sandbox(spark, bronze=Snapshot(spark, folder).bronze())
    return lake.bronze.read().select(*schemas.SALES.names)


QUARANTINE_APPEND_SQL = f"""
WITH {VALIDATED_FILES_SQL}
SELECT {_RAW_FIELDS_SQL}, errors AS validation_errors, ingestion_date FROM rejects"""


def quarantine_append(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all landed files and return the rejected rows written to quarantine."""
    lake = Sandbox(spark, landed=Snapshot(spark, folder).landed_files())
    ingest.ingest_csv(lake, lake.landing)
    return lake.quarantine.read().select(*schemas.REJECTS.names)


COMPLETE_DEAD_LETTERS_SQL = f"""
WITH {VALIDATED_FILES_SQL}
SELECT load_id AS file_id, header, cells AS fields, errors AS validation_errors, ingestion_date
FROM rejects"""


def complete_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all landed files and return each rejected row's full raw record from quarantine."""
    lake = Sandbox(spark, landed=Snapshot(spark, folder).landed_files())
    lake.catalog.declare(QUARANTINE_TABLE, lake.quarantine)
    ingest.ingest_csv(lake, lake.landing)
    rejected_df = lake.catalog.read(QUARANTINE_TABLE).withColumnRenamed(
        "load_id", "file_id"
    )
    return rejected_df.select(
        "file_id", "header", "fields", "validation_errors", "ingestion_date"
    )


QUARANTINE_RETENTION_SQL = """
SELECT ingestion_date, count(*) AS rows_before,
       count(*) FILTER (ingestion_date >= '20240131') AS rows_after
FROM quarantine_rows GROUP BY ingestion_date"""


def quarantine_retention(
    spark: SparkSession,
    folder: str,
    as_of: dt.date = dt.date(2024, 3, 1),
    days: int = quarantine.RETENTION_DAYS,
) -> DataFrame:
    """Delete expired quarantine rows and their files; return before and after counts per date."""
    lake = Sandbox(spark, quarantine=Snapshot(spark, folder).quarantine())
    lake.catalog.declare(QUARANTINE_TABLE, lake.quarantine)
    counts_before_df = materialize(
        lake.catalog.read(QUARANTINE_TABLE).groupBy("ingestion_date").count()
    )
    quarantine.expire(lake, as_of, days, delete=lake.folder.remove)
    return tallies.sum_sources_by_key(
        "ingestion_date",
        (counts_before_df, {"rows_before": F.col("count")}),
        (lake.catalog.read(QUARANTINE_TABLE), {"rows_after": F.lit(1)}),
    )


_REPAIRED_SQL = """
SELECT year, month, make, quantity, replace(replace(pct, '%', ''), ',', '.') AS pct,
       strptime(ingestion_date, '%Y%m%d') AS ingested_at
FROM quarantine_rows WHERE contains(validation_errors, 'Pct: Input should be a valid number')"""
QUARANTINE_REPLAY_SQL = f"""
WITH {raw_rows_sql(_REPAIRED_SQL)}, {VALIDATION_SQL}
SELECT year, month, make, quantity, pct, ingestion_date FROM valid"""


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Repair ``pct`` in quarantined rows and return those replayed into an empty bronze table."""
    lake = Sandbox(spark, quarantine=Snapshot(spark, folder).quarantine())
    quarantine.replay_shares(lake)
    return lake.bronze.read().select(*FIELDS, "ingestion_date")
