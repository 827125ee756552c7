"""Data quality reports on the raw feed and on rows rejected by validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import truncate_to_hour
from forecourt.functions.numbers import argmax_label, percent, sum_or_zero
from forecourt.functions.text import null_if_missing, strip
from forecourt.operators import gate
from forecourt.operators.joins import join_null_safe
from forecourt.operators.ranking import add_row_numbers
from forecourt.operators.tallies import sum_sources_by_key
from forecourt.runtime.scratch import materialize
from forecourt.schemas import FIELDS

# Fields that have an error counter in the quality view, in column order.
COUNTED_FIELDS = ("quantity", "make", "year", "month")


def _build_failure_flags(fields: Sequence[str] = COUNTED_FIELDS) -> dict[str, Column]:
    """Map each error counter name to a flag for whether ``validation_errors`` mentions its field."""
    return {
        f"{name}_errors": F.col("validation_errors").contains(FIELDS[name])
        for name in fields
    }


def _build_error_counters(fields: Sequence[str] = COUNTED_FIELDS) -> list[Column]:
    return [
        F.count_if(flag).alias(counter)
        for counter, flag in _build_failure_flags(fields).items()
    ]


def daily_metrics(quarantine: DataFrame) -> DataFrame:
    """Count rejects per ingestion date, in total and by field. A row may fail on several fields."""
    rejected_count = F.count("*").alias("rejected_count")
    return quarantine.groupBy("ingestion_date").agg(
        rejected_count, *_build_error_counters()
    )


def hourly_metrics(validated: DataFrame) -> DataFrame:
    """Count processed and rejected rows per clock hour in a batch or stream of validation results."""
    return validated.groupBy(
        truncate_to_hour(F.col("ingested_at")).alias("hour_start")
    ).agg(
        F.count("*").alias("processed"),
        F.count_if(~gate.is_valid()).alias("rejected_count"),
        *_build_error_counters([*COUNTED_FIELDS, "pct"]),
    )


def daily_reject_history(quarantine: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return accepted and rejected counts and the reject rate per ingestion date, newest first."""
    failures = {
        counter: flag.cast("int") for counter, flag in _build_failure_flags().items()
    }
    daily_counts = sum_sources_by_key(
        "ingestion_date",
        (bronze, {"accepted_count": F.lit(1)}),
        (quarantine, {"rejected_count": F.lit(1), **failures}),
    )
    rate = percent(
        F.col("rejected_count"), F.col("accepted_count") + F.col("rejected_count")
    )
    return add_row_numbers(
        daily_counts.withColumn("reject_rate_pct", rate), [F.desc("ingestion_date")]
    )


def total_rejects(quarantine: DataFrame) -> DataFrame:
    """Return a single row with the reject count across all dates."""
    return quarantine.agg(F.count("*").alias("total_rejects"))


def error_type_totals(quarantine: DataFrame) -> DataFrame:
    """Return one row per error counter with its total across all dates, including zero totals."""
    return quarantine.agg(*_build_error_counters()).unpivot(
        [], None, "error_type", "error_count"
    )


def reason_breakdown(quarantine: DataFrame) -> DataFrame:
    """Count rejects by field and exact message, and how many of them have no other error.

    There are few distinct error strings, so rows are aggregated before the strings are parsed.
    (With an inner explode, Spark would infer a filter that parses every row before the aggregation.)
    """
    counts = quarantine.groupBy("validation_errors", "ingestion_date").agg(
        F.count("*").alias("n")
    )
    raw_reasons = F.array_remove(
        F.split("validation_errors", gate.REASON_SEPARATOR), ""
    )
    return (
        counts.withColumn(
            "reasons", F.array_distinct(F.transform(raw_reasons, _parse_error_reason))
        )
        .select("*", F.inline_outer("reasons"))
        .filter(F.col("field").isNotNull())
        .groupBy("field", "message")
        .agg(
            F.sum("n").alias("row_count"),
            sum_or_zero(F.when(F.size("reasons") == 1, F.col("n"))).alias("sole_count"),
            F.min("ingestion_date").alias("first_date"),
            F.max("ingestion_date").alias("last_date"),
        )
    )


def _parse_error_reason(reason: Column) -> Column:
    parts = F.split(reason, gate.FIELD_SEPARATOR, 2)
    field = F.when(F.size(parts) == 2, parts[0]).otherwise("")
    return F.struct(field.alias("field"), F.element_at(parts, -1).alias("message"))


def profile_feed(raw: DataFrame) -> DataFrame:
    """Profile each raw field: missing, distinct and padded value counts, max length and mode."""
    unpivoted = raw.unpivot([], list(FIELDS), "field", "cell")
    value_counts = unpivoted.groupBy("field", "cell").agg(F.count("*").alias("n"))
    all_fields = raw.sparkSession.range(1).select(
        F.explode(F.lit(list(FIELDS))).alias("field")
    )
    cell, n = F.col("cell"), F.col("n")
    return (
        value_counts.unionByName(all_fields, allowMissingColumns=True)
        .withColumn("cell", null_if_missing(cell))
        .groupBy("field")
        .agg(
            sum_or_zero(n).alias("row_count"),
            sum_or_zero(F.when(cell.isNull(), n)).alias("missing_count"),
            F.count(cell).alias("distinct_count"),
            sum_or_zero(F.when(strip(cell) != cell, n)).alias("padded_count"),
            F.max(F.length(cell)).cast("long").alias("max_length"),
            argmax_label(cell, F.when(cell.isNotNull(), n).otherwise(0)).alias(
                "top_value"
            ),
        )
    )


def find_duplicate_loads(raw: DataFrame) -> DataFrame:
    """Find loads with the same rows as an earlier load, in any order, and identify the original.

    A load's fingerprint is two salted sums of 64-bit row hashes, 128 bits in total. Sums ignore
    order, count duplicates and aggregate in parallel, so no load is ever collected into one task.
    """
    # Spark's hash skips nulls, so include a null flag for each field.
    hash_inputs = [*FIELDS, *[F.isnull(name) for name in FIELDS]]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(salt), *hash_inputs).cast("decimal(28,0)"))
        for salt in (1, 2)
    ]
    loads = materialize(
        raw.groupBy("load_id").agg(
            F.min("ingested_at").alias("loaded_at"),
            F.count("*").alias("line_count"),
            F.array(*hash_sums).alias("fingerprint"),
        )
    )
    content_key = ["line_count", "fingerprint"]
    earliest_load_id = F.min(F.struct("loaded_at", "load_id"))["load_id"]
    originals = loads.groupBy(*content_key).agg(
        earliest_load_id.alias("original_load_id")
    )
    return (
        join_null_safe(loads, originals, content_key)
        .filter(~F.col("load_id").eqNullSafe(F.col("original_load_id")))
        .select("load_id", "original_load_id", "line_count")
    )
