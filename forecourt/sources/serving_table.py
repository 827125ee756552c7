"""The serving table: one row per brand and month, partitioned by year and sorted by brand.

Most updates affect recent months and so rewrite a single partition. Lookups use Parquet
statistics to skip other brands.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.figures import SERVING_PRECEDENCE, deduplicate_by_precedence
from forecourt.operators.joins import join_null_safe, split_by_bloom_filter
from forecourt.runtime.frames import union_by_name
from forecourt.runtime.scratch import materialize, temporary_scratch
from forecourt.schemas import LONG, SERVING, SERVING_KEY, TIME, columns
from forecourt.sources.versioned_table import VersionedTable

_STORAGE_SCHEMA = StructType([*SERVING, *columns(ingested_at=TIME, year=LONG)])


class ServingTable:
    """Keyed storage for the output of ``figures.to_serving_schema``. Writes are atomic."""

    def __init__(self, spark: SparkSession, location: str):
        self.versions = VersionedTable(
            spark, location, _STORAGE_SCHEMA, "year", SERVING_KEY
        )

    def read(self, brands: Sequence[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given brands."""
        df = self.versions.read().select(*SERVING.names)
        return (
            df
            if brands is None
            else df.filter(F.col("manufacturer").isin(list(brands)))
        )

    def restore(self, df: DataFrame) -> None:
        """Overwrite the table with rows that have unique keys. Later upserts take precedence."""
        self.versions.replace(
            _add_year_column(df.withColumn("ingested_at", F.lit(None).cast(TIME)))
        )

    def put(self, updates_df: DataFrame) -> None:
        """Upsert the latest row for each key in ``updates_df``, leaving other keys unchanged.

        Intended for large inputs: it reads the input once and rewrites every partition.
        """
        base = self.versions.current()
        existing_df = (
            self.versions.read(version=base)
            .drop("year")
            .withColumn("is_new", F.lit(False))
        )
        combined_df = existing_df.unionByName(
            updates_df.withColumn("is_new", F.lit(True))
        )
        deduplicated_df = deduplicate_by_precedence(
            combined_df, SERVING_KEY, ("is_new", *SERVING_PRECEDENCE)
        )
        self.versions.replace(_add_year_column(deduplicated_df), base=base)

    def put_if_newer(self, updates_df: DataFrame) -> None:
        """Upsert like :meth:`put`, but keep newer stored rows and rewrite only the affected years.

        This makes late, duplicate and out-of-order batches safe.
        """
        self.versions.merge(
            _add_year_column(updates_df),
            lambda existing_df, new_df: _get_latest_records(
                existing_df.unionByName(new_df)
            ),
        )

    def withdraw(self, invalid_df: DataFrame, remaining_df: DataFrame) -> None:
        """Replace each invalid row with its key's latest remaining row, or delete it if none."""
        match_columns = [*SERVING_KEY, *SERVING_PRECEDENCE]

        def apply_retractions(
            existing_df: DataFrame, retracted_df: DataFrame
        ) -> DataFrame:
            maybe_matched_df, unmatched_df = split_by_bloom_filter(
                existing_df, retracted_df, SERVING_KEY
            )
            flagged_df = retracted_df.select(
                *match_columns, F.lit(True).alias("is_wrong")
            )
            joined_df = materialize(
                join_null_safe(
                    maybe_matched_df, flagged_df.hint("merge"), match_columns
                )
            )
            keys_df = joined_df.filter("is_wrong").select(*SERVING_KEY)
            candidates_df, _ = split_by_bloom_filter(remaining_df, keys_df, SERVING_KEY)
            replacements_df = join_null_safe(
                _get_latest_records(candidates_df),
                keys_df.hint("merge"),
                SERVING_KEY,
                "left_semi",
            )
            return union_by_name(
                [
                    unmatched_df,
                    joined_df.filter("is_wrong IS NULL").drop("is_wrong"),
                    replacements_df,
                ]
            )

        with temporary_scratch():
            self.versions.merge(
                _add_year_column(invalid_df.distinct()), apply_retractions
            )


def _get_latest_records(df: DataFrame) -> DataFrame:
    return _add_year_column(
        deduplicate_by_precedence(df, SERVING_KEY, SERVING_PRECEDENCE)
    )


def _add_year_column(df: DataFrame) -> DataFrame:
    """Add ``year``, parsed from the leading integer of ``year_month`` and defaulting to 0."""
    year = F.regexp_extract("year_month", r"^-?\d+", 0).try_cast("long")
    return df.withColumn("year", F.coalesce(year, F.lit(0)))
