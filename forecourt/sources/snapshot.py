"""Lake snapshots: tables exported to a single directory, each as ``<name>.parquet``.

Reports can read a snapshot directly. Jobs that write run in a sandbox, a new lake on shared
scratch storage into which the snapshot's tables are restored unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.runtime.scratch import create_scratch_folder, register_scratch_cleanup
from forecourt.runtime.session import run_concurrently
from forecourt.sources import landing
from forecourt.sources.catalog import SILVER_TABLE
from forecourt.sources.lake import Lake


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to the exported tables in a directory."""

    spark: SparkSession
    location: str

    def landed_files(self) -> DataFrame:
        """Read the CSV files awaiting validation, one file per row."""
        return self._read("landed_files", schemas.LANDED_FILES)

    def feed(self) -> DataFrame:
        """Read the loads awaiting validation that are already parsed into string fields."""
        return self._read("feed_rows", schemas.FEED)

    def audited_loads(self) -> DataFrame:
        """Read additional pending loads, one per row, most with an auditor's ``verdict``."""
        return self._read("audited_loads", schemas.AUDITED_LOADS)

    def audited_feed(self) -> DataFrame:
        """Explode the audited loads into one row per line, in the format of :meth:`feed`."""
        lines_df = self.audited_loads().select(
            "*", F.posexplode("lines").alias("place", "line")
        )
        line_no = (F.col("place") + 1).cast("long").alias("line_no")
        return lines_df.select("load_id", line_no, "ingested_at", "line.*")

    def bronze(self) -> DataFrame:
        """Read the accepted rows, which are also the silver rows once published."""
        return self._read("bronze_rows", schemas.SALES)

    def quarantine(self) -> DataFrame:
        """Read the rejected rows."""
        return self._read("quarantine_rows", schemas.REJECTS)

    def serving(self) -> DataFrame:
        """Read the serving table."""
        return self._read("serving_rows", schemas.SERVING)

    def lookup_requests(self) -> DataFrame:
        """Read the lookup service's request log."""
        return self._read("lookup_requests", schemas.LOOKUP_REQUESTS)

    def publish_runs(self) -> DataFrame:
        """Read the publish job's run log."""
        return self._read("publish_runs", schemas.PUBLISH_RUNS)

    def featured_brands(self) -> DataFrame:
        """Read the brands featured on the overview page."""
        return self._read("featured_brands", schemas.BRAND_LIST)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.location}/{name}.parquet")


class Sandbox(Lake):
    """A new lake with its own database, seeded with the given tables. Other tables start empty.

    Create it inside ``temporary_scratch()`` to clean up its files and database on exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        *,
        landed: DataFrame | None = None,
        bronze: DataFrame | None = None,
        quarantine: DataFrame | None = None,
        silver: DataFrame | None = None,
        serving: DataFrame | None = None,
    ):
        self.folder = create_scratch_folder(spark, "sandbox")
        super().__init__(spark, self.folder.location, self.folder.name)
        register_scratch_cleanup(
            lambda: spark.sql(f"DROP DATABASE IF EXISTS {self.folder.name} CASCADE")
        )
        self.landing = self.location("landing")
        restore_tasks = [
            (landed, lambda: landing.unpack_archive(landed, self.landing)),
            (bronze, lambda: self.bronze.append("restore", bronze)),
            (quarantine, lambda: self.quarantine.append("restore", quarantine)),
            (silver, lambda: self._restore_silver(silver)),
            (serving, lambda: self.serving.restore(serving)),
        ]
        run_concurrently(
            spark, *[restore for df, restore in restore_tasks if df is not None]
        )

    def _restore_silver(self, df: DataFrame) -> None:
        self.silver.replace(df.withColumn("load_id", F.lit(None).cast(schemas.LONG)))
        self.catalog.switch(SILVER_TABLE, self.silver)
