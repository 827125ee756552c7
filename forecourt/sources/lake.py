"""Table locations and accessors for a data lake."""

from functools import cached_property

from pyspark.sql import SparkSession

from forecourt import schemas
from forecourt.sources.catalog import Catalog
from forecourt.sources.dated_store import DatePartitionedStore
from forecourt.sources.run_log import RunLog
from forecourt.sources.serving_table import ServingTable
from forecourt.sources.versioned_table import VersionedTable

DEFAULT_DATABASE = "forecourt"


class Lake:
    """The tables of a data lake, each stored at ``<root>/<table name>``.

    A keyword argument such as ``bronze="hdfs://..."`` overrides a table's location. ``root`` is
    optional if every table the job uses has an explicit location.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        database: str = DEFAULT_DATABASE,
        **locations: str | None,
    ):
        self.spark = spark
        self._root = root
        self._locations = locations
        self.catalog = Catalog(
            spark, database, self.location("catalog") if root else None
        )

    def location(self, name: str) -> str:
        """Return the storage location of a table."""
        if location := self._locations.get(name):
            return location
        if not self._root:
            raise ValueError(
                f"neither the lake's root nor its {name} location was given"
            )
        return f"{self._root.rstrip('/')}/{name}"

    @cached_property
    def bronze(self) -> DatePartitionedStore:
        """All accepted rows, partitioned by ingestion date."""
        return DatePartitionedStore(self.spark, self.location("bronze"), schemas.BRONZE)

    @cached_property
    def quarantine(self) -> DatePartitionedStore:
        """All rejected rows, partitioned by ingestion date."""
        return DatePartitionedStore(
            self.spark, self.location("quarantine"), schemas.QUARANTINE
        )

    @cached_property
    def silver(self) -> VersionedTable:
        """Published rows, partitioned by sale year and sorted by brand for data skipping."""
        return VersionedTable(
            self.spark, self.location("silver"), schemas.SILVER, "year", ["make"]
        )

    @cached_property
    def serving(self) -> ServingTable:
        """The latest sales record for each brand and month."""
        return ServingTable(self.spark, self.location("serving"))

    @cached_property
    def brand_years(self) -> VersionedTable:
        """Materialized gold metrics per brand and year, for lakes too large to aggregate on read."""
        return VersionedTable(
            self.spark, self.location("brand_years"), schemas.BRAND_YEARS, "year"
        )

    @cached_property
    def daily_units(self) -> VersionedTable:
        """Incremental units per brand and year, partitioned by ingestion date."""
        location = self.location("daily_units")
        return VersionedTable(
            self.spark, location, schemas.DAILY_UNITS, "ingestion_date"
        )

    @cached_property
    def claimed_files(self) -> VersionedTable:
        """The mapping from each landed file to the cycle that claimed it."""
        location = self.location("claimed_files")
        return VersionedTable(self.spark, location, schemas.CLAIMED_FILES, "cycle")

    @cached_property
    def publish_runs(self) -> RunLog:
        """The run log of the publish job."""
        return RunLog(self.spark, self.silver.folder.path("runs"))
