"""Spark catalog tables and views for the lake. All tables are external, so DDL never deletes data."""

import hashlib
import re
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources.dated_store import DATE_COLUMN, DatePartitionedStore
from forecourt.sources.versioned_table import VersionedTable

SILVER_TABLE = "silver"
QUARANTINE_TABLE = "quarantine_records"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_partition_spec(column: str, value: str) -> str:
    return f"PARTITION ({column} = {_quote_literal(value)})"


class Catalog:
    """A single catalog database, created lazily when its first table or view is registered."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"{database!r} is not a plain database name")
        self.spark = spark
        self.database = database
        self._location = location

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.database}.{name}"

    def has(self, name: str) -> bool:
        """Return whether a table or view exists."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read a table or view as a DataFrame."""
        return self.spark.table(self.qualified(name))

    def sql(
        self, statement: str, parameters: dict[str, Any] | None = None
    ) -> DataFrame:
        """Run a SQL statement in this database, binding ``parameters`` to its ``:name`` markers."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(statement, args=parameters)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def define_view(self, name: str, query: str) -> None:
        """Create a view, or alter an existing one in place so that its name always resolves."""
        self._create_database()
        command = "ALTER" if self.has(name) else "CREATE"
        self.spark.sql(f"{command} VIEW {self.qualified(name)} AS\n{query}")

    def declare(self, name: str, store: DatePartitionedStore) -> None:
        """Create an external table over a store, if absent, and register all its date partitions."""
        store.folder.make()
        self._create_table(name, store.schema, DATE_COLUMN, store.folder.location)
        self.add_dates(name, store.dates())

    def add_dates(self, name: str, dates: Iterable[str]) -> None:
        """Register date partitions so that readers see new partitions and new files in old ones."""
        if specs := " ".join(
            _format_partition_spec(DATE_COLUMN, date) for date in dates
        ):
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {specs}"
            )

    def drop_dates(self, name: str, dates: Iterable[str]) -> None:
        """Drop date partitions from a registered table."""
        if specs := ", ".join(
            _format_partition_spec(DATE_COLUMN, date) for date in dates
        ):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS {specs}")

    def switch(self, name: str, table: VersionedTable) -> None:
        """Atomically point the view ``name`` at the latest version of a table.

        The catalog cannot update multiple partition locations atomically, so the version is first
        registered as its own partitioned table and the view that aliases it is altered last.
        """
        version, folder = table.current(), table.folder
        digest = hashlib.sha256(
            f"{folder.location} {version.partitions}".encode()
        ).hexdigest()
        versioned_name = f"{name}_v{version.number}_{digest[:8]}"
        folder.make()
        self._create_table(
            versioned_name, table.schema, table.partition_by, folder.location
        )
        specs = " ".join(
            f"{_format_partition_spec(table.partition_by, value)} LOCATION {_quote_literal(folder.path(partition_path))}"
            for value, partition_path in version.partitions.items()
        )
        if specs:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(versioned_name)} ADD IF NOT EXISTS {specs}"
            )
        select_list = ", ".join(table.schema.names)
        self.define_view(
            name, f"SELECT {select_list} FROM {self.qualified(versioned_name)}"
        )
        self._forget_versions(name, before=version.number - 1)

    def _forget_versions(self, name: str, before: int) -> None:
        tables = self.spark.sql(
            f"SHOW TABLES IN {self.database} LIKE '{name}_v*'"
        ).collect()
        for table in tables:
            match = re.fullmatch(rf"{name}_v(\d+)_[0-9a-f]{{8}}", table.tableName)
            if match and int(match[1]) < before:
                self.spark.sql(
                    f"DROP TABLE IF EXISTS {self.qualified(table.tableName)}"
                )

    def _create_database(self) -> None:
        location_clause = (
            f"LOCATION {_quote_literal(self._location)}" if self._location else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} {location_clause}"
        )

    def _create_table(
        self, name: str, schema: StructType, partition_col: str, location: str
    ) -> None:
        self._create_database()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({partition_col}) LOCATION {_quote_literal(location)}"
        )
