"""Partitioned Parquet tables with atomic, versioned writes.

Spark's built-in overwrite deletes before it writes and cannot read the table it is replacing.
Here, each write goes to a new directory, and a small numbered manifest then maps each partition
to its directory. Files are immutable, so a running query keeps the version it started with.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.runtime.folder import Folder, escape_glob, generate_unique_name
from forecourt.runtime.frames import create_empty_df
from forecourt.runtime.scratch import cached
from forecourt.runtime.session import limit_listing_parallelism, override_conf

_VERSIONS_DIR = "_versions"
# Rows take about 15 times their Parquet size in a sort, so use small splits to avoid spilling.
_SORT_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits first. No part of the failed write becomes visible."""


@dataclass(frozen=True)
class Version:
    """A table version: the directory of each partition and the writers' progress markers."""

    number: int = 0
    partitions: dict[str, str] = field(default_factory=dict)
    marks: dict = field(default_factory=dict)


class VersionedTable:
    """A table partitioned by a single integer or date-key column and sorted within each file."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: str,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.schema = schema
        self.partition_by = partition_by
        self.sort_by = sort_by

    def current(self) -> Version:
        """Return the latest version, or an empty version 0 if the table was never written."""
        manifest_names = self.folder.names(_VERSIONS_DIR)
        return self._version(manifest_names[-1]) if manifest_names else Version()

    def read(
        self, partitions: Iterable | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read some or all partitions, from the latest version by default."""
        partition_dirs = (version or self.current()).partitions
        selected_partitions = (
            partition_dirs
            if partitions is None
            else partition_dirs.keys() & map(str, partitions)
        )
        if not selected_partitions:
            return create_empty_df(self.spark, self.schema)
        paths = [
            escape_glob(self.folder.path(partition_dirs[value]))
            for value in sorted(selected_partitions)
        ]
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path()
        )
        with limit_listing_parallelism(self.spark):
            return reader.parquet(*paths).select(*self.schema.names)

    def replace(
        self,
        df: DataFrame,
        marks: dict | None = None,
        base: Version | None = None,
        partitions: Iterable | None = None,
        rebalance: bool = True,
    ) -> Version:
        """Overwrite the table or the given ``partitions``, setting ``marks`` in the same commit.

        ``base`` is the version that ``df`` was derived from, and must still be the latest.
        Disabling ``rebalance`` skips the shuffle, so each task writes one file per partition in
        its input. This suits copying stored rows into a small number of partitions.
        """
        base = base or self.current()
        version_number = base.number + 1
        write_dir = "write=" + generate_unique_name(f"v{version_number}")
        df = df.select(*self.schema.names)
        if rebalance:
            df = df.hint("rebalance", self.partition_by)
        sorted_df = df.sortWithinPartitions(self.partition_by, *self.sort_by)
        with override_conf(self.spark, {} if rebalance else _SORT_SPLIT_CONF):
            sorted_df.write.partitionBy(self.partition_by).parquet(
                self.folder.path(write_dir)
            )
        replaced_partitions = (
            base.partitions if partitions is None else set(map(str, partitions))
        )
        unchanged_partitions = {
            value: path
            for value, path in base.partitions.items()
            if value not in replaced_partitions
        }
        new_partitions = {
            name.partition("=")[2]: f"{write_dir}/{name}"
            for name in self.folder.names(write_dir)
        }
        version = Version(
            version_number,
            unchanged_partitions | new_partitions,
            base.marks | (marks or {}),
        )
        try:
            self.folder.publish_json(
                f"{_VERSIONS_DIR}/{version_number:012d}", asdict(version)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.folder.location} changed during this write"
            ) from error
        return version

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        marks: dict | None = None,
        base: Version | None = None,
        rebalance: bool = True,
    ) -> Version:
        """Rewrite the partitions in ``changes_df`` as ``merge_fn(existing_df, changes_df)``.

        Other partitions are neither read nor written.
        """
        base = base or self.current()
        with cached(changes_df):
            affected_partitions = [
                value
                for (value,) in changes_df.select(self.partition_by)
                .distinct()
                .collect()
            ]
            merged_df = merge_fn(self.read(affected_partitions, base), changes_df)
            return self.replace(merged_df, marks, base, affected_partitions, rebalance)

    def unused_locations(self, keep_versions: int = 2) -> list[str]:
        """Return partition directories used only by versions before the last ``keep_versions``."""
        if keep_versions < 1:
            raise ValueError("the latest version must be kept")
        versions = [self._version(name) for name in self.folder.names(_VERSIONS_DIR)]
        dirs_per_version = [set(version.partitions.values()) for version in versions]
        unused_dirs = (
            set()
            .union(*dirs_per_version[:-keep_versions])
            .difference(*dirs_per_version[-keep_versions:])
        )
        return sorted(self.folder.path(partition_dir) for partition_dir in unused_dirs)

    def _version(self, manifest_name: str) -> Version:
        return Version(**self.folder.read_json(f"{_VERSIONS_DIR}/{manifest_name}"))
