"""Bronze and quarantine storage: plain Parquet files partitioned by ingestion date.

Any engine can read the partitions. A plain Spark append would duplicate rows when an interrupted
job is retried, so each change is staged, recorded under its name, and then moved into place.
A recorded change is always completed, and each name is recorded only once.

A change that replaces files swaps their whole partition directory. An external reader may miss
that partition briefly, or after a crash until the store is next opened, but never sees duplicates.
"""

import hashlib
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.runtime.folder import Folder, ManagedFolder, escape_glob
from forecourt.runtime.frames import create_empty_df
from forecourt.runtime.session import limit_listing_parallelism

DATE_COLUMN = "ingestion_date"
_DATE_PREFIX = f"{DATE_COLUMN}="
_FILE_TIMESTAMP_PATTERN = r"_(\d{8}_\d{6})\.parquet$"
_FILE_TAG_PATTERN = r"\.tag(-?\d+)\.parquet$"
_WRITE_ID_PATTERN = r"part-\d+-[0-9a-f-]{36}[^/]*$"
_STAGED = "_staged"
_PENDING = "_pending"
_APPLIED = "_applied"
_RETIRED = "_retired"
_PARALLEL_MOVES = 8


@dataclass
class FileChangeSet:
    """Files added to and removed from a store in a single commit.

    ``added`` maps staged files to their final paths and ``retired`` lists the files they replace,
    all relative to the store. ``note`` holds any metadata the job needs after a restart.
    """

    name: str
    added: dict[str, str] = field(default_factory=dict)
    retired: list[str] = field(default_factory=list)
    note: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", self.name):
            raise ValueError(
                f"name a run with letters, digits, '-' and '_', not {self.name!r}"
            )


def format_date_partition(date: str) -> str:
    """Return the partition directory name for a date."""
    return _DATE_PREFIX + date


def parse_partition_date(file: str) -> str:
    """Extract the ingestion date from a store-relative file path."""
    return file.partition("/")[0].removeprefix(_DATE_PREFIX)


def add_file_tag(file: str, tag: int) -> str:
    """Embed a tag in a file name so that :meth:`DatePartitionedStore.listing` reports it."""
    return f"{file.removesuffix('.parquet')}.tag{tag}.parquet"


def compute_files_digest(df: DataFrame) -> str | None:
    """Hash the input file paths without running a Spark job. Equal digests imply equal rows.

    Files written by the store are immutable and have a write ID in their name. External writers
    may overwrite a file in place, so the result is None if any input file lacks a write ID.
    """
    files = sorted(df.inputFiles())
    if not all(re.search(_WRITE_ID_PATTERN, file) for file in files):
        return None
    return hashlib.sha256("\n".join(files).encode()).hexdigest()


def relative_file_path_col() -> Column:
    """Return each row's store-relative file path, undoing Spark's URL encoding where needed."""
    encoded_path = F.substring_index("_metadata.file_path", "/", -2)
    decoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.when(encoded_path.contains("%"), decoded_path).otherwise(encoded_path)


def partition_date_col() -> Column:
    """Extract the ingestion date from the file path, for scans without partition discovery."""
    partition_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    return F.substring_index(partition_dir, "=", -1)


def ingested_at_col() -> Column:
    """Return ``ingested_at``, with fallbacks for externally written files that lack it.

    Falls back to the timestamp suffix of a file name such as ``sales_20240301_120000.parquet``,
    then to midnight on the ingestion date.
    """
    file_ts = F.regexp_extract("_metadata.file_name", _FILE_TIMESTAMP_PATTERN, 1)
    formatted_ts = F.regexp_replace(
        file_ts, "(....)(..)(..)_(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    midnight = F.to_timestamp_ntz(DATE_COLUMN, F.lit("yyyyMMdd"))
    return F.coalesce("ingested_at", formatted_ts.try_cast("timestamp_ntz"), midnight)


class DatePartitionedStore:
    """A Parquet store partitioned by ingestion date that applies each named change exactly once."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, location)
        self._own_staging: dict[str, ManagedFolder] = {}

    def dates(self) -> list[str]:
        """Return the partition dates in ascending order."""
        self._complete_pending()
        names = self.folder.names()
        return [
            name.removeprefix(_DATE_PREFIX)
            for name in names
            if name.startswith(_DATE_PREFIX)
        ]

    def listing(self, before: str | None = None) -> DataFrame:
        """List each data ``file`` with its date, ``size`` and ``tag``, optionally before a date.

        Spark lists the partitions in parallel without opening any files. A tag is a hash of the
        file's name and size. A compacted file inherits the XOR of the tags it replaces, so a
        partition's XOR changes only when its rows do.
        """
        partition_dirs = [
            format_date_partition(date)
            for date in self.dates()
            if before is None or date < before
        ]
        with limit_listing_parallelism(self.spark):
            files_df = self.spark.read.format("binaryFile").load(
                self._paths(partition_dirs)
            )
        inherited_tag = F.regexp_extract("path", _FILE_TAG_PATTERN, 1).try_cast("long")
        return files_df.select(
            partition_date_col().alias(DATE_COLUMN),
            relative_file_path_col().alias("file"),
            F.col("length").alias("size"),
            F.coalesce(
                inherited_tag, F.xxhash64(relative_file_path_col(), "length")
            ).alias("tag"),
        )

    def read(self) -> DataFrame:
        """Read all rows as of this call. Raises if the location does not exist."""
        return self.scan().drop("file")

    def scan(self, relative_paths: Iterable[str] = ("",)) -> DataFrame:
        """Read the given files or partitions, adding each row's source ``file``."""
        self._complete_pending()
        if not (paths := self._paths(relative_paths)):
            return create_empty_df(self.spark, self.schema).withColumn(
                "file", F.lit("")
            )
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path()
        )
        with limit_listing_parallelism(self.spark):
            df = reader.parquet(*paths)
        enriched_df = df.withColumns(
            {"ingested_at": ingested_at_col(), "file": relative_file_path_col()}
        )
        return enriched_df.select(*self.schema.names, "file")

    def append(self, name: str, df: DataFrame) -> FileChangeSet:
        """Append rows idempotently and return the new or existing change with this name."""
        return self.find(name) or self.commit(self.stage(name, df))

    def stage(self, name: str, df: DataFrame, rebalance: bool = True) -> FileChangeSet:
        """Write rows to a staging directory hidden from readers. Empty input writes no data files.

        Rebalancing writes one file for a small partition and splits a large one across tasks.
        """
        change = FileChangeSet(name)
        staging = self._own_staging[name] = ManagedFolder(
            self.spark, self.folder.path(_STAGED), "try"
        )
        df = df.select(
            *[column for column in self.schema.names if column in df.columns]
        )
        if rebalance:
            df = df.hint("rebalance", DATE_COLUMN)
        df.write.partitionBy(DATE_COLUMN).parquet(staging.location)
        for partition_dir in staging.names():
            for part_file in staging.names(partition_dir):
                staged_path = f"{_STAGED}/{staging.name}/{partition_dir}/{part_file}"
                change.added[staged_path] = f"{partition_dir}/{name}.{part_file}"
        return change

    def commit(self, change: FileChangeSet) -> FileChangeSet:
        """Record a staged change and apply it. Once recorded, it cannot be rolled back.

        If a change with the same name was recorded in the meantime, return that one instead.
        """
        committed = self.find(change.name)
        if committed is None:
            self.folder.publish_json(f"{_PENDING}/{change.name}", asdict(change))
            committed = self.find(change.name)
        if staging := self._own_staging.pop(change.name, None):
            staging.remove(staging.location)
        return committed

    def find(self, name: str) -> FileChangeSet | None:
        """Complete any pending changes, then return the change with this name, if any."""
        self._complete_pending()
        record_path = f"{_APPLIED}/{FileChangeSet(name).name}"
        return (
            FileChangeSet(**self.folder.read_json(record_path))
            if self.folder.exists(record_path)
            else None
        )

    def change_names(self) -> list[str]:
        """Return the sorted names of all applied changes."""
        self._complete_pending()
        return self.folder.names(_APPLIED)

    def retired_location(self, name: str) -> str:
        """Return the directory holding the files that a change replaced."""
        return self.folder.path(f"{_RETIRED}/{name}")

    def retired_locations(self) -> list[str]:
        """Return all directories of replaced files, which readers no longer need."""
        return [self.retired_location(name) for name in self.folder.names(_RETIRED)]

    def _paths(self, relative_paths: Iterable[str]) -> list[str]:
        return [escape_glob(self.folder.path(path)) for path in relative_paths]

    def _complete_pending(self) -> None:
        for name in self.folder.names(_PENDING):
            if not self.folder.exists(f"{_APPLIED}/{name}"):
                self._carry_out(
                    FileChangeSet(**self.folder.read_json(f"{_PENDING}/{name}"))
                )

    def _carry_out(self, change: FileChangeSet) -> None:
        rewritten_dates = set(map(parse_partition_date, change.retired))
        appended_files = {
            src: dst
            for src, dst in change.added.items()
            if parse_partition_date(dst) not in rewritten_dates
        }
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    self.folder.move, appended_files.keys(), appended_files.values()
                )
            )
            list(
                pool.map(
                    partial(self._swap, change, set(change.retired)), rewritten_dates
                )
            )
        self.folder.move(f"{_PENDING}/{change.name}", f"{_APPLIED}/{change.name}")

    def _swap(self, change: FileChangeSet, retired_paths: set[str], date: str) -> None:
        """Retire a partition directory and swap in one with its new and retained files."""
        move = self.folder.move
        live_dir = format_date_partition(date)
        retired_dir, staged_dir = (
            f"{prefix}/{change.name}/{live_dir}" for prefix in (_RETIRED, _STAGED)
        )
        if self.folder.exists(live_dir) and not self.folder.exists(retired_dir):
            for staged_path, final_path in change.added.items():
                if parse_partition_date(final_path) == date:
                    move(staged_path, f"{_STAGED}/{change.name}/{final_path}")
            move(live_dir, retired_dir)
        if live_dir in retired_paths:
            return
        for name in self.folder.names(retired_dir):
            if f"{live_dir}/{name}" not in retired_paths:
                move(f"{retired_dir}/{name}", f"{staged_dir}/{name}")
        if self.folder.exists(staged_dir):
            move(staged_dir, live_dir)
        # A load may have recreated the partition directory in the meantime.
        for name in self.folder.names(staged_dir):
            move(f"{staged_dir}/{name}", f"{live_dir}/{name}")


def commit_to_both_stores(
    name: str,
    first_store: DatePartitionedStore,
    second_store: DatePartitionedStore,
    stage_changes: Callable[[], tuple[FileChangeSet, FileChangeSet]],
) -> tuple[FileChangeSet, FileChangeSet]:
    """Commit a change to each of two stores as one job and return both changes.

    Both are staged before either is committed, and the first store's commit record embeds the
    second change. A job interrupted between the commits therefore resumes from its staged files,
    even if its input has since changed.
    """
    first_change = first_store.find(name)
    if first_change is None:
        first_change, second_change = stage_changes()
        first_change.note["followed_by"] = asdict(second_change)
        first_change = first_store.commit(first_change)
    return first_change, second_store.commit(
        FileChangeSet(**first_change.note["followed_by"])
    )
