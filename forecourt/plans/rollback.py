"""Roll back bad loads that have already been published."""

from contextlib import nullcontext
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from forecourt.operators.figures import to_serving_schema
from forecourt.runtime.scratch import materialize, temporary_scratch
from forecourt.sources.catalog import SILVER_TABLE
from forecourt.sources.dated_store import parse_partition_date
from forecourt.sources.lake import Lake
from forecourt.sources.lease import exclusive
from forecourt.sources.stream_readers import next_rewrite, readers


@dataclass(frozen=True)
class RollbackReport:
    """The number of rows deleted from bronze, their partition dates and, if requested, the ``rows``."""

    withdrawn: int
    dates: list[str]
    rows: DataFrame | None = field(default=None, compare=False, repr=False)


def roll_back_loads(
    lake: Lake, loads: DataFrame, keep_rows: bool = False
) -> RollbackReport:
    """Revert bronze, silver and serving as if the given ``load_id`` values had never been ingested.

    Only the affected bronze files and year partitions are rewritten. Bronze is updated last, so a
    retry after an interruption finds the same rows and completes the rollback. The call is idempotent.

    With ``keep_rows``, the report includes the deleted rows, which saves the caller another table
    scan. They remain readable until the caller's own ``temporary_scratch()`` exits.
    """
    bronze = lake.bronze
    scratch = nullcontext() if keep_rows else temporary_scratch()
    with scratch, exclusive(lake.silver.folder), exclusive(bronze.folder):
        load_ids = materialize(loads.select("load_id").distinct())

        def exclude_loads(df: DataFrame) -> DataFrame:
            return df.join(load_ids, "load_id", "left_anti")

        bronze_rows = bronze.scan()
        to_delete = materialize(bronze_rows.join(load_ids, "load_id", "left_semi"))
        report_rows = to_delete.select(*bronze.schema.names) if keep_rows else None
        counts_by_file = dict(to_delete.groupBy("file").count().collect())
        if not counts_by_file:
            return RollbackReport(0, [], report_rows)
        for reader in readers(bronze).values():
            if not reader.awaits(to_delete, may_repeat=False).isEmpty():
                raise RuntimeError(
                    f"let the stream of {reader.checkpoint} catch up first"
                )

        lake.serving.withdraw(
            to_serving_schema(to_delete), to_serving_schema(exclude_loads(bronze_rows))
        )
        lake.silver.merge(
            to_delete.select("year"), lambda df, _: exclude_loads(df), rebalance=False
        )
        lake.catalog.switch(SILVER_TABLE, lake.silver)
        change = bronze.stage(
            next_rewrite(bronze), exclude_loads(bronze.scan(counts_by_file))
        )
        change.retired = list(counts_by_file)
        bronze.commit(change)
        return RollbackReport(
            sum(counts_by_file.values()),
            sorted(set(map(parse_partition_date, counts_by_file))),
            report_rows,
        )
