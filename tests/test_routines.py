"""Tests for the lake's processing cycle and load rollback. Bad rows are synthetic."""

from pathlib import PurePath

import pytest

from forecourt import schemas
from forecourt.operators.joins import BLOOM_FILTER_WORDS, split_by_bloom_filter
from forecourt.queries.publishing import load_rollback
from tests.support import at, feed, rows, table


def loads(spark, *load_ids):
    return table(
        spark,
        schemas.columns(load_id=schemas.LONG),
        [(load_id,) for load_id in load_ids],
    )


def test_rollback_report_reads_one_version_of_each_silver_partition(spark, data_dir):
    report_df = load_rollback(spark, f"{data_dir}/sf0.001")
    partition_dirs = {
        PurePath(file).parent for file in report_df.inputFiles() if "/silver/" in file
    }
    assert (
        len(partition_dirs)
        == len({partition_dir.name for partition_dir in partition_dirs})
        > 0
    )
    assert not report_df.isEmpty()


@pytest.mark.parametrize("words", [1, BLOOM_FILTER_WORDS])
def test_bloom_filter_split_loses_no_rows_at_any_fill_ratio(spark, words):
    ids = [None, *range(500)]
    keys_df = loads(spark, *ids[:40], 3)
    candidates, non_matches = map(
        rows, split_by_bloom_filter(loads(spark, *ids, 3), keys_df, ["load_id"], words)
    )
    assert set(rows(keys_df)) <= set(candidates) and not set(candidates) & set(
        non_matches
    )
    assert non_matches and len(candidates) + len(non_matches) == len(ids) + 1
