"""Test the audits of accepted rows and publish runs against hand-computed results."""

import pytest

from forecourt import schemas
from forecourt.operators import audits, quality, runs
from forecourt.queries.health import FIGURE_REVISION_HISTORY_SQL
from forecourt.runtime.frames import union_by_name
from forecourt.sources.snapshot import Snapshot
from tests import odd_snapshot
from tests.support import assert_matches_sql, at, feed, rows, make_sales_df, table


@pytest.mark.parametrize("max_loads_per_task", [1, 100])
def test_revision_history_skips_unchanged_values_within_and_across_hours(
    spark, max_loads_per_task
):
    loads = [
        (5, 0),
        (5, 0.5),
        (5, 1),
        (6, 1.2),
        (5, 1.4),
        (5, 30),
        (4, 50),
        (3, 50),
        (4, 50.1),
    ]
    bronze = make_sales_df(
        spark, [(2020, 1, "A", quantity, None, hours) for quantity, hours in loads]
    )
    versions = audits.build_revision_history(bronze, max_loads_per_task)
    assert rows(versions, "version_no", "quantity", "valid_from", "valid_to") == [
        (1, 5, at(0), at(1.2)),
        (2, 6, at(1.2), at(1.4)),
        (3, 5, at(1.4), at(50)),
        (4, 4, at(50), None),
    ]


def test_revision_history_matches_sql_with_skewed_and_normal_keys(spark, tmp_path):
    folder = odd_snapshot.write_edge_case_snapshot(tmp_path, seed=1)
    versions = audits.build_revision_history(
        Snapshot(spark, folder).bronze(), max_loads_per_task=1
    )
    assert_matches_sql(versions, FIGURE_REVISION_HISTORY_SQL, folder)


def test_gaps_span_year_boundaries_and_ignore_out_of_range_months(spark):
    months = [
        (2019, 10),
        (2019, 13),
        (2020, 2),
        (2020, 2),
        (2020, 3),
        (2020, 5),
        (9999, 1),
    ]
    gaps = audits.find_missing_months(
        make_sales_df(spark, [(*month, "A", 0) for month in months])
    )
    assert rows(gaps) == [
        ("A", "2019-11", "2020-01", 3),
        ("A", "2020-04", "2020-04", 1),
    ]


def test_outlier_detection_uses_exact_median(spark):
    quantities = {"Even": [1, 1, 2, 3, 13, 13], "Limit": [2, 2, 10], "Idle": [0, 0, 9]}
    bronze = make_sales_df(
        spark, [(2020, 1, make, q) for make, qs in quantities.items() for q in qs]
    )
    outliers = audits.find_quantity_outliers(bronze)
    assert (
        rows(outliers, "make", "quantity", "median_quantity") == [("Even", 13, 2.5)] * 2
    )


def test_duplicate_load_detection_ignores_row_order_but_not_multiplicity(spark):
    a = ("1", "2", "A", None, "5")
    b = ("1", "2", "A", "5", None)
    loads = {5: [a, a, b], 2: [b, a, a], 3: [a, b, b], 4: [a, b], 1: [a, b, a]}
    raw_df = union_by_name(
        feed(spark, lines, load_id, hours=load_id != 5)
        for load_id, lines in loads.items()
    )
    assert rows(quality.find_duplicate_loads(raw_df)) == [(1, 5, 3), (2, 5, 3)]


def test_publish_runs_include_rows_loaded_up_to_start_time(spark):
    loads = [(9, 1), (4, 2), (7, 99)]
    bronze = make_sales_df(
        spark, [(2020, 1, "A", quantity, None, hours) for quantity, hours in loads]
    )
    run_log = [
        (1, "SUCCEEDED", 0),
        (2, "SUCCEEDED", 1),
        (3, "SUCCEEDED", 1),
        (4, "FAILED", 3),
    ]
    run_log.append((5, "SUCCEEDED", 50))
    run_rows = [
        (run_id, "daily", status, at(hours), at(hours + run_id))
        for run_id, status, hours in run_log
    ]
    runs_df = table(spark, schemas.PUBLISH_RUNS, run_rows)
    assert rows(runs.compute_publish_history(bronze, runs_df)) == [
        (1, 0, 0, 0, 0),
        (2, 1, 9, 1, 9),
        (3, 1, 9, 1, 9),
        (5, 2, 13, 1, 4),
    ]
    assert rows(runs.compute_publish_freshness(bronze, runs_df)) == [
        ("20240301", 2, 0, 1, 27.5 * 3600, 53 * 3600.0),
        ("20240305", 1, 1, 0, None, None),
    ]
