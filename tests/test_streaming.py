"""Streaming tests for restarts, late data and batch replay. Invalid rows are synthetic."""

import gzip
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from forecourt import schemas
from forecourt.operators.audits import detect_serving_drift
from forecourt.runtime.session import override_conf
from forecourt.sources.versioned_table import VersionedTable
from forecourt.streaming import lake_feeds, live_results, runner
from forecourt.streaming.inputs import deduplicate_stream, read_parquet_stream
from forecourt.streaming.live_results import get_live_table
from tests.support import (
    HEADER,
    Stop,
    at,
    feed,
    write_landing_file,
    rows,
    make_sales_df,
    inject_failure,
    table,
    collect_task_metrics,
)


def run_with_batch_replay(start_query):
    """Fail the query just after a batch is merged, then restart it so Spark replays the batch."""
    original_merge = VersionedTable.merge

    def merge_then_fail(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise Stop

    with mock.patch.object(VersionedTable, "merge", merge_then_fail):
        with pytest.raises(StreamingQueryException, match="Stop"):
            start_query().awaitTermination()
    start_query().awaitTermination()


def append_to_landing(lake, df):
    df.coalesce(1).write.mode("append").parquet(lake.landing)


def test_stream_deduplicates_across_batches_and_preserves_session_conf(spark, lake):
    batches, original_conf = [], spark.conf.getAll

    def collect_batch(batch):
        assert batch.rows.sparkSession is spark
        batches.append(rows(batch.rows))

    append_to_landing(lake, spark.range(2).union(spark.range(2)))
    deduped_df = deduplicate_stream(
        read_parquet_stream(spark, lake.landing, spark.range(0).schema)
    )
    query = runner.start(
        deduped_df, collect_batch, lake.location("progress"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_to_landing(lake, spark.range(3))
        query.processAllAvailable()
    finally:
        query.stop()
    assert batches == [[(0,), (1,)], [(2,)]]
    assert any("rocksdb" in progress.json for progress in query.recentProgress)
    assert spark.conf.getAll == original_conf


def test_ingest_writes_each_file_exactly_once_to_bronze_and_quarantine(lake):
    def run_ingest():
        checkpoint = lake.location("progress")
        lake_feeds.start_ingest(
            lake, lake.landing, checkpoint, bytes_per_batch=1
        ).awaitTermination()
        return rows(lake.bronze.read(), "load_id"), rows(
            lake.quarantine.read(), "load_id"
        )

    content = HEADER + "2020,1,Alpha,5,1.5\n2020,1,,5,1.5\n"
    write_landing_file(lake.landing, 1, content)
    write_landing_file(lake.landing, 2, content)
    with inject_failure(lake.quarantine, "commit"):
        run_ingest()
    assert run_ingest() == ([(1,), (2,)],) * 2
    late_file = write_landing_file(lake.landing + "/late", 3, content, hours=-9999)
    late_file.with_name("20240301T120000000000_4.csv.gz").write_bytes(
        gzip.compress(content.encode())
    )
    assert run_ingest() == run_ingest() == ([(1,), (2,), (3,), (4,)],) * 2


def test_late_row_does_not_overwrite_newer_serving_row(spark, lake):
    def start_query():
        return lake_feeds.start_serving_refresh(lake, lake.location("progress"))

    serving_rows = [("A", "2020-01", 99, 9.0), ("B", "2020-01", 1, 1.0)]
    lake.serving.restore(table(spark, schemas.SERVING, serving_rows))
    lake.bronze.append("new", make_sales_df(spark, [(2020, 1, "A", 2, None, 5)]))
    start_query().awaitTermination()
    lake.bronze.append(
        "late",
        make_sales_df(spark, [(2020, 1, "A", 7, 1.0, -50), (2020, 2, "A", 3, 1.0)]),
    )
    run_with_batch_replay(start_query)
    expected = [("A", "2020-01", 2, None), ("A", "2020-02", 3, 1.0), serving_rows[1]]
    assert rows(lake.serving.read()) == expected


def test_monthly_trend_reads_state_once_per_key_unless_row_tracking_is_enabled(
    spark, lake
):
    def run_batch_and_get_state_metrics(name):
        lake.bronze.append(
            name,
            make_sales_df(spark, [(2020, 1, f"{name} {n}", 1) for n in range(100)]),
        )
        query = live_results.start_monthly_trend(lake, lake.location("progress"))
        query.awaitTermination()
        return query.recentProgress[0].stateOperators[0]

    assert (
        run_batch_and_get_state_metrics("one").customMetrics["rocksdbGetCount"] == 100
    )
    with override_conf(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    ):
        assert run_batch_and_get_state_metrics("two").numRowsTotal == 200
    assert rows(get_live_table(lake, "monthly_trend").read()) == [(2020, 1, 200, 200)]


def test_restart_with_new_checkpoint_fails_instead_of_double_counting(spark, lake):
    lake.bronze.append("one", make_sales_df(spark, [(2020, 1, "A", 1)]))
    live_results.start_monthly_trend(lake, lake.location("progress")).awaitTermination()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        live_results.start_monthly_trend(
            lake, lake.location("other")
        ).awaitTermination()
    assert rows(get_live_table(lake, "monthly_trend").read()) == [(2020, 1, 1, 1)]


def test_leaderboard_retains_totals_for_brands_that_drop_out_and_reenter(spark, lake):
    history_df = make_sales_df(
        spark, [(2020, 1, "A", 5), (2020, 1, "B", 4), (2019, 1, "A", 1)]
    )

    def start_query():
        stream_df = read_parquet_stream(spark, lake.landing, schemas.FEED)
        checkpoint = lake.location("progress")
        return live_results.start_leaderboard(
            lake, stream_df, history_df, checkpoint, places=1
        )

    leaderboard = get_live_table(lake, "leaderboard")
    append_to_landing(
        lake,
        feed(spark, [("2020", "2", " B ", "3", ""), ("2020", "2", "A", "many", "")]),
    )
    run_with_batch_replay(start_query)
    assert rows(leaderboard.read()) == [(2019, "A", 1, 1), (2020, "B", 7, 1)]
    append_to_landing(
        lake, feed(spark, [("2020", "3", "A", "2", "")], load_id=2, hours=-9999)
    )
    start_query().awaitTermination()
    assert rows(leaderboard.read()) == [
        (2019, "A", 1, 1),
        (2020, "A", 7, 1),
        (2020, "B", 7, 1),
    ]
    assert rows(lake.quarantine.read(), "quantity") == [("many",)]


def test_late_rows_update_metrics_for_their_event_time_hour(spark, lake):
    def start_query():
        stream_df = read_parquet_stream(spark, lake.landing, schemas.FEED)
        return live_results.start_gate_metrics(
            lake, stream_df, lake.location("progress")
        )

    valid_row = ("2020", "1", "A", "1", "")
    invalid_row = ("x", "1", "A", "1", "y")
    append_to_landing(
        lake,
        feed(spark, [valid_row, invalid_row]).union(
            feed(spark, [valid_row], load_id=2, hours=1)
        ),
    )
    start_query().awaitTermination()
    append_to_landing(lake, feed(spark, [invalid_row], load_id=3, hours=0.99))
    run_with_batch_replay(start_query)
    assert rows(get_live_table(lake, "gate_metrics").read().drop("day")) == [
        (at(0), 3, 2, 0, 0, 2, 0, 2),
        (at(1), 1, 0, 0, 0, 0, 0, 0),
    ]


def test_lookup_traffic_counts_duplicate_requests_once(spark, lake):
    def make_requests_df(*requests):
        route = "GET /sales/{manufacturer}"
        log_rows = [
            (n, at(0), route, {"manufacturer": name}, {"year": year})
            for n, name, year in requests
        ]
        return table(spark, schemas.LOOKUP_REQUESTS, log_rows)

    def start_query():
        stream_df = read_parquet_stream(spark, lake.landing, schemas.LOOKUP_REQUESTS)
        return live_results.start_lookup_traffic(
            lake, stream_df, lake.location("progress")
        )

    lake.serving.restore(table(spark, schemas.SERVING, [("A", "2020-01", 1, None)]))
    append_to_landing(
        lake,
        make_requests_df(
            (1, "A", "20"), (1, "A", "20"), (2, "A", "2021"), (3, "", None)
        ),
    )
    run_with_batch_replay(start_query)
    append_to_landing(
        lake, make_requests_df((2, "A", "2021"), (4, "A", None), (5, "a", None))
    )
    start_query().awaitTermination()
    traffic_df = get_live_table(lake, "lookup_traffic").read()
    assert rows(traffic_df) == [("20240301", "A", 3, 1), ("20240301", "a", 1, 1)]
    assert get_live_table(lake, "served_months").current().number == 1
    lake.serving.restore(table(spark, schemas.SERVING, [("a", "2020-01", 1, None)]))
    append_to_landing(lake, make_requests_df((6, "A", None), (7, "a", None)))
    start_query().awaitTermination()
    traffic_df = get_live_table(lake, "lookup_traffic").read()
    assert rows(traffic_df) == [("20240301", "A", 4, 2), ("20240301", "a", 2, 1)]


def test_ingest_does_not_launch_one_task_per_file(spark, lake):
    num_files = 60 * spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    for load_id in range(num_files):
        write_landing_file(
            lake.landing + "/a b[1]%20+", load_id, HEADER + "2020,1,Alpha,5,1.5\n"
        )
    with collect_task_metrics(spark) as metrics:
        lake_feeds.start_ingest(
            lake, lake.landing, lake.location("progress")
        ).awaitTermination()
    assert metrics["tasks"] < num_files / 2 and spark.conf.getAll == original_conf
    write_landing_file(lake.landing, num_files, "")
    lake_feeds.start_ingest(
        lake, lake.landing, lake.location("progress")
    ).awaitTermination()
    assert rows(lake.bronze.read(), "load_id") == [
        (load_id,) for load_id in range(num_files)
    ]
