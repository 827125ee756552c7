"""End-to-end CLI tests on a small data lake. The invalid rows are synthetic."""

import json

import pytest
from pyspark.errors import AnalysisException

from forecourt import schemas
from forecourt.cli import main
from tests.support import (
    HEADER,
    at,
    feed,
    write_landing_file,
    to_local_path,
    table,
    write_external_bronze_file,
)

CSV_CONTENT = (
    HEADER + "2020,1,Alpha,5,1.5\n2020,2,Alpha,6,\n2020,1,Beta,20,8\n2020,1,Nova,1,2%\n"
)


@pytest.fixture
def run(lake, capsys):
    def run_cli(*args):
        main(
            [*args, "--lake", lake.folder.location, "--database", lake.catalog.database]
        )
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_ingest_requires_only_bronze_and_quarantine_paths_and_prints_counts(
    spark, tmp_path, capsys
):
    store_args = ["--bronze", str(tmp_path / "b"), "--quarantine", str(tmp_path / "q")]
    rule_args = ["--rule", "Quantity", "quantity < 10", "Too many"]
    main(
        [
            "ingest",
            str(write_landing_file(tmp_path / "in", 1, CSV_CONTENT)),
            "--run",
            "hour-1",
            *store_args,
            *rule_args,
        ]
    )
    counts = json.loads(capsys.readouterr().out)
    assert counts == {"run": "hour-1", "processed": 4, "valid": 2, "quarantined": 2}
    with pytest.raises(ValueError, match="silver"):
        main(["publish", *store_args])


def test_load_query_and_maintenance_commands(spark, lake, run, tmp_path):
    write_landing_file(lake.landing, 1, CSV_CONTENT)
    assert run("bootstrap", lake.landing)[0]["valid"] == 3
    assert run("replay") == [{"recovered": 1}]
    assert run("compact")[0]["files_after"] == {"20240301": 1}
    assert run("publish")[0]["run_id"] == 1

    statement = """
        SELECT make FROM gold_market_leaders WHERE year = :year AND make > :after ORDER BY make"""
    result = run("sql", statement, "--param", "year=2020", "--param", "after=Alpha")
    assert result == [{"make": "Beta"}, {"make": "Nova"}]
    (february,) = run("lookup", "Alpha", "--prefix", "2020-02")
    assert (february["quantity"], february["market_share_pct"]) == (6, None)
    assert (
        run("report", "overview", "--brand", "Alpha", "--brand", "Nova")[0][
            "total_units"
        ]
        == 12
    )
    assert run("report", "health")[0]["last_run_status"] == "SUCCEEDED"
    assert (
        run(
            "report", "top-leaders", "--year", "2020", "--output", str(tmp_path / "top")
        )
        == []
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3

    for report in ("market-leaders", "yoy-growth"):
        assert [
            len(run("report", report, "--year", year)) for year in ("2020", "2021")
        ] == [3, 0]
    assert [run("respond", name)[0]["status_code"] for name in ("Alpha", "Nobody")] == [
        200,
        404,
    ]

    run("ingest", str(write_landing_file(tmp_path, 2, HEADER + "x,1,Alpha,5,1.5\n")))
    (expire_result,) = run("expire", "--as-of", "2024-03-03", "--days", "1")
    assert expire_result["expired"] == ["20240301"]
    assert (
        len(list(to_local_path(expire_result["undeleted_files_in"]).rglob("*.parquet")))
        == 1
    )
    assert len(run("unused")[0]["unused"]) == 3


def test_files_with_same_name_are_all_ingested_and_can_be_withdrawn(
    lake, run, tmp_path
):
    for _ in range(2):
        (tmp_path / "sales.csv").write_text(
            HEADER + "2031,1,Alpha,5,1.5\n2031,3,Alpha,5,1.5\n"
        )
        assert run("land", str(tmp_path), lake.landing) == [{"landed": 1}]
        run("stream-ingest", lake.landing, "--checkpoint", lake.location("ingested"))
    load_id, _ = {row.load_id for row in lake.bronze.read().collect()}
    assert run("report", "missing-months") == []
    assert (
        run("report", "missing-months", "--years", "1990-2040")[0]["gap_start"]
        == "2031-02"
    )
    assert (
        run("withdraw", str(load_id))[0]["withdrawn"] == lake.bronze.read().count() == 2
    )


def test_cycle_runs_after_importing_legacy_bronze(lake, run, tmp_path):
    write_external_bronze_file(str(tmp_path), "20240101", "sales_20240101_080000", 9)
    assert run("import-bronze", str(tmp_path))[0]["serving_version"] == 1
    write_landing_file(lake.landing, 1, CSV_CONTENT)
    (cycle_result,) = run("cycle", lake.landing)
    assert cycle_result["ingested"][0]["valid"] == 3
    assert cycle_result["refreshed"]["dates_read"] == ["20240101", "20240301"]


def test_streams_process_available_data_and_terminate(lake, run):
    write_landing_file(lake.landing, 1, CSV_CONTENT)
    run("stream-ingest", lake.landing, "--checkpoint", lake.location("ingested"))
    run("stream-trend", "--checkpoint", lake.location("trended"))
    months = run("live", "monthly_trend")
    assert sorted(month["total_market_units"] for month in months) == [6, 25]


def test_pending_files_can_be_profiled_screened_and_restated(lake, run, tmp_path):
    write_landing_file(lake.landing, 1, CSV_CONTENT)
    assert run("run", lake.landing)[0]["published"]["silver_version"] == 1
    pending_dir = str(tmp_path)
    for load_id in (2, 3):
        write_landing_file(
            pending_dir, load_id, HEADER + "2020,1,Alpha,50,1.5\n", hours=load_id
        )
    assert {field["row_count"] for field in run("profile", pending_dir)} == {2}
    assert run("repeats", pending_dir) == [
        {"load_id": 3, "original_load_id": 2, "line_count": 1}
    ]
    assert [load["is_suspect"] for load in run("screen", pending_dir)] == [False, False]
    assert run("restate", pending_dir)[0]["valid"] == 2
    assert run("sql", "SELECT sum(quantity) AS units FROM silver") == [{"units": 76}]
    assert run("refresh") == [{"dates_read": ["20240301"], "version": 1}]


def test_reads_parquet_logs_and_feeds_in_batch_and_streaming_modes(
    spark, lake, run, tmp_path
):
    requests_path = str(tmp_path / "calls")
    feed_path = str(tmp_path / "raw")
    request_log = [
        (1, at(0), "GET /sales/{manufacturer}", {"manufacturer": "Alpha"}, None)
    ]
    table(spark, schemas.LOOKUP_REQUESTS, request_log).write.parquet(requests_path)
    feed(spark, [("2020", "3", "Alpha", "10", "")]).write.parquet(feed_path)
    run("ingest", str(write_landing_file(lake.landing, 1, CSV_CONTENT)))
    for stream, *source_args in [
        ["serving"],
        ["traffic", requests_path],
        ["leaders", feed_path],
        ["gate", feed_path],
    ]:
        run(f"stream-{stream}", *source_args, "--checkpoint", str(tmp_path / stream))

    assert run("rebuild-silver") == [{"silver_version": 1}]
    assert run("answer", requests_path)[0]["total_units"] == 11
    assert run("hot-brands", requests_path) == [
        {"manufacturer": "Alpha", "estimated_requests": 1}
    ]
    assert run("live", "lookup_traffic")[0]["miss_count"] == 0
    assert run("live", "gate_metrics")[0]["processed"] == 1
    ranks = {row["make"]: row["ranking"] for row in run("live", "leaderboard")}
    assert ranks == {"Alpha": 1, "Beta": 2}


def test_invalid_sql_raises_analysis_exception(run):
    with pytest.raises(AnalysisException):
        run("sql", "SELECT nothing FROM silver")
