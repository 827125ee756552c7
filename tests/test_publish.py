"""Tests for publishing, restatement and deployment."""

import datetime as dt

import pytest
from forecourt.operators import gold, quality
from forecourt.plans.chain import run_pipeline
from forecourt.plans.deploy import DEPLOYED, GOLD_VIEWS, DeployError, deploy
from forecourt.sources.lake import Lake
from forecourt.sources.snapshot import Sandbox, Snapshot
from tests import odd_snapshot, small_market
from tests.support import (
    HEADER,
    feed,
    get_executed_plan,
    write_landing_file,
    rows,
    make_sales_df,
    inject_failure,
    table,
)


@pytest.fixture
def lake(spark):
    return Sandbox(spark, bronze=make_sales_df(spark, small_market.ROWS))


def test_gold_views_match_dataframe_functions(spark, tmp_path):
    snapshot = Snapshot(spark, odd_snapshot.write_edge_case_snapshot(tmp_path))
    silver_df = snapshot.bronze()
    quarantine_df = snapshot.quarantine()
    lake = Sandbox(spark, silver=silver_df, quarantine=quarantine_df)
    assert deploy(lake) == deploy(lake)
    expected = {
        "gold_market_leaders": gold.market_leaders(silver_df),
        "gold_yoy_growth": gold.yoy_growth(silver_df),
        "gold_monthly_trend": gold.monthly_trend(silver_df),
        "gold_brand_concentration": gold.brand_concentration(silver_df),
        "gold_emerging_brands": gold.emerging_brands(silver_df),
        "gold_quality_metrics": quality.daily_metrics(quarantine_df),
    }
    for name in GOLD_VIEWS:
        view_df = lake.catalog.read(name)
        assert view_df.dtypes == expected[name].dtypes and rows(view_df) == rows(
            expected[name]
        ), name
    assert (
        get_executed_plan(lake.catalog.read("gold_market_leaders")).count("FileScan")
        == 1
    )


def test_deploy_continues_after_a_definition_fails(lake):
    lake.catalog.declare("gold_yoy_growth", lake.quarantine)
    with pytest.raises(DeployError) as exc_info:
        deploy(lake)
    failed = [
        name for name, outcome in exc_info.value.outcomes.items() if outcome != DEPLOYED
    ]
    assert failed == ["gold_yoy_growth"] and lake.catalog.has("gold_quality_metrics")


def test_pipeline_stops_at_failed_stage_and_can_be_rerun(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "it's a lake"), "chain_test")
    file = str(
        write_landing_file(
            tmp_path / "landing", 1, HEADER + "2020,1,Alpha,5,1.5\n2020,1,,5,1.5\n"
        )
    )
    with inject_failure(lake.serving, "put"):
        run_pipeline(lake, file, "hour-1")
    assert not lake.catalog.has("gold_market_leaders")
    run_pipeline(lake, file, "hour-1")
    assert rows(lake.catalog.read("gold_market_leaders")) == [
        (2020, "Alpha", 5, 1.5, 1)
    ]
    assert rows(lake.catalog.read("gold_quality_metrics")) == [
        ("20240301", 1, 0, 1, 0, 0)
    ]
