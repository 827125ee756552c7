"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from forecourt.operators import figures, gold, lookups, ranking, reports
from forecourt.operators.joins import join_null_safe
from forecourt.plans.deploy import deploy
from forecourt.queries import dashboards, health, insights, market, serving
from forecourt.runtime.session import override_conf
from forecourt.sources.snapshot import Sandbox, Snapshot
from tests import small_market
from tests.support import get_data_file_mtimes, get_executed_plan, rows, make_sales_df

# Low thresholds make Spark plan a few thousand rows as it would terabytes.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.shuffle.partitions": 40,
}


@pytest.fixture(scope="module")
def sample(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture
def skewed(spark):
    """Yield sales with a single ingestion date, where one brand-month has a third of the rows."""
    with override_conf(spark, LARGE_DATA_CONF):
        yield spark.range(0, 30_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 2020, id) AS year",
            "1L AS month",
            "if(id % 3 = 0, 'Hot', string(id)) AS make",
            "pmod(xxhash64(id), 100000) * 30000 + id AS quantity",
            "sin(id) AS pct",
            "TIMESTAMP_NTZ '2024-03-01' AS ingested_at",
            "'20240301' AS ingestion_date",
        )


def get_file_scans(df) -> list:
    """Run the query and return its file scan nodes. Reused exchanges are not counted twice."""
    df.collect()
    scans = {}
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            scans[node.id()] = node
        elif node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        for subplans in (node.children(), node.subqueries()):
            stack += [subplans.apply(index) for index in range(subplans.size())]
    return list(scans.values())


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (market.market_leaders, "year make quantity pct"),
        (market.yoy_growth, "year make quantity"),
        (market.market_share, "year make quantity"),
        (market.brand_concentration, "year make quantity"),
        (market.emerging_brands, "year make quantity"),
        (market.market_entries_exits, "year make quantity"),
        (market.latest_figure_leaders, "year month make quantity ingested_at"),
        (dashboards.analytics_panels, "year make quantity"),
        (insights.seasonality_profile, "year month make quantity ingested_at"),
        (insights.brand_sales_forecast, "year month make quantity ingested_at"),
        (health.error_reason_breakdown, "validation_errors ingestion_date"),
        (health.feed_profile, "year month make quantity pct"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_input_is_scanned_once_with_column_pruning(spark, sample, query, columns):
    scanned_columns = [
        list(scan.requiredSchema().fieldNames())
        for scan in get_file_scans(query(spark, sample))
    ]
    assert scanned_columns == [columns.split()]


@pytest.mark.parametrize(
    "query",
    [
        market.market_leaders,
        serving.lookup_responses,
        serving.manufacturer_list,
        serving.brand_distribution,
        health.health_summary,
        health.publish_history,
        health.publish_freshness,
        health.suspect_load_detection,
        insights.brand_sales_forecast,
    ],
)
def test_plan_has_no_cartesian_product_or_forced_broadcast(spark, sample, query):
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not re.search(
            "Cartesian|Broadcast|Python", get_executed_plan(query(spark, sample))
        )


def test_single_year_reports_prune_partitions(spark):
    lake = Sandbox(spark, silver=make_sales_df(spark, small_market.ROWS))
    deploy(lake)

    def count_partitions_read(df):
        return sum(
            scan.metrics().apply("numPartitions").value() for scan in get_file_scans(df)
        )

    assert count_partitions_read(reports.get_top_leaders(lake.silver.read(), 2016)) == 1
    assert (
        count_partitions_read(reports.rank_brands_by_growth(lake.silver.read(), 2016))
        == 2
    )
    for transform in (
        gold.market_leaders,
        gold.market_share,
        gold.deduplicated_market_leaders,
    ):
        assert (
            count_partitions_read(transform(lake.silver.read()).filter("year = 2016"))
            == 1
        ), transform
    for view, expected in {
        "market_leaders": 1,
        "brand_concentration": 1,
        "yoy_growth": 2,
    }.items():
        assert (
            count_partitions_read(
                lake.catalog.read(f"gold_{view}").filter("year = 2016")
            )
            == expected
        ), view


def test_lookup_predicates_are_pushed_down(spark, sample):
    (scan,) = get_file_scans(
        lookups.get_brand_history(Snapshot(spark, sample).serving(), "Orvanta", "201")
    )
    pushed_filters = scan.metadata().apply("PushedFilters")
    assert "EqualTo(manufacturer,Orvanta)" in pushed_filters
    assert "StringStartsWith(year_month,201)" in pushed_filters


def test_top_n_limit_is_applied_before_shuffle(spark, sample):
    silver_df = Snapshot(spark, sample).bronze()
    for df in (
        reports.build_analytics_panels(silver_df),
        reports.build_leaderboard(gold.yearly_units(silver_df)),
    ):
        assert re.search(r"WindowGroupLimit .* 10, Partial", get_executed_plan(df))


def test_join_with_own_aggregate_splits_skewed_key(skewed):
    joined_df = join_null_safe(skewed, skewed.groupBy("make").count(), ["make"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.filter("count = 10000").count() == 10_000


def test_upsert_splits_skewed_brand_month(skewed):
    merged_df = figures.upsert_brand_months(skewed, figures.get_latest_records(skewed))
    assert "skew=true" in get_executed_plan(merged_df.hint("rebalance", "year"))
    assert merged_df.count() == 20_001


def test_ranking_many_tied_brands_uses_skew_join(skewed):
    units = F.when(F.col("make") == "Hot", 0).otherwise(F.col("quantity"))
    tied_df = skewed.withColumns(
        {"year": F.lit(2020), "make": F.hex("quantity"), "quantity": units}
    )
    leaders_df = gold.market_leaders(tied_df)
    assert "skew=true" in get_executed_plan(leaders_df)
    assert rows(leaders_df.filter("total_units = 0").select("ranking").distinct()) == [
        (20_001,)
    ]


def test_large_date_partition_is_written_in_parallel(skewed, lake):
    lake.bronze.append("busy", skewed)
    assert len(get_data_file_mtimes(lake.bronze)) > 1


def test_row_numbers_are_assigned_across_range_partitions(skewed):
    numbered_df = ranking.add_row_numbers_distributed(
        skewed.select("make"), [F.desc("make")]
    )
    expected = sorted(
        (make for (make,) in skewed.select("make").collect()), reverse=True
    )
    assert len(numbered_df.inputFiles()) > 1
    assert [tuple(row) for row in numbered_df.collect()] == list(enumerate(expected, 1))


def test_daily_traffic_does_not_broadcast_served_months(spark, tmp_path):
    serving_df = figures.to_serving_schema(make_sales_df(spark, [(2020, 1, "0", 5)]))
    months_path = str(tmp_path / "months")
    lookups.served_months(serving_df).write.parquet(months_path)
    requests_df = spark.range(2).selectExpr(
        "'20240301' AS request_date", "string(id) AS manufacturer", "'2020' AS prefix"
    )
    traffic_df = lookups.compute_daily_traffic(
        requests_df, spark.read.parquet(months_path)
    )
    assert "Broadcast" not in get_executed_plan(traffic_df)
    assert rows(traffic_df) == [("20240301", "0", 1, 0), ("20240301", "1", 1, 1)]
