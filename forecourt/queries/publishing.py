"""Queries that run publishing jobs on a snapshot in a sandbox and read back the results."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.operators import lookups, tallies
from forecourt.operators.figures import to_serving_schema
from forecourt.operators.joins import split_by_bloom_filter
from forecourt.plans.chain import run_pipeline
from forecourt.plans.cycle import run_cycle, store_totals
from forecourt.plans.deploy import compute_control_totals, deploy
from forecourt.plans.ingest import ingest_rows
from forecourt.plans.publish import publish, restate
from forecourt.plans.rollback import roll_back_loads
from forecourt.queries import market
from forecourt.queries.dashboards import REPORT_YEAR
from forecourt.queries.definitions import (
    BRAND_YEARS_SQL,
    VALIDATION_SQL,
    VALIDATED_FEED_SQL,
    VALIDATED_FILES_SQL,
    LATEST_SERVING_ROWS_SQL,
    raw_rows_sql,
)
from forecourt.queries.health import QUALITY_METRICS_SQL
from forecourt.runtime.frames import union_by_name
from forecourt.runtime.scratch import materialize
from forecourt.sources.catalog import SILVER_TABLE
from forecourt.sources.snapshot import Sandbox, Snapshot

SERVING_PROJECTION_SQL = (
    f"WITH {LATEST_SERVING_ROWS_SQL} SELECT * EXCLUDE (ingested_at) FROM keyed"
)


def serving_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Project every bronze row onto the serving table's schema."""
    return to_serving_schema(Snapshot(spark, folder).bronze()).select(
        *schemas.SERVING.names
    )


SERVING_UPSERT_SQL = f"""
WITH {LATEST_SERVING_ROWS_SQL}
SELECT * FROM winners
UNION ALL SELECT * FROM serving_rows ANTI JOIN winners USING (manufacturer, year_month)"""


def serving_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest bronze records into the existing serving table and return its rows."""
    snapshot = Snapshot(spark, folder)
    lake = Sandbox(spark, serving=snapshot.serving())
    lake.serving.put(to_serving_schema(snapshot.bronze()))
    return lake.serving.read()


DUAL_PUBLISH_SQL = f"""
SELECT manufacturer,
       count(silver) AS silver_count, coalesce(sum(silver), 0)::BIGINT AS silver_units,
       count(served) AS serving_count, coalesce(sum(served), 0)::BIGINT AS serving_units
FROM (SELECT make AS manufacturer, quantity AS silver FROM bronze_rows
      UNION ALL BY NAME SELECT manufacturer, quantity AS served FROM ({SERVING_UPSERT_SQL}))
GROUP BY ALL"""


def dual_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily publish and return silver and serving row counts and units by brand."""
    snapshot = Snapshot(spark, folder)
    lake = Sandbox(spark, bronze=snapshot.bronze(), serving=snapshot.serving())
    publish(lake)
    silver_df = lake.catalog.read(SILVER_TABLE)
    return tallies.summarize_publish("manufacturer", silver_df, lake.serving.read())


PUBLISHED_LOOKUP_SQL = f"""
WITH calls AS (SELECT manufacturer, unnest(['', '2024']) AS prefix FROM featured_brands)
SELECT calls.*, if(count(year_month) > 0, 200, 404)::BIGINT AS status_code,
       count(year_month) AS item_count,
       coalesce(list(item ORDER BY year_month) FILTER (year_month IS NOT NULL), []) AS sales,
       CASE WHEN count(year_month) = 0
            THEN 'No sales data found for manufacturer: ' || calls.manufacturer END AS error
FROM calls LEFT JOIN ({SERVING_UPSERT_SQL}) item
    ON item.manufacturer = calls.manufacturer AND starts_with(year_month, prefix)
GROUP BY calls.manufacturer, prefix"""


def published_lookup(
    spark: SparkSession, folder: str, prefixes: Sequence[str] = ("", "2024")
) -> DataFrame:
    """Upsert bronze into the serving table and build lookup responses for the featured brands."""
    serving_df = serving_upsert(spark, folder)
    return lookups.build_full_responses(
        serving_df, Snapshot(spark, folder).featured_brands(), prefixes
    )


_AUDITED_LINES_SQL = (
    "SELECT ingested_at, verdict, unnest(lines, max_depth := 2) FROM audited_loads"
)
LOAD_ROLLBACK_SQL = f"""
WITH {raw_rows_sql(_AUDITED_LINES_SQL)}, {VALIDATION_SQL},
keyed AS (
    SELECT make AS manufacturer, year || '-' || lpad(month::VARCHAR, 2, '0') AS year_month,
           {{'at': ingested_at, 'quantity': quantity, 'known': pct IS NOT NULL, 'pct': pct}}
               AS sent,
           verdict IS NOT DISTINCT FROM 'wrong' AS is_wrong
    FROM (SELECT * FROM bronze_rows UNION ALL BY NAME SELECT * FROM valid))
SELECT manufacturer, year_month, count(*) FILTER (is_wrong) AS withdrawn_count,
       max(sent).quantity AS quantity_before, count(*) FILTER (NOT is_wrong) AS silver_count,
       (max(sent) FILTER (NOT is_wrong)).quantity AS quantity_after,
       (max(sent) FILTER (NOT is_wrong)).pct AS share_after
FROM keyed GROUP BY manufacturer, year_month HAVING withdrawn_count > 0"""


def load_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Publish audited loads, roll back the bad ones, and compare affected keys before and after."""
    snapshot = Snapshot(spark, folder)
    key_cols = list(schemas.SERVING_KEY)
    lake = Sandbox(spark, bronze=snapshot.bronze())
    ingest_rows(lake, snapshot.audited_feed())
    publish(lake)
    bad_loads_df = materialize(
        snapshot.audited_loads().filter("verdict = 'wrong'").select("load_id")
    )
    # Old table versions are retained, so this DataFrame still reads the pre-rollback state later.
    before_df = lake.serving.read().select(
        *key_cols, F.col("quantity").alias("quantity_before")
    )
    rolled_back_df = to_serving_schema(
        roll_back_loads(lake, bad_loads_df, keep_rows=True).rows
    )
    after_df = lake.serving.read().toDF(*key_cols, "quantity_after", "share_after")
    remaining_df = to_serving_schema(lake.catalog.read(SILVER_TABLE)).withColumn(
        "is_gone", F.lit(False)
    )
    candidates_df, _ = split_by_bloom_filter(
        union_by_name([remaining_df, before_df, after_df]), rolled_back_df, key_cols
    )
    return (
        union_by_name(
            [rolled_back_df.withColumn("is_gone", F.lit(True)), candidates_df]
        )
        .groupBy(*key_cols)
        .agg(
            F.count_if("is_gone").alias("withdrawn_count"),
            F.max("quantity_before").alias("quantity_before"),
            F.count_if(~F.col("is_gone")).alias("silver_count"),
            F.max("quantity_after").alias("quantity_after"),
            F.max("share_after").alias("share_after"),
        )
        .filter(F.col("withdrawn_count") > 0)
    )


CYCLE_TIMES = tuple(dt.datetime(2024, 3, day, 19) for day in (1, 6, 11))

LAKE_CYCLE_SQL = f"""
WITH {VALIDATED_FILES_SQL},
cycles AS (SELECT unnest({list(map(str, CYCLE_TIMES))})::TIMESTAMP AS time),
bronze AS (
    SELECT time, year, month, make, quantity, ingested_at FROM cycles, bronze_rows
    UNION ALL SELECT time, year, month, make, quantity, ingested_at
    FROM cycles JOIN valid ON ingested_at <= time),
refused AS (
    SELECT time, ingestion_date FROM cycles, quarantine_rows
    UNION ALL SELECT time, ingestion_date FROM cycles JOIN rejects ON ingested_at <= time),
offered AS (
    SELECT time, make, year || '-' || lpad(month::VARCHAR, 2, '0') AS month, quantity, ingested_at
    FROM bronze
    UNION ALL SELECT time, manufacturer, year_month, quantity, '-infinity'
    FROM cycles, serving_rows),
stored AS (
    SELECT time, unnest(['bronze', 'silver']) AS store, quantity AS units FROM bronze
    UNION ALL SELECT time, 'gold', sum(quantity) FROM bronze GROUP BY time, year, make
    UNION ALL SELECT time, 'serving', max((ingested_at, quantity))[2]
    FROM offered GROUP BY time, make, month
    UNION ALL SELECT time, 'quarantine', 0
    FROM refused WHERE ingestion_date >= strftime(time - INTERVAL 30 DAY, '%Y%m%d')
    UNION ALL SELECT time, unnest(['bronze', 'silver', 'gold', 'serving', 'quarantine']), NULL
    FROM cycles)
SELECT strftime(time, '%Y%m%d') AS cycle_date, store, count(units) AS row_count,
       CASE WHEN store <> 'quarantine' THEN coalesce(sum(units), 0)::BIGINT END AS total_units
FROM stored GROUP BY time, store"""


def lake_cycle(
    spark: SparkSession, folder: str, times: Sequence[dt.datetime] = CYCLE_TIMES
) -> DataFrame:
    """Run a lake cycle at each of the given times and return per-store totals after each run."""
    snapshot = Snapshot(spark, folder)
    lake = Sandbox(
        spark,
        landed=snapshot.landed_files(),
        bronze=snapshot.bronze(),
        quarantine=snapshot.quarantine(),
        serving=snapshot.serving(),
    )

    def run_and_summarize(cycle_time: dt.datetime) -> DataFrame:
        run_cycle(lake, lake.landing, cycle_time, delete=lake.folder.remove)
        cycle_date = F.lit(f"{cycle_time:%Y%m%d}").alias("cycle_date")
        return materialize(store_totals(lake).select(cycle_date, "*"))

    return union_by_name(map(run_and_summarize, times))


SILVER_RESTATEMENT_MERGE_SQL = f"""
WITH {VALIDATED_FEED_SQL},
restated AS (
    SELECT * FROM valid QUALIFY 1 = row_number() OVER (
        PARTITION BY make, year, month ORDER BY ingested_at DESC, quantity DESC)),
merged AS (
    SELECT year, make, quantity, true AS is_restated FROM restated
    UNION ALL
    SELECT year, make, quantity, false
    FROM bronze_rows ANTI JOIN restated USING (make, year, month))
SELECT year, make, count(*) AS row_count, sum(quantity)::BIGINT AS total_units,
       count(*) FILTER (is_restated) AS restated_months
FROM merged GROUP BY ALL"""


def silver_restatement_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into silver as restatements and aggregate silver by brand and year."""
    snapshot = Snapshot(spark, folder)
    lake = Sandbox(spark, silver=snapshot.bronze())
    restate(lake, snapshot.feed())
    silver_df = lake.catalog.read(SILVER_TABLE)
    # Rows restored from the snapshot have a null load_id, so non-null values mark restatements.
    return silver_df.groupBy("year", "make").agg(
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("total_units"),
        F.count("load_id").alias("restated_months"),
    )


FEED_TO_GOLD_SQL = f"""
WITH {VALIDATED_FILES_SQL},
yearly AS (
    SELECT year, make, sum(quantity)::BIGINT AS total_units,
           round(sum(pct) * 100) / 100 + 0.0 AS total_market_share
    FROM (SELECT year, make, quantity, pct FROM bronze_rows
          UNION ALL SELECT year, make, quantity, pct FROM valid)
    GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY year ORDER BY total_units DESC) AS ranking FROM yearly"""


def feed_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the landed files and read the market leaders view."""
    snapshot = Snapshot(spark, folder)
    lake = Sandbox(spark, landed=snapshot.landed_files(), bronze=snapshot.bronze())
    run_pipeline(lake, lake.landing)
    return lake.catalog.read("gold_market_leaders")


GOLD_DEPLOY_SQL = "\nUNION ALL\n".join(
    f"""SELECT 'gold_{name}' AS view_name, count(*) AS row_count,
        coalesce(sum({column}), 0)::BIGINT AS total FROM ({query})"""
    for name, column, query in [
        ("market_leaders", "total_units", market.MARKET_LEADERS_SQL),
        ("yoy_growth", "total_units", market.YOY_GROWTH_SQL),
        ("monthly_trend", "total_market_units", market.MONTHLY_TREND_SQL),
        ("brand_concentration", "total_brands", market.BRAND_CONCENTRATION_SQL),
        ("emerging_brands", "total_units", market.EMERGING_BRANDS_SQL),
        ("quality_metrics", "rejected_count", QUALITY_METRICS_SQL),
    ]
)


def gold_deploy(spark: SparkSession, folder: str) -> DataFrame:
    """Deploy the gold views and return each view's row count and control total."""
    snapshot = Snapshot(spark, folder)
    lake = Sandbox(spark, silver=snapshot.bronze(), quarantine=snapshot.quarantine())
    deploy(lake)
    return compute_control_totals(lake.catalog)


# An analyst query over the deployed tables and views, written in Spark SQL.
BRAND_SCORECARD_TEMPLATE = """
SELECT make, l.total_units, l.ranking, g.yoy_growth_pct, e.entry_year, m.months_reported,
       (SELECT max(hhi_index) FROM gold_brand_concentration WHERE year = :year) AS hhi_index
FROM gold_market_leaders l
JOIN gold_yoy_growth g USING (year, make)
JOIN (SELECT year, make, count(DISTINCT month) AS months_reported FROM silver GROUP BY ALL) m
    USING (year, make)
LEFT JOIN gold_emerging_brands e USING (year, make)
WHERE year = :year"""

BRAND_SCORECARD_SQL = f"""
WITH {BRAND_YEARS_SQL}
SELECT make, total_units, ranking, yoy_growth_pct,
       CASE WHEN entry_year >= 2015 THEN entry_year END AS entry_year, months_reported, hhi_index
FROM brand_years JOIN concentration USING (year)
JOIN (SELECT year, make, count(DISTINCT month) AS months_reported FROM bronze_rows GROUP BY ALL)
    USING (year, make)
WHERE year = {REPORT_YEAR}"""


def brand_scorecard(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Deploy the gold views and run the brand scorecard query on them for the given year."""
    lake = Sandbox(spark, silver=Snapshot(spark, folder).bronze())
    deploy(lake)
    return lake.catalog.sql(BRAND_SCORECARD_TEMPLATE, {"year": year})
