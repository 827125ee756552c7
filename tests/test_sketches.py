"""Compare sketch estimates with exact results on inputs that exceed sketch capacity."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.operators import sketches
from tests.support import rows, make_sales_df, table


def test_distinct_brand_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    silver_df = spark.range(150_000).selectExpr(
        "2020L AS year", "id % 3 * 6 + 1 AS month", "concat('Brand ', id DIV 2) AS make"
    )
    estimates = rows(sketches.estimate_active_brands(silver_df))
    exact_counts = [(50_000, 50_000), (50_000, 75_000), (50_000, 75_000)]
    assert [row[:3] for row in estimates] == [
        (2020, month, 50_000) for month in (1, 7, 13)
    ]
    assert [row[3:] for row in estimates] == [
        pytest.approx(pair, rel=0.05) for pair in exact_counts
    ]

    with_duplicates = rows(
        sketches.estimate_active_brands(
            silver_df.union(silver_df).orderBy(F.desc("make")).coalesce(1)
        )
    )
    assert [row[3:] for row in with_duplicates] == [row[3:] for row in estimates]


def test_brand_counts_are_exact_at_low_cardinality(spark):
    silver_df = make_sales_df(
        spark, [(9, 1, "a", 0), (10, -1, "a", 1), (10, -1, "A", 1), (10, -1, "A", 1)]
    )
    assert rows(sketches.estimate_active_brands(silver_df)) == [
        (9, 1, 1, 1, 1),
        (10, -1, 3, 2, 2),
    ]


def test_quantiles_are_observed_values_within_rank_error(spark):
    large_df = spark.range(60_000).selectExpr(
        "id % 2 AS year", "pmod(hash(id), id + 1) AS quantity"
    )
    small_df = make_sales_df(
        spark, [(9999, 1, "A", 2**62 + 1), (1900, 1, "A", 0)]
    ).select("year", "quantity")
    silver_df = large_df.union(small_df)
    all_rows = rows(silver_df)
    for year, count, *estimates in rows(
        sketches.estimate_quantity_quantiles(silver_df)
    ):
        sorted_quantities = [
            quantity for row_year, quantity in all_rows if row_year == year
        ]
        assert count == len(sorted_quantities)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            min_rank = bisect_left(sorted_quantities, estimate) + 1
            max_rank = bisect_right(sorted_quantities, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_finds_heavy_hitters_in_long_tail_distribution(spark):
    brand_col = F.expr(
        """CASE WHEN id < 30000 THEN 'Big' WHEN id < 31000 THEN 'Just' WHEN id < 31899 THEN 'Near'
           WHEN id < 100000 THEN string(id) WHEN id % 2 = 0 THEN '' END"""
    )
    shuffled_df = spark.range(120_000).orderBy(F.hash("id"))
    requests_df = shuffled_df.select(
        F.struct(brand_col.alias("manufacturer")).alias("path_parameters")
    )
    hot_brand_counts = dict(rows(sketches.find_hot_brands(requests_df)))
    assert hot_brand_counts == pytest.approx({"Big": 30_000, "Just": 1000}, abs=100)


def test_empty_input_returns_no_estimates(spark):
    assert (
        rows(sketches.find_hot_brands(table(spark, schemas.LOOKUP_REQUESTS, []))) == []
    )
    assert rows(sketches.estimate_active_brands(make_sales_df(spark, []))) == []
    assert rows(sketches.estimate_quantity_quantiles(make_sales_df(spark, []))) == []
