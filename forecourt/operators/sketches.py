"""Estimates from mergeable sketches, with one scan and a shuffle size independent of brand count."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_brands(silver: DataFrame, log_sketch_size: int = 14) -> DataFrame:
    """Estimate the distinct brand count for each month, both within the month and cumulatively.

    A theta sketch keeps the smallest hashes, regardless of row order and duplicates. The default
    size is exact up to 16,384 brands and has a standard error of 0.8% above that.
    """
    monthly_sketches = silver.groupBy("year", "month").agg(
        F.count("*").alias("row_count"),
        F.theta_sketch_agg("make", log_sketch_size).alias("brands"),
    )
    cumulative = F.theta_union_agg("brands", log_sketch_size).over(
        Window.orderBy("year", "month")
    )
    # Self-union trims the sketch, which may otherwise retain extra hashes depending on row order.
    trimmed = F.theta_union("brands", "brands", log_sketch_size)
    return monthly_sketches.select(
        "year",
        "month",
        "row_count",
        F.theta_sketch_estimate(trimmed).alias("active_brands"),
        F.theta_sketch_estimate(cumulative).alias("brands_to_date"),
    )


def estimate_quantity_quantiles(
    silver: DataFrame, sketch_size: int = 8192
) -> DataFrame:
    """Estimate the median and upper quantiles of quantity per year.

    A KLL sketch of the default size has a rank error of about 0.04%. Unlike ``percentile_approx``
    it does not convert to doubles, so each estimate is a quantity that occurs in the data.
    """
    yearly_sketches = silver.groupBy("year").agg(
        F.count("*").alias("row_count"),
        F.kll_sketch_agg_bigint("quantity", sketch_size).alias("quantities"),
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("quantities", F.lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    return yearly_sketches.select("year", "row_count", *quantiles)


def find_hot_brands(
    requests: DataFrame, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Find brands that account for at least ``share`` of the requests that specify a brand.

    No brand below ``share - error`` is reported, and counts are off by at most ``error`` of the total.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and less than the share")
    # A frequent-items sketch with k counters miscounts by at most 3.5 / k of the rows. Sizing it for
    # half the error and filtering at share - error / 2 satisfies both guarantees.
    num_counters = math.ceil(3.5 / (error / 2))
    max_results = min(num_counters, math.ceil(1 / (share - error)))
    brand = F.col("path_parameters.manufacturer")
    top_k = F.call_function(
        "approx_top_k", brand, F.lit(max_results), F.lit(num_counters)
    )
    return (
        requests.filter(brand != "")
        .agg(F.count("*").alias("requests"), top_k.alias("frequent"))
        .select(
            "requests", F.inline("frequent").alias("manufacturer", "estimated_requests")
        )
        .filter(F.col("estimated_requests") >= F.col("requests") * (share - error / 2))
        .drop("requests")
    )
