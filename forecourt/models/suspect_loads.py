"""Flag loads that pass validation but are anomalous compared with the loads in bronze.

Each row is checked for a few anomaly signals. Bronze provides each signal's baseline rate and its
variation between loads. A new load is suspect if a signal occurs far more often than the baseline
explains, so a single outlier in a small load is tolerated but a shifted column is not.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import DEFAULT_YEARS, is_calendar_month
from forecourt.operators.joins import join_null_safe
from forecourt.runtime.scratch import materialize

# An outlier is more than this factor above or below a baseline built from at least this many rows.
_OFF_FACTOR, _MIN_WITNESSES = 4, 3


@dataclass(frozen=True)
class LoadAnomalyModel:
    """Baseline statistics of normal loads.

    ``brands`` sums the log quantities of each brand and year, and ``markets`` the log market sizes
    of each year. ``norms`` has one row per signal, with its ``usual_rate`` and its ``correlation``
    between the rows of a load. Months outside the ``years`` are implausible.
    """

    brands: DataFrame
    markets: DataFrame
    norms: DataFrame
    years: range


def fit(bronze: DataFrame, years: range = DEFAULT_YEARS) -> LoadAnomalyModel:
    """Fit the model on bronze, treating rows with the same ``ingested_at`` as one load."""
    agg_exprs = [
        agg_func(metric).alias(f"{name}_{suffix}")
        for name, metric in _build_log_metrics().items()
        for suffix, agg_func in (("sum", F.sum), ("count", F.count))
    ]
    # Pool each year with the previous one, so that January of a new year also has a baseline.
    baseline_years = F.explode(F.array("year", F.try_add("year", F.lit(1))))
    yearly = (
        bronze.groupBy("make", "year")
        .agg(*agg_exprs)
        .withColumn("year", baseline_years)
    )
    pooled = materialize(_sum_log_metrics(yearly, "make", "year"))
    brands = pooled.drop("market_sum", "market_count")
    markets = materialize(
        _sum_log_metrics(pooled.select("year", "market_sum", "market_count"), "year")
    )
    signal_counts = _count_anomaly_signals(
        bronze, "ingested_at", brands, markets, years, own_rows=1
    )

    total_hits = F.sum("hits")
    total_rows = F.sum("rows")
    rate = (total_hits + 0.5) / (total_rows + 1)
    # Pearson's statistic exceeds the load count by roughly the correlation times the row count.
    pearson = (
        F.sum(F.pow("hits", 2) / F.col("rows")) - F.pow(total_hits, 2) / total_rows
    )
    overdispersion = F.try_divide(
        pearson / (rate * (1 - rate)) - F.count("*"), total_rows - F.count("*")
    )
    correlation = F.least(F.greatest(overdispersion, F.lit(0.0)), F.lit(1.0))
    baselines = signal_counts.groupBy("sign").agg(
        rate.alias("usual_rate"), correlation.alias("correlation")
    )
    return LoadAnomalyModel(brands, markets, materialize(baselines), years)


def score(
    model: LoadAnomalyModel,
    valid_df: DataFrame,
    false_alarm_rate: float = 0.001,
    excused: Sequence[str] = (),
) -> DataFrame:
    """Return each ``load_id`` with its ``suspicion``, top signal (``sign``) and ``is_suspect``.

    The score is the negative log of the Chernoff bound on the probability that a normal load of
    this size shows the signal this often. A load with no signal above its baseline rate scores 0
    and has a null ``sign``. Signals listed in ``excused`` are ignored.
    """
    rate = F.col("hits") / F.col("rows")
    baseline_rate = F.col("usual_rate")
    kl_divergence = rate * F.log(rate / baseline_rate) + F.coalesce(
        (1 - rate) * F.log((1 - rate) / (1 - baseline_rate)), F.lit(0.0)
    )
    effective_sample_size = F.col("rows") / (
        1 + (F.col("rows") - 1) * F.col("correlation")
    )
    signal_score = F.struct(
        (effective_sample_size * kl_divergence).alias("suspicion"),
        "sign",
        (rate * 100).alias("sign_pct"),
        (baseline_rate * 100).alias("usual_pct"),
    )
    threshold = math.log(len(_build_anomaly_signals(model.years, 0)) / false_alarm_rate)
    return (
        _count_anomaly_signals(
            valid_df, "load_id", model.brands, model.markets, model.years, own_rows=0
        )
        .join(model.norms, "sign", "left")
        .groupBy("load_id", F.col("rows").alias("valid_rows"))
        .agg(
            F.max(
                F.when(
                    (rate > baseline_rate) & ~F.col("sign").isin(*excused), signal_score
                )
            ).alias("worst")
        )
        .select("load_id", "valid_rows", "worst.*")
        .fillna({"suspicion": 0.0})
        .withColumn("is_suspect", F.col("suspicion") > threshold)
    )


def _sum_log_metrics(df: DataFrame, *keys: str) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sum_exprs)


def _build_log_metrics() -> dict[str, Column]:
    """Build expressions for a row's log quantity and the log market size its share implies."""
    return {"size": F.log1p("quantity"), "market": F.log("quantity") - F.log("pct")}


def _build_anomaly_signals(years: range, own_rows: int) -> dict[str, Column]:
    """Build the signal predicates. ``own_rows`` is 1 to leave a row out of its own baseline."""

    def is_outlier(metric: str) -> Column:
        value = _build_log_metrics()[metric]
        sample_size = F.col(f"{metric}_count") - own_rows
        baseline = F.try_divide(F.col(f"{metric}_sum") - own_rows * value, sample_size)
        return (sample_size >= _MIN_WITNESSES) & (
            F.abs(value - baseline) > math.log(_OFF_FACTOR)
        )

    return {
        "unknown_brand": F.coalesce("size_count", F.lit(0)) <= own_rows,
        "quantity_off_level": is_outlier("size"),
        "share_off_market": is_outlier("market"),
        "implausible_month": ~is_calendar_month(F.col("year"), F.col("month"), years),
        "implausible_share": ~F.col("pct").between(0, 100),
        "missing_share": F.col("pct").isNull(),
        "zero_quantity": F.col("quantity") == 0,
    }


def _count_anomaly_signals(
    df: DataFrame,
    load_col: str,
    brands: DataFrame,
    markets: DataFrame,
    years: range,
    own_rows: int,
) -> DataFrame:
    """Count the total ``rows`` and the flagged rows (``hits``) per load and signal."""
    with_baselines = join_null_safe(
        join_null_safe(df, brands, ["make", "year"]), markets, ["year"]
    )
    signals = _build_anomaly_signals(years, own_rows)
    return (
        with_baselines.groupBy(load_col)
        .agg(
            F.count("*").alias("rows"),
            *[F.count_if(s).alias(name) for name, s in signals.items()],
        )
        .unpivot([load_col, "rows"], list(signals), "sign", "hits")
    )
