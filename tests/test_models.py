"""Tests for the models' holdout accuracy and invariants."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.models import forecast, imputation, segments, survival, suspect_loads
from forecourt.operators import gate
from forecourt.operators.figures import get_monthly_quantities
from forecourt.queries.health import audited_load_screening
from forecourt.sources.snapshot import Snapshot
from tests.support import assert_same_rows, rows, make_sales_df


@pytest.fixture(scope="module")
def snapshot(spark, data_dir):
    return Snapshot(spark, f"{data_dir}/sf0.01")


def figures(spark, records):
    return get_monthly_quantities(make_sales_df(spark, records))


def build_full_year_records(make, monthly_units, years=(2020,)):
    return [
        (year, month, make, units)
        for year in years
        for month, units in enumerate(monthly_units, 1)
    ]


def test_forecast_beats_prior_year_mean_without_data_leakage(snapshot):
    bronze_df = snapshot.bronze()
    result = forecast.forecast_year(get_monthly_quantities(bronze_df), 2023).collect()
    labeled_rows = [row for row in result if row.actual_units is not None]

    def total_log_error(column):
        return sum(
            abs(math.log1p(row[column]) - math.log1p(row.actual_units))
            for row in labeled_rows
        )

    assert len(labeled_rows) >= 1000 and total_log_error(
        "forecast_units"
    ) <= 0.9 * total_log_error("baseline_units")
    assert all(0 <= row.forecast_units < math.inf for row in result)

    history_df = bronze_df.where("year < 2023").repartition(5)
    history_only_forecast_df = forecast.forecast_year(
        get_monthly_quantities(history_df), 2023
    )
    assert rows(history_only_forecast_df, "make", "month", "forecast_units") == sorted(
        row[:3] for row in result
    )


def test_forecast_reproduces_seasonality_and_handles_short_histories(spark):
    monthly_units = [100, 100, 150, 100, 100, 100, 60, 100, 100, 100, 100, 130]
    history = build_full_year_records("Steady", monthly_units, range(2018, 2023))
    history += [(2022, 5, "Once", 0), (2021, 5, "Gone", 9), (2023, 2, "Once", 4)]
    history += [
        (2022, 13, "Odd", 3),
        (2022, 12, "Huge", 2**63 - 1),
        (2023, 1, "Later", 1),
    ]
    result = rows(forecast.forecast_year(figures(spark, history), 2023))
    assert [row[0] for row in result] == ["Huge"] * 12 + ["Once"] * 12 + ["Steady"] * 12
    assert all(0 <= row[2] < math.inf for row in result)
    assert [row[2] for row in result[24:]] == pytest.approx(monthly_units, rel=0.01)
    assert [row[3:] for row in result[12:15]] == [(0.0, None), (0.0, 4), (0.0, None)]


def test_imputation_recovers_held_out_months_when_shares_are_constant(spark):
    records = [
        (2020, m, f"B{size}", size * (m + 3))
        for size in range(6)
        for m in (1, 2, 3, 5, 6)
    ]
    held_out = [
        row for row in records if (row[1], row[2]) in {(2, "B0"), (3, "B2"), (5, "B5")}
    ]
    observed_df = figures(spark, [row for row in records if row not in held_out])
    expected = [
        (make, year, month, float(units)) for year, month, make, units in held_out
    ]
    assert_same_rows(imputation.impute_missing_months(observed_df).collect(), expected)


def test_brands_are_assigned_to_nearest_centroid(snapshot):
    monthly_df = get_monthly_quantities(snapshot.bronze())
    monthly_pdf = monthly_df.toPandas()
    means = (
        monthly_pdf.groupby(["make", monthly_pdf.period % 12])
        .quantity.mean()
        .unstack()
        .dropna()
    )
    means = means[means.sum(axis=1) > 0]
    profiles = means.div(means.sum(axis=1), axis=0)

    result = (
        segments.cluster_seasonal_profiles(monthly_df)
        .toPandas()
        .set_index("make")
        .sort_index()
    )
    assert list(result.index) == list(profiles.index)
    assert list(result.peak_month) == list(means.idxmax(axis=1) + 1)
    centroids = profiles.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        distances[np.arange(len(result)), result.segment], result.distance
    )
    assert np.mean(distances.min(axis=1) >= result.distance - 1e-12) >= 0.95


@pytest.mark.parametrize("shapes", [0, 1, 2, 4])
def test_identical_profiles_share_a_segment_and_rare_profiles_get_their_own(
    spark, shapes
):
    history = build_full_year_records("Idle", [0] * 12) + build_full_year_records(
        "Short", [1] * 11
    )
    for peak in range(shapes):
        for scale in range(1, 30 if peak == 0 else 2):
            monthly_units = [scale * (7 + (month == peak)) for month in range(12)]
            history += build_full_year_records(f"{peak} times {scale}", monthly_units)
    result = segments.cluster_seasonal_profiles(figures(spark, history)).collect()
    groups = {(row.peak_month, row.segment) for row in result}
    assert sorted(peak for peak, _ in groups) == list(range(1, shapes + 1))
    assert sorted(segment for _, segment in groups) == list(range(shapes))
    assert all(row.distance < 1e-12 for row in result)


def test_survival_model_meets_auc_threshold_without_data_leakage(snapshot):
    bronze_df = snapshot.bronze()
    scored_df = survival.predict_survival(bronze_df)
    scored_pdf = scored_df.toPandas()
    pos_scores = scored_pdf.survival_probability[scored_pdf.survived].to_numpy()[
        :, None
    ]
    neg_scores = scored_pdf.survival_probability[~scored_pdf.survived].to_numpy()
    assert (
        len(scored_pdf) >= 100
        and np.mean((pos_scores > neg_scores) + (pos_scores == neg_scores) / 2) >= 0.7
    )

    early_years_df = bronze_df.join(
        scored_df.select("make", "entry_year"), "make", "left"
    ).where("entry_year IS NULL OR year <= entry_year + 1")
    early_scored_df = survival.predict_survival(early_years_df.drop("entry_year"))
    assert rows(early_scored_df.drop("survived")) == rows(scored_df.drop("survived"))


def test_survival_falls_back_to_smoothed_rate_without_both_classes(spark):
    history = [
        (2010, 1, "Old", 5),
        (-(2**63), 99, "Ancient", 1),
        (2**63 - 1, 1, "Ancient", 1),
    ]
    history += [
        (2015, 1, "A", 0),
        (2019, 1, "A", 1),
        (2015, 1, "B", 9),
        (2019, 1, "B", 0),
    ]
    result = survival.predict_survival(make_sales_df(spark, history))
    assert rows(result) == [("A", 2015, True, 1 / 3), ("B", 2015, False, 1 / 3)]


def test_corrupted_loads_are_flagged_with_correct_signal_and_clean_loads_pass(snapshot):
    # These faults are synthetic. Each is injected into a copy of every real load.
    faults = {
        "none": {},
        "quantity_off_level": {
            "quantity": F.expr("quantity * 10"),
            "pct": F.expr("pct * 10"),
        },
        "share_off_market": {"pct": F.expr("pct / 100")},
        "implausible_month": {"year": F.col("month"), "month": F.col("year")},
        "unknown_brand": {"make": F.reverse("make")},
        "missing_share": {"pct": F.lit(None).cast("double")},
    }
    model = suspect_loads.fit(snapshot.bronze())
    valid_df = gate.get_valid_rows(gate.validate_rows(snapshot.feed()))
    for signal, overrides in faults.items():
        scores_df = suspect_loads.score(model, valid_df.withColumns(overrides)).where(
            "valid_rows >= 8"
        )
        predictions = scores_df.select("is_suspect", "sign").collect()
        if overrides:
            assert (
                np.mean([prediction == (True, signal) for prediction in predictions])
                >= 0.9
            ), signal
        else:
            assert (
                np.mean([prediction.is_suspect for prediction in predictions]) <= 0.01
            )


def test_suspect_load_flags_mostly_agree_with_audit_labels(snapshot):
    loads_pdf = audited_load_screening(snapshot.spark, snapshot.location).toPandas()
    flag_rates = loads_pdf.groupby("verdict").is_suspect.mean()
    assert flag_rates["wrong"] >= 0.7 and flag_rates["sound"] <= 0.02


def test_no_load_is_flagged_without_training_history(spark):
    load_df = make_sales_df(spark, [(1, 99, "A", 0, -5.0)]).withColumn(
        "load_id", F.lit(1)
    )
    scores_df = suspect_loads.score(
        suspect_loads.fit(make_sales_df(spark, [])), load_df
    )
    assert rows(scores_df) == [(1, 1, 0.0, None, None, None, False)]
