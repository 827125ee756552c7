"""Predict which new brands will still be selling years after entry, trained on earlier entrants."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import sum_or_zero
from forecourt.runtime.scratch import materialize

SURVIVAL_YEARS = 4

_TYPICAL_UNITS = 20
_MAX_SPORADIC_MONTHS = 3
_OCTOBER_BIT = 1 << 9
# Round the weights, because the order of distributed summation changes their last digits.
_WEIGHT_DIGITS = 6


def build_entrant_features(
    silver_df: DataFrame, survival_years: int = SURVIVAL_YEARS
) -> DataFrame:
    """Return each brand's ``entry_year``, ``survived`` label and ``features`` array.

    The features use only the brand's own data from its entry year and the following year.
    """
    year = F.col("year")
    month = F.col("month")
    age = F.col("age")
    month_bit = F.when(month.between(1, 12), F.expr("shiftleft(1, int(month) - 1)"))
    yearly_df = silver_df.groupBy("make", "year").agg(
        F.count("*").alias("rows"),
        F.sum("quantity").alias("units"),
        F.bit_or(month_bit).alias("months"),
    )
    entry_year = F.min(year).over(Window.partitionBy("make"))
    with_age_df = yearly_df.withColumn("age", F.try_subtract(year, entry_year))
    early_year_aggs = [
        sum_or_zero(F.when(age == index, F.col(name))).alias(f"{prefix}_{name}")
        for index, prefix in enumerate(["first", "second"])
        for name in ("rows", "units", "months")
    ]
    brands_df = with_age_df.groupBy("make").agg(
        F.min(year).alias("entry_year"),
        F.bool_or(age.eqNullSafe(survival_years) & (F.col("units") > 0)).alias(
            "survived"
        ),
        *early_year_aggs,
    )
    return brands_df.select(
        "make", "entry_year", "survived", _build_feature_array().alias("features")
    )


def _build_feature_array() -> Column:
    """Build separate features for regularly reporting brands and for sporadic spelling variants.

    A regular brand tends to survive if it is large and still reports late in its second year. A
    variant tends to recur if it is frequent or differs from a large brand's name only by case.
    """
    row_count = F.col("first_rows") + F.col("second_rows")
    log_size = F.log1p(
        (F.col("first_units") + F.col("second_units")) / row_count
    ) - math.log(_TYPICAL_UNITS)
    active_months = F.bit_count("first_months") + F.bit_count("second_months")
    is_regular = (active_months > _MAX_SPORADIC_MONTHS).cast("double")
    stopped_reporting = (F.col("second_months") < _OCTOBER_BIT).cast("double")
    is_single_case = F.col("make").isin(F.upper("make"), F.lower("make")).cast("double")
    return F.array(
        is_regular,
        is_regular * log_size,
        is_regular * stopped_reporting,
        (1 - is_regular) * F.log(row_count),
        (1 - is_regular) * (is_single_case - 0.5),
        (1 - is_regular) * is_single_case * log_size,
    )


def predict_survival(
    silver_df: DataFrame,
    train_years: tuple[int, int] = (2008, 2014),
    score_years: tuple[int, int] = (2015, 2019),
    survival_years: int = SURVIVAL_YEARS,
) -> DataFrame:
    """Fit a logistic regression on entrants in ``train_years`` and score those in ``score_years``.

    Both ranges of entry years are inclusive. The ``survived`` label is included for evaluation.
    """
    entry_year = F.col("entry_year")
    is_train = entry_year.between(*train_years)
    is_scored = entry_year.between(*score_years)
    brands_df = materialize(
        build_entrant_features(silver_df, survival_years).filter(is_train | is_scored)
    )
    probability = _fit_logistic_regression(brands_df.filter(is_train)).alias(
        "survival_probability"
    )
    return brands_df.filter(is_scored).select(
        "make", "entry_year", "survived", probability
    )


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Return the fitted probability expression, or the smoothed base rate if a class is missing."""
    total_count, survivor_count = train_df.agg(
        F.count("*"), F.count_if("survived")
    ).first()
    if survivor_count in (0, total_count):
        return F.lit((survivor_count + 1) / (total_count + 2))
    labelled_df = train_df.select(
        array_to_vector("features").alias("features"),
        F.col("survived").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=25).fit(labelled_df)
    log_odds = F.lit(round(model.intercept, _WEIGHT_DIGITS))
    for index, weight in enumerate(model.coefficients.toArray().tolist()):
        log_odds += F.col("features")[index] * round(weight, _WEIGHT_DIGITS)
    return 1 / (1 + F.exp(-log_odds))
