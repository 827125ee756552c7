"""Test gold-layer metrics and dashboard reports against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from forecourt.functions.numbers import round_two_decimals
from forecourt.operators import gold, reports
from tests import small_market
from tests.support import rows, make_sales_df


@pytest.fixture
def silver(spark):
    return make_sales_df(spark, small_market.ROWS)


def collect_ordered_rows(df, *columns):
    """Collect the given columns in output order, asserting that the order matches ``row_no``."""
    collected_rows = df.collect()
    assert [row.row_no for row in collected_rows] == list(
        range(1, len(collected_rows) + 1)
    )
    return [tuple(row[name] for name in columns) for row in collected_rows]


def test_market_leaders_sums_shares_and_skips_ranks_after_ties(silver):
    assert rows(gold.market_leaders(silver)) == [
        (2014, "Alpha", 60, 60.0, 1),
        (2014, "Beta", 40, 40.0, 2),
        (2014, "Zero", 0, 0.0, 3),
        (2015, "Alpha", 50, 77.5, 1),
        (2015, "Beta", 50, 62.5, 1),
        (2015, "Nova", 20, 40.0, 3),
        (2015, "Zero", 10, 20.0, 4),
        (2016, "Alpha", 60, 75.0, 1),
        (2016, "Nova", 40, 50.0, 2),
        (2017, "Beta", 10, None, 2),
        (2017, "Nova", 40, 80.0, 1),
        (2018, "Zero", 0, 0.0, 1),
    ]


def test_yoy_growth_requires_sales_in_previous_calendar_year(silver):
    assert rows(gold.yoy_growth(silver).filter("year > 2014")) == [
        (2015, "Alpha", 50, 60, -16.67),
        (2015, "Beta", 50, 40, 25.0),
        (2015, "Nova", 20, None, None),
        (2015, "Zero", 10, 0, None),
        (2016, "Alpha", 60, 50, 20.0),
        (2016, "Nova", 40, 20, 100.0),
        (2017, "Beta", 10, None, None),
        (2017, "Nova", 40, 40, 0.0),
        (2018, "Zero", 0, None, None),
    ]


def test_concentration_is_null_in_a_year_without_sales(silver):
    assert rows(gold.brand_concentration(silver)) == [
        (2014, 3, 5200.0, 60.0),
        (2015, 4, 3254.44, 38.46),
        (2016, 2, 5200.0, 60.0),
        (2017, 2, 6800.0, 80.0),
        (2018, 1, None, None),
    ]


def test_moderate_concentration_band_has_inclusive_bounds(spark):
    hhi_values = [1499.99, 1500.0, 2500.0, 2500.01, None]
    bands = spark.range(1).select(
        *[gold.concentration_band(F.lit(hhi)) for hhi in hhi_values]
    )
    assert rows(bands) == [("competitive", "moderate", "moderate", "high", None)]


def test_round_two_decimals_uses_binary_value_and_rounds_half_away_from_zero(spark):
    values = spark.range(1).select(
        *[round_two_decimals(F.lit(x)) for x in (1.005, 0.125, -0.125)]
    )
    assert rows(values) == [(1.0, 0.13, -0.13)]


def test_resent_row_increases_units_but_not_brand_count(silver):
    trend = rows(gold.monthly_trend(silver))
    assert len(trend) == 6 and (2016, 1, 100, 2) in trend and (2018, 1, 0, 1) in trend


def test_zero_sales_year_counts_as_entry_year(silver):
    assert rows(gold.emerging_brands(silver)) == [
        (2015, "Nova", 2015, 20, None),
        (2016, "Nova", 2015, 40, 100.0),
        (2017, "Nova", 2015, 40, 0.0),
    ]
    assert gold.emerging_brands(silver, since=2014).count() == 12


def test_counts_new_retained_returning_and_exited_brands(silver):
    assert rows(gold.entries_and_exits(silver)) == [
        (2014, 3, 3, 0, 0, 0, 100),
        (2015, 4, 1, 3, 0, 0, 20),
        (2016, 2, 0, 2, 0, 2, 0),
        (2017, 2, 0, 1, 1, 1, 0),
        (2018, 1, 0, 0, 1, 2, 0),
    ]


def test_deduplicating_resent_rows_can_change_rankings(silver):
    leaders = gold.deduplicated_market_leaders(silver).filter("year = 2016")
    assert rows(leaders) == [
        (2016, "Alpha", 60, 20, 1, 2),
        (2016, "Nova", 40, 40, 2, 1),
    ]


@pytest.mark.parametrize("limit", [1, 3, None])
def test_reports_break_ties_by_name_without_changing_ranks(silver, limit):
    leaders = [("Alpha", 1), ("Beta", 1), ("Nova", 3), ("Zero", 4)]
    assert (
        collect_ordered_rows(
            reports.get_top_leaders(silver, 2015, limit), "make", "ranking"
        )
        == leaders[:limit]
    )
    brands_by_growth = [("Beta",), ("Alpha",), ("Nova",), ("Zero",)]
    assert (
        collect_ordered_rows(reports.rank_brands_by_growth(silver, 2015, limit), "make")
        == brands_by_growth[:limit]
    )


def test_time_series_reports_are_sorted(silver):
    assert collect_ordered_rows(reports.get_latest_months(silver, 5), "year", "month")[
        3:
    ] == [(2015, 2), (2015, 1)]
    oldest_first = reports.get_concentration_history(silver, newest_first=False)
    assert collect_ordered_rows(oldest_first, "year", "band")[::4] == [
        (2014, "high"),
        (2018, None),
    ]
    trend = reports.get_brand_trend(silver, ["Alpha", "alpha"], limit=None)
    assert collect_ordered_rows(trend, "year_month", "quantity")[-2:] == [
        ("2016-01", 20),
        ("2016-01", 40),
    ]


def test_leaderboard_includes_ties_at_cutoff(silver):
    leaderboard = reports.build_leaderboard(gold.yearly_units(silver), places=1).filter(
        "year = 2015"
    )
    assert rows(leaderboard) == [(2015, "Alpha", 50, 1), (2015, "Beta", 50, 1)]
