"""Tests for lookups and KPIs over the serving rows of the small_market dataset."""

import json

import pytest

from forecourt import schemas
from forecourt.operators import kpis, lookups
from forecourt.operators.figures import get_latest_serving_records
from forecourt.queries.serving import brand_documents
from forecourt.sources.snapshot import Snapshot
from tests import odd_snapshot, small_market
from tests.support import at, rows, make_sales_df, table


@pytest.fixture
def serving(spark):
    return get_latest_serving_records(make_sales_df(spark, small_market.ROWS)).select(
        *schemas.SERVING.names
    )


def test_latest_record_is_served_even_if_quantity_is_lower(serving):
    assert [
        tuple(row) for row in lookups.get_brand_history(serving, "Alpha").collect()
    ] == [
        (1, "Alpha", "2014-01", 60, 60.0),
        (2, "Alpha", "2015-01", 30, 37.5),
        (3, "Alpha", "2015-02", 20, 40.0),
        (4, "Alpha", "2016-01", 20, 25.0),
    ]


def test_month_123_collides_with_december_key(spark):
    records = [
        (2020, 12, "A", 1, 9.0),
        (2020, 123, "A", 2, None),
        (2020, 12, "A", 2, -1.0),
    ]
    serving_df = get_latest_serving_records(make_sales_df(spark, records))
    assert rows(serving_df, *schemas.SERVING.names) == [("A", "2020-12", 2, -1.0)]


@pytest.mark.parametrize(
    ("brand", "prefix", "count"),
    [("Alpha", "2015", 2), ("Alpha", "201", 4), ("Alpha", "", 4), ("Alpha", "20_5", 0)]
    + [("alpha", None, 0), ("Alpha ", None, 0)],
)
def test_brand_names_and_prefixes_match_exactly(serving, brand, prefix, count):
    assert lookups.get_brand_history(serving, brand, prefix).count() == count


def test_ties_are_broken_by_name_and_earliest_month(serving):
    assert rows(kpis.brand_group_overview(serving, ["Nova", "Beta", "Unknown"])) == [
        (200, "Beta", 54.5)
    ]
    nova_df = kpis.kpis_by_brand_and_period(serving).filter(
        "manufacturer = 'Nova' AND period = 'all'"
    )
    assert rows(nova_df, "total_units", "best_month") == [(100, "2016-01")]


def test_empty_or_zero_unit_groups_return_nulls(serving):
    assert rows(kpis.brand_group_overview(serving, ["Unknown"])) == [(0, None, None)]
    assert rows(kpis.distribution(serving.filter("quantity = 0"), ["Zero"])) == [
        ("Zero", 0, None)
    ]


@pytest.mark.parametrize("unknown_brands", [0, 1000])
def test_brand_filter_returns_same_rows_for_small_and_large_lists(
    spark, serving, unknown_brands
):
    names = [*map(str, range(unknown_brands)), "Nova", "Nova", None]
    serving = serving.union(table(spark, schemas.SERVING, [(None, "2020-01", 1, None)]))
    brands_df = table(spark, schemas.BRAND_LIST, [(name,) for name in names])
    assert rows(lookups.filter_by_brands(serving, brands_df)) == rows(
        serving.filter("manufacturer = 'Nova'")
    )


def test_requests_are_routed_and_deduplicated(spark, serving):
    brand_route = "GET /sales/{manufacturer}"
    requests = [
        (1, at(0), "GET /sales", {"manufacturer": "Alpha"}, None),
        (2, at(0), brand_route, {"manufacturer": ""}, None),
        (3, at(0), brand_route, {"manufacturer": "Alpha"}, {"year": "2015"}),
        (3, at(0), brand_route, {"manufacturer": "Alpha"}, {"year": "2015"}),
        (4, at(0), brand_route, {"manufacturer": "Alpha"}, {"year": "2015-011"}),
    ]
    assert rows(
        lookups.build_request_responses(
            table(spark, schemas.LOOKUP_REQUESTS, requests), serving
        )
    ) == [
        (1, "list", 200, 4, None, None, None),
        (2, "list", 200, 4, None, None, None),
        (3, "brand", 200, 2, 50, "2015-01", "2015-02"),
        (4, "brand", 404, 0, None, None, None),
    ]


def test_brand_documents_round_trip_to_ordered_rows(spark, tmp_path):
    folder = odd_snapshot.write_edge_case_snapshot(tmp_path)
    expected = {}
    for row in sorted(
        Snapshot(spark, folder).serving().collect(), key=lambda row: row.year_month
    ):
        expected.setdefault(row.manufacturer, []).append(row.asDict())

    documents = brand_documents(spark, folder).collect()
    assert sorted(row.manufacturer for row in documents) == sorted(expected)
    for name, count, history, document in documents:
        assert [sale.asDict() for sale in history] == expected[name] and count == len(
            history
        )
        response = {"manufacturer": name, "count": count, "sales": expected[name]}
        assert json.loads(document) == response
