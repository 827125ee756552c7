"""Check spelling clusters against brute-force pairwise matching. Misspellings are synthetic."""

import random
import unicodedata
from collections import Counter

from forecourt.operators import gold, spelling
from forecourt.operators.components import connected_components
from forecourt.queries.insights import brand_spelling_clusters, canonical_market_leaders
from forecourt.sources.snapshot import Snapshot
from tests import odd_snapshot
from tests.support import sorted_rows, rows, make_sales_df


def within_one_edit(a, b):
    shorter, longer = sorted([a, b], key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force_clusters(makes):
    counts = Counter(makes)
    normalized = {
        make: "".join(unicodedata.normalize("NFC", make).lower().split())
        for make in counts
    }
    clusters = []
    for make in counts:
        linked = [
            c
            for c in clusters
            if any(within_one_edit(normalized[make], normalized[m]) for m in c)
        ]
        clusters = [c for c in clusters if c not in linked] + [{make}.union(*linked)]
    return sorted_rows(
        (make, counts[make], min(cluster, key=lambda m: (-counts[m], m)), len(cluster))
        for cluster in clusters
        for make in cluster
    )


def create_sales_for_makes(spark, makes):
    return make_sales_df(spark, [(2020, 1, make, 1) for make in makes])


def test_clusters_match_brute_force_on_edge_case_names(spark):
    rng = random.Random(2)
    long_name = "very long remark " * 300
    makes = [
        "".join(rng.choices("abC ", k=rng.randrange(3, 9))) + "x" for _ in range(150)
    ]
    makes += [
        "Caf\u00e9",
        "CAFE\u0301",
        "Ca f\u3000e",
        "Q",
        "\U0001f697",
        "\U0001f697\u200b",
    ]
    makes += ["Swap", "Sawp", long_name + "a", long_name + "b", "z" + long_name + "cc"]
    assert rows(
        spelling.cluster_brand_spellings(create_sales_for_makes(spark, makes))
    ) == brute_force_clusters(makes)


def test_clusters_match_brute_force_on_sample_data(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    makes = [make for (make,) in rows(Snapshot(spark, folder).bronze(), "make")]
    assert rows(brand_spelling_clusters(spark, folder)) == brute_force_clusters(makes)


def test_empty_input_returns_no_clusters(spark):
    assert (
        rows(spelling.cluster_brand_spellings(create_sales_for_makes(spark, []))) == []
    )


def test_misspelled_sales_count_toward_canonical_brand_ranking(spark):
    silver_df = create_sales_for_makes(
        spark, ["Alpha", "Alpha", "alpha", "Alphq", "Beta", "Beta", "Beta"]
    )
    clusters_df = spelling.cluster_brand_spellings(silver_df.filter("make <> 'Beta'"))
    leaders_df = gold.market_leaders_by_canonical_make(silver_df, clusters_df)
    assert rows(leaders_df, "make", "total_units", "ranking") == [
        ("Alpha", 4, 1),
        ("Beta", 3, 2),
    ]


def test_canonical_leaders_match_leaders_of_canonicalized_rows(spark, tmp_path):
    folder = odd_snapshot.write_edge_case_snapshot(tmp_path)
    silver_df = Snapshot(spark, folder).bronze()
    clusters = brute_force_clusters([make for (make,) in rows(silver_df, "make")])
    canonical_df = silver_df.replace(
        {make: canonical for make, _, canonical, _ in clusters}, subset="make"
    )
    assert rows(canonical_market_leaders(spark, folder)) == rows(
        gold.market_leaders(canonical_df)
    )


def test_long_chain_forms_single_connected_component(spark):
    nodes = random.Random(3).sample(range(500), 500)
    edges = [*zip(nodes, nodes[1:]), (700, 701), (701, 700), (800, 800)]
    roots = rows(connected_components(spark.createDataFrame(edges, "a long, b long")))
    assert roots == [(node, 0) for node in range(1, 500)] + [(701, 700)]
