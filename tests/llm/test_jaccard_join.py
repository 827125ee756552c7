import random
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import jaccard_join, queries
from forecourt.llm.corpus import read_documents
from forecourt.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from forecourt.llm.parity_sketch import SimilarityConfig, compute_folded_sketch
from forecourt.runtime.session import override_conf as session_settings
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_shingles,
)
from tests.support import get_executed_plan


def brute_force_classes(rows):
    shingle_sets = [get_shingles(row[1]) for row in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_id_by_label = {}
    for doc_id, label in sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    ):
        min_id_by_label.setdefault(label, doc_id)
    return Counter(
        (row[0], len(shingles), min_id_by_label.get(label))
        for row, shingles, label in zip(rows, shingle_sets, labels)
    )


def collect_duplicate_classes(spark, rows):
    return Counter(
        map(tuple, cluster_near_duplicates(make_documents_df(spark, rows)).collect())
    )


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 2200),
    st.floats(0, 1),
    st.sampled_from([30, 75, 90, 100]),
    st.integers(0),
)
def test_sets_at_threshold_share_a_block_within_both_distance_bounds(
    n_shared, split_ratio, threshold_pct, seed
):
    n_differing = n_shared * 100 // threshold_pct - n_shared
    hashes = np.random.default_rng(seed).integers(
        2**64, size=n_shared + n_differing, dtype=np.uint64
    )
    n_left_only = round(split_ratio * n_differing)
    shingle_sets = np.sort(hashes[: n_shared + n_left_only]), np.sort(
        hashes[n_left_only:]
    )
    left_sketches, right_sketches = (
        SimilarityConfig(threshold_pct).sketches(shingles, 2)
        for shingles in shingle_sets
    )
    assert any(
        len(np.intersect1d(a, b))
        >= max(1, len(a) - max_distance_a, len(b) - max_distance_b)
        for max_distance_a, a in left_sketches
        for max_distance_b, b in right_sketches
    )
    differing_bits = compute_folded_sketch(
        shingle_sets[0].tobytes()
    ) ^ compute_folded_sketch(shingle_sets[1].tobytes())
    assert np.unpackbits(differing_bits.view(np.uint8)).sum() <= n_differing


def test_sets_hashed_to_one_block_still_share_a_key():
    hashes = np.array([1, 2, 4, 8], np.uint64)
    left_sketches, right_sketches = (
        SimilarityConfig().sketches(shingles, 2) for shingles in (hashes, hashes[:3])
    )
    assert len(np.intersect1d(left_sketches[0][1], right_sketches[0][1])) == 1


def test_clusters_threshold_pairs_transitive_matches_and_edge_cases(spark):
    rows = [
        (1, make_numbered_words("a", 0, 7)),
        (2, make_numbered_words("A", 0, 8)),
        (3, make_numbered_words("b", 0, 78)),
        (4, make_numbered_words("b", 0, 104)),
        (5, make_numbered_words("c", 0, 364)),
        (6, make_numbered_words("c", 0, 484)),
        (7, "Two\twords"),
        (8, " two \n WORDS "),
        (9, "É"),
        (10, "é"),
        (11, generate_text("long", 50_000)),
        (None, generate_text("again", 30)),
        *[
            (60 - step, make_numbered_words("d", 10 * step, 10 * step + 100))
            for step in range(30)
        ],
        *make_edge_case_rows(),
    ]
    actual = collect_duplicate_classes(spark, rows)
    assert actual == brute_force_classes(rows)
    assert {
        (2, 4, 1),
        (4, 100, 4),
        (6, 480, 5),
        (8, 1, 7),
        (10, 1, 10),
        (60, 96, 31),
    } <= set(actual)


def test_large_buckets_near_threshold_lose_no_edges_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TILE_NODES", 16)
    monkeypatch.setattr(jaccard_join, "_LINKS_PER_TASK", 50)
    rng = random.Random(3)
    suffixes = [generate_text(f"ending {number}", 14) for number in range(60)]
    rows = [
        (
            doc_id,
            " ".join(
                [
                    generate_text(doc_id % 3, 70),
                    *rng.sample(suffixes, 2),
                    generate_text(doc_id + 9, 2),
                ]
            ),
        )
        for doc_id in range(240)
    ]
    expected = brute_force_classes(rows)
    assert 20 < len({component for _, _, component in expected}) < 236
    assert collect_duplicate_classes(spark, rows) == expected


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = generate_text("original", 200)
    near_duplicates = [
        (doc_id, text + " more" * (doc_id % 7)) for doc_id in range(3, 300)
    ]
    docs = make_documents_df(
        spark, [*near_duplicates, (None, text), *make_edge_case_rows()]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = Counter([3, *range(900, 908), 907, None, None])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected
        assert (
            get_executed_plan(deduplicated_df).count("Exchange hashpartitioning") == 2
        )


def test_empty_input_returns_no_rows(spark):
    assert not collect_duplicate_classes(spark, [])


def test_query_matches_brute_force(spark, data_dir):
    rows = (
        read_documents(spark, f"{data_dir}/sf0.01").select("doc_id", "text").collect()
    )
    actual = queries.near_duplicates(spark, f"{data_dir}/sf0.01").collect()
    assert Counter(map(tuple, actual)) == brute_force_classes(rows)
