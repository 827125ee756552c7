import zlib

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.corpus import read_labels
from forecourt.llm.quality_ranker import (
    classify_quality,
    fit_weights,
    rank_by_preferences,
)
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def make_preferences_df(spark, rows):
    return spark.createDataFrame(rows, "preferred long, rejected long")


@pytest.fixture(scope="module")
def docs(spark):
    # Corrupt every fourth text to create low-quality examples.
    texts = [
        generate_text(n, 40 + n).replace(" ", " " if n % 4 else "$$$ ")
        for n in range(100)
    ]
    return make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()])


def test_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    features_a, features_b = rng.normal(size=(2, 20_000, 3))
    a_preferred = (
        rng.logistic(size=len(features_a)) < (features_a - features_b) @ true_weights
    )[:, None]
    fitted_weights = fit_weights(
        np.where(a_preferred, features_a, features_b),
        np.where(a_preferred, features_b, features_a),
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_scores_unseen_documents_and_edge_case_rows(spark, docs):
    labels = [(n, int(n % 4 > 0)) for n in range(60)] + [
        (1, None),
        (2, 0),
        (None, 0),
        (5000, 1),
    ]
    scored_rows = classify_quality(docs, make_labels_df(spark, labels)).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == 100 + len(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert all((scores[n] >= 0.3) == (n % 4 > 0) for n in range(60, 100))
    assert (
        scores[900] == scores[901]
        and len({r.score for r in scored_rows if r.doc_id == 906}) == 1
    )


def test_rejects_requested_share_of_documents(spark, docs):
    labels_df = make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(60)])
    scored_df = classify_quality(
        docs.filter("doc_id < 100"), labels_df, reject_share=0.6, max_examples=30
    )
    assert scored_df.filter("predicted = 0").count() in (59, 60)


@pytest.mark.parametrize("known, predicted", [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_scores_are_equal_without_training_pairs(spark, docs, known, predicted):
    ((_, actual_prediction),) = {
        row[1:]
        for row in classify_quality(docs, make_labels_df(spark, known)).collect()
    }
    assert actual_prediction == predicted


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_quality(
            make_documents_df(spark, []), make_labels_df(spark, [(1, 1)])
        ).collect()
        == []
    )
    assert rank_by_preferences(
        make_documents_df(spark, []), make_preferences_df(spark, [(1, 2)]), 0.5
    ).isEmpty()


def test_ranks_unseen_documents_from_sampled_preference_pairs(spark, docs):
    pairs = [(good, bad) for good in range(60) if good % 4 for bad in range(0, 60, 4)]
    preferences_df = make_preferences_df(
        spark, [*pairs, *[(1, 0)] * 500, (907, 4), (906, 900), (None, 1), (2, 2)]
    )
    scored_rows = rank_by_preferences(
        docs, preferences_df, reject_share=0.5, max_pairs=200
    ).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    corrupted_ids = range(60, 100, 4)
    clean_ids = [n for n in range(60, 100) if n % 4]
    assert len(scored_rows) == 100 + len(make_edge_case_rows())
    assert max(scores[n] for n in corrupted_ids) < min(scores[n] for n in clean_ids)
    assert sum(row.predicted for row in scored_rows) == pytest.approx(
        len(scored_rows) / 2, abs=2
    )


def test_scores_are_equal_without_valid_preferences(spark, docs):
    preferences_df = make_preferences_df(
        spark, [(1, 1), (None, 2), (3, None), (5000, 4)]
    )
    assert {
        row[1:] for row in rank_by_preferences(docs, preferences_df, 0.5).collect()
    } == {(0.3, 1)}


def test_per_class_recall_is_high_on_held_out_documents(spark, data_dir):
    labels = collect_by_doc_id(read_labels(spark, f"{data_dir}/sf0.1"), "quality")
    scored_rows = queries.quality_scores(spark, f"{data_dir}/sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    for label in (0, 1):
        predictions = [
            r.predicted
            for r in scored_rows
            if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) > 0.95 * len(predictions) > 50
