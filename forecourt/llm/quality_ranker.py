"""Score document quality with a Bradley-Terry model trained on preferences or labels.

A document's raw score (its Bradley-Terry ``strength``) is a weighted sum of its text features. The
probability that one document is preferred to another is the sigmoid of their raw score difference.
"""

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import find_run_starts
from forecourt.llm.expressions import text_bytes
from forecourt.llm.steps import make_arrow_udf, store, sample_by_hash

# Each group yields one feature, based on the fraction of the text's bytes in that group.
_CHARACTER_GROUPS = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".",
    ",;:",
    "!?",
    "#*$%&",
    "|<>{}[]\\=_~^",
)
_BYTE_GROUP_MASKS = np.array(
    [[chr(b) in group for group in _CHARACTER_GROUPS] for b in range(256)]
)
_FEATURE_COUNT = len(_CHARACTER_GROUPS) + 9
_QUANTILE_COUNT = 2000
_NEWTON_STEPS, _PENALTY = 30, 1e-4


def extract_text_features(text: bytes) -> np.ndarray:
    """Compute character, word length, repetition and line features over the full text."""
    words = text.split()
    if not words:
        return np.zeros(_FEATURE_COUNT)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    trigram_hashes = (
        word_hashes[:-2] * np.uint64(9)
        + word_hashes[1:-1] * np.uint64(3)
        + word_hashes[2:]
    )
    lines = [stripped for line in text.split(b"\n") if (stripped := line.strip())]

    def duplicate_ratio(values: np.ndarray) -> float:
        return (len(values) - len(find_run_starts(np.sort(values)))) / len(words)

    return np.array(
        [
            *np.sqrt(byte_counts @ _BYTE_GROUP_MASKS / len(text)),
            np.log(len(words)) / 10,
            np.log(word_lengths.mean()),
            np.count_nonzero(word_lengths <= 3) / len(words),
            np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / len(words),
            duplicate_ratio(word_hashes),
            duplicate_ratio(trigram_hashes),
            duplicate_ratio(trigram_hashes) ** 2,
            1 - len(set(lines)) / len(lines),
            sum(line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
        ]
    )


def fit_weights(preferred: np.ndarray, rejected: np.ndarray) -> np.ndarray:
    """Fit weights by minimising the logistic loss on the feature differences of preference pairs.

    Uses Newton's method. A small ridge penalty keeps the weights finite on separable data.
    """
    differences = preferred - rejected
    weights = np.zeros(differences.shape[1])
    ridge = _PENALTY * max(len(differences), 1) * np.eye(len(weights))
    for _ in range(_NEWTON_STEPS):
        error_probs = (1 - np.tanh(differences @ weights / 2)) / 2
        hessian = (
            differences.T * (error_probs * (1 - error_probs))
        ) @ differences + ridge
        step = np.linalg.solve(hessian, error_probs @ differences - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    passing_score: float = 0.3,
    max_examples: int = 20_000,
    pair_count: int = 50_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` quality label (1 or 0).

    ``labels`` has the columns ``doc_id`` and ``quality`` (1 or 0). The model is trained on
    ``pair_count`` positive/negative pairs, drawn from a sample of at most ``max_examples`` labelled
    rows. The threshold is the ``reject_share`` quantile of all raw scores or, by default, the
    quantile that misclassifies the fewest examples. A raw score equal to the threshold maps to
    ``passing_score`` and passes.

    Scores depend only on the full text, so identical texts and duplicate rows score the same. Null
    text is treated as empty. Rows with a null id are scored but have no label. Null labels are
    ignored, and multiple labels for an id are resolved by majority vote, with ties counted as
    positive. If either class has no examples, all documents get the same score. Empty input returns
    no rows. Other columns in either DataFrame are ignored.
    """
    features_df = _featurize_documents(docs)
    examples, is_good = _sample_labeled_examples(features_df, labels, max_examples)
    weights = fit_weights(
        *_sample_preference_pairs(examples[is_good], examples[~is_good], pair_count)
    )
    raw_scores_df = _compute_raw_scores(features_df, weights)
    if reject_share is None:
        quantiles = _compute_score_quantiles(
            raw_scores_df, np.linspace(0, 1, _QUANTILE_COUNT + 1)
        )
        threshold = _find_best_threshold(quantiles, examples @ weights, is_good)
    else:
        (threshold,) = _compute_score_quantiles(raw_scores_df, [reject_share])
    return _predict_quality(raw_scores_df, threshold, passing_score)


def rank_by_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    passing_score: float = 0.3,
    max_pairs: int = 50_000,
) -> DataFrame:
    """Score documents like :func:`classify_quality`, but train on pairwise preferences.

    ``preferences`` has the id columns ``preferred`` and ``rejected``. The model is trained on a
    deterministic sample of at most ``max_pairs`` distinct pairs. Contradictory pairs push the two
    scores towards a tie. Pairs with a null or unknown id, or the same id on both sides, are
    ignored. If no valid pairs remain, all documents get the same score. If an id has multiple
    texts, only one of them is used for training.
    """
    features_df = _featurize_documents(docs)
    weights = fit_weights(
        *_sample_preference_features(features_df, preferences, max_pairs)
    )
    raw_scores_df = _compute_raw_scores(features_df, weights)
    (threshold,) = _compute_score_quantiles(raw_scores_df, [reject_share])
    return _predict_quality(raw_scores_df, threshold, passing_score)


def _featurize_documents(docs: DataFrame) -> DataFrame:
    features = make_arrow_udf(extract_text_features, "array<double>")(text_bytes())
    return store(docs.select("doc_id", features.alias("features")))


def _compute_raw_scores(features_df: DataFrame, weights: np.ndarray) -> DataFrame:
    raw_score = sum(
        F.col("features")[i] * weight for i, weight in enumerate(weights.tolist())
    )
    return features_df.select("doc_id", raw_score.alias("strength"))


def _compute_score_quantiles(
    raw_scores_df: DataFrame, probabilities: Iterable[float]
) -> list[float]:
    return raw_scores_df.approxQuantile(
        "strength", list(map(float, probabilities)), 0.1 / _QUANTILE_COUNT
    ) or [0.0]


def _predict_quality(
    raw_scores_df: DataFrame, threshold: float, passing_score: float
) -> DataFrame:
    odds_against = F.exp(threshold - F.col("strength"))
    score = passing_score / (passing_score + (1 - passing_score) * odds_against)
    scored_df = raw_scores_df.select("doc_id", score.alias("score"))
    return scored_df.withColumn(
        "predicted", (F.col("score") >= passing_score).cast("int")
    )


def _sample_preference_features(
    features_df: DataFrame, preferences: DataFrame, limit: int
) -> list[np.ndarray]:
    """Return preferred and rejected features for a deterministic sample of distinct pairs."""
    id_cols = ["preferred", "rejected"]
    pairs_df = (
        preferences.select(*id_cols)
        .filter(F.col("preferred") != F.col("rejected"))
        .distinct()
    )
    sample_df = store(
        sample_by_hash(pairs_df, F.struct(*id_cols), limit)
        .orderBy(F.xxhash64(*id_cols))
        .limit(limit)
    )
    ids_df = sample_df.select(F.explode(F.array(*id_cols)).alias("doc_id"))
    lookup_df = store(
        features_df.join(ids_df, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.min("features"))
    )
    for id_col in id_cols:
        sample_df = sample_df.join(lookup_df.toDF(id_col, f"of_{id_col}"), id_col)
    table = sample_df.toArrow().sort_by([(id_col, "ascending") for id_col in id_cols])
    return [_to_feature_matrix(table[f"of_{id_col}"]) for id_col in id_cols]


def _to_feature_matrix(features: pa.ChunkedArray) -> np.ndarray:
    return np.array(features.to_pylist(), float).reshape(-1, _FEATURE_COUNT)


def _sample_labeled_examples(
    features_df: DataFrame, labels: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and boolean labels for a deterministic sample of the labelled rows."""
    is_good = (F.avg("quality") >= 0.5).alias("is_good")
    majority_labels_df = (
        labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(is_good)
    )
    labeled_df = sample_by_hash(
        features_df.join(majority_labels_df, "doc_id"), F.col("doc_id"), limit
    )
    sample = labeled_df.orderBy(F.xxhash64("doc_id"), "features").limit(limit).toArrow()
    return _to_feature_matrix(sample["features"]), np.array(
        sample["is_good"].to_pylist(), bool
    )


def _sample_preference_pairs(
    positives: np.ndarray, negatives: np.ndarray, pair_count: int
) -> list[np.ndarray]:
    if not len(positives) or not len(negatives):
        return [positives[:0], negatives[:0]]
    rng = np.random.default_rng(0)
    return [rng.choice(examples, pair_count) for examples in (positives, negatives)]


def _find_best_threshold(
    quantiles: list[float], raw_scores: np.ndarray, is_good: np.ndarray
) -> float:
    """Return the threshold that misclassifies the fewest examples.

    Candidates are the midpoints between quantiles, plus one point beyond each end. Ties go to the
    candidate closest to the middle of the tied range.
    """
    edges = np.array([quantiles[0] - 2, *quantiles, quantiles[-1] + 2])
    candidates = (edges[:-1] + edges[1:]) / 2
    positive_scores = np.sort(raw_scores[is_good])
    negative_scores = np.sort(raw_scores[~is_good])
    excess_errors = positive_scores.searchsorted(
        candidates
    ) - negative_scores.searchsorted(candidates)
    best = candidates[excess_errors == excess_errors.min()]
    return float(best[np.abs(best - (best[0] + best[-1]) / 2).argmin()])
