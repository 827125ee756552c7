import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.corpus import read_documents
from forecourt.llm.suffix_dedup import drop_repeated_bytes
from forecourt.llm.suffix_sort import HASH_BASE, sort_suffixes
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    make_documents_table,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def brute_force_dedup(texts, length):
    """Return each text's removed spans and remaining bytes by counting all byte n-grams."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        d[i : i + length] for d in encoded for i in range(len(d) - length + 1)
    )
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, masked in zip(data, mask) if not masked))
        )
    return results


def assert_matches_brute_force(spark, rows, length, **options):
    result = drop_repeated_bytes(
        make_documents_df(spark, rows), length, **options
    ).collect()
    expected = brute_force_dedup([row[1] for row in rows], length)
    actual = [
        (r.doc_id, *map(tuple, r.removed_spans), bytes(r.kept_bytes)) for r in result
    ]
    assert Counter(actual) == Counter(
        (row[0], *spans, kept_bytes) for row, (spans, kept_bytes) in zip(rows, expected)
    )
    return result


def brute_force_passages(texts, length):
    """Return each text's repeated passages as word spans by counting all word n-grams."""
    ngrams_by_text = [
        list(zip(*(words[i:] for i in range(length))))
        for words in map(split_words, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    results = []
    for ngrams in ngrams_by_text:
        mask = bytearray(len(ngrams) + length)
        for i, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                mask[i : i + length] = b"x" * length
        results.append([match.span() for match in re.finditer(b"x+", mask)])
    return results


def assert_passages_match_brute_force(spark, rows, passage_words, **options):
    result = assert_matches_brute_force(
        spark, rows, 400, passage_words=passage_words, **options
    )
    expected = brute_force_passages([row[1] for row in rows], passage_words)
    actual = [(r.doc_id, *map(tuple, r.repeated_passages)) for r in result]
    assert Counter(actual) == Counter(
        (row[0], *spans) for row, spans in zip(rows, expected)
    )
    return result


@settings(max_examples=150, deadline=None)
@given(
    st.text("ab\0", min_size=9, max_size=120),
    st.integers(2, 9),
    st.sampled_from([HASH_BASE, 1]),
)
def test_suffix_sort_is_exact_despite_hash_collisions(text, depth, base):
    # With base 1, all permutations of the same bytes have the same hash.
    suffixes = np.arange(len(text) - depth + 1)
    data = np.frombuffer(text.encode(), np.uint8)
    sorted_suffixes, duplicate_indices = sort_suffixes(
        data, suffixes, suffixes % 3, depth, base
    )
    keys = [(start % 3, text[start : start + depth]) for start in sorted_suffixes]
    assert sorted(sorted_suffixes) == list(suffixes) and keys == sorted(keys)
    assert list(duplicate_indices) == [
        i for i in range(len(keys) - 1) if keys[i] == keys[i + 1]
    ]


def test_dedup_handles_length_threshold_and_edge_cases(spark):
    exact, short = (
        hashlib.shake_128(seed).hexdigest(200) for seed in (b"exact", b"short")
    )
    passage = generate_text("passage", 150)
    rows = [
        (1, f"<{exact}>"),
        (2, f"[{exact}]"),
        (3, f"<{short[1:]}>"),
        (4, f"[{short[1:]}]"),
        (5, f"{generate_text(5, 80)} é{passage}é {generate_text(6, 80)} ü{passage}ü"),
        (6, "a" * 400),
        (7, "b" * 401),
        (8, "Er " * 9000),
        (9, generate_text("long", 60_000)[16_000:17_500]),
        (10, passage[:60]),
        *make_edge_case_rows(),
    ]
    result = {row.doc_id: row for row in assert_matches_brute_force(spark, rows, 400)}
    assert [result[n].text for n in (1, 3, 6, 7, 900)] == [
        "<>",
        rows[2][1],
        "a" * 400,
        "",
        None,
    ]
    assert result[5].text.endswith("�") and result[5].key == "extra"


@pytest.mark.parametrize("length, part_size", [(13, 512), (12, 2)])
def test_dedup_small_alphabet_with_and_without_bucket_splitting(
    spark, length, part_size
):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("a\0", k=rng.randrange(90)))) for n in range(80)]
    assert_matches_brute_force(spark, rows, length, part_size=part_size)


def test_dedup_handles_skew_from_common_passage(spark):
    passage = generate_text("everywhere", 70)
    rows = [
        (n, f"{generate_text(n, 30)} {passage} {generate_text(-n - 0.5, 30)}")
        for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, 400, part_size=16)


def test_dedup_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 400)


def test_passage_detection_handles_length_threshold_and_edge_cases(spark):
    exact = generate_text("exact", 50)
    short = generate_text("short", 49)
    long_word = "".join(map(str, range(300)))
    rows = [
        (1, f"< {exact} >"),
        (2, "\t\r\n ".join(split_words(exact))),
        (3, f"< {short} >"),
        (4, f"[ {short} ]"),
        (5, "a " * 50),
        (6, "b " * 51),
        (7, long_word),
        (8, long_word),
        (9, " ".join(split_words(generate_text("long", 60_000))[16_300:16_500])),
        *make_edge_case_rows(),
    ]
    result = {
        row.doc_id: row for row in assert_passages_match_brute_force(spark, rows, 50)
    }
    passages = [
        list(map(tuple, result[n].repeated_passages)) for n in (1, 2, 3, 5, 6, 7, 900)
    ]
    assert passages == [[(1, 51)], [(0, 50)], [], [], [(0, 51)], [], []]
    assert [result[n].text for n in (6, 7, 900)] == ["b " * 51, "", None]


@pytest.mark.parametrize("words, part_size", [(13, 512), (12, 2)])
def test_passage_detection_small_vocabulary_with_and_without_bucket_splitting(
    spark, words, part_size
):
    rng = random.Random(words)
    rows = [
        (n, " ".join(rng.choices(["ka", "düña"], k=rng.randrange(90))))
        for n in range(80)
    ]
    assert_passages_match_brute_force(spark, rows, words, part_size=part_size)


def test_passage_detection_handles_empty_input(spark):
    assert_passages_match_brute_force(spark, [], 50)


def test_report_includes_repeated_passage_below_removal_threshold(spark, tmp_path):
    passage = " ".join(f"w{n}" for n in range(55))
    rows = [
        (1, f"{generate_text(1, 80)} {passage}"),
        (2, f"{passage} {generate_text(2, 80)}"),
        (3, generate_text(3, 200)),
    ]
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    report = queries.repeated_bytes_report(spark, str(tmp_path))
    actual = report.select("doc_id", "n_removed", "n_repeated_words").collect()
    assert sorted(map(tuple, actual)) == [(1, 0, 55), (2, 0, 55), (3, 0, 0)]


def test_report_matches_brute_force(spark, data_dir):
    texts = collect_by_doc_id(read_documents(spark, f"{data_dir}/sf0.001"), "text")
    passages = dict(zip(texts, brute_force_passages(texts.values(), 50)))
    expected = []
    for (doc_id, text), (spans, kept_bytes) in zip(
        texts.items(), brute_force_dedup(texts.values(), 400)
    ):
        size = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        n_repeated_words = sum(end - start for start, end in passages[doc_id])
        expected.append(
            (doc_id, size, size - len(kept_bytes), len(spans), digest, n_repeated_words)
        )
    report = queries.repeated_bytes_report(spark, f"{data_dir}/sf0.001")
    assert sorted(map(tuple, report.collect())) == sorted(expected)
