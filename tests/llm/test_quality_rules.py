import re
from collections import Counter, defaultdict

import pytest

from forecourt.llm import queries
from forecourt.llm.corpus import read_documents
from forecourt.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)

RESULT_COLUMNS = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
FOOTER = generate_text("footer", 25)


def compute_text_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_expected_results(docs):
    def normalize_line(line):
        return " ".join(split_words(re.sub("[0-9]+", "0", line.lower())))

    rows = [(row.doc_id, row.text or "", row.source) for row in docs.collect()]
    texts_by_host_line = defaultdict(set)
    for _, text, host in rows:
        for line in filter(None, map(normalize_line, text.split("\n"))):
            texts_by_host_line[host, line].add(text)
    expected = Counter()
    for doc_id, text, host in rows:
        lines = [
            line
            for line in text.split("\n")
            if len(texts_by_host_line[host, normalize_line(line)]) <= 4
        ]
        (n_words, *_, n_repeat_words), n_remaining_words = compute_text_metrics(
            text
        ), len(split_words("\n".join(lines)))
        base_failed = n_words < 20 or 100 * n_repeat_words > 30 * n_words
        is_kept = not base_failed and (
            n_remaining_words == n_words or n_remaining_words >= max(10, n_words / 4)
        )
        expected[doc_id, *compute_text_metrics(text), base_failed, is_kept] += 1
    return expected


@pytest.fixture(scope="module")
def docs(spark):
    phrase = "a b c d e f g h i"
    rows = [
        *[
            (n, f"Page {n}  of\tUS \n{generate_text(n, 60)}\n\n{FOOTER}")
            for n in range(1, 6)
        ],
        *[(6, f"page 66 of us\nonly this\n{FOOTER}")] * 2,
        (7, f"{generate_text(7, 30)}\n{FOOTER}", "en", "elsewhere"),
        *[(n, generate_text("copied", 60)) for n in range(10, 20)],
        *[(n, f"{generate_text(n, 30)}\nno host", None, None) for n in range(20, 25)],
        (30, f"{phrase} {generate_text(30, 42)} {phrase}"),
        (31, f"{phrase} {generate_text(31, 41)} {phrase}"),
        (32, "<p> #1 & $2 | 3% *\n \nsame\n \nsame\nsame\r\n" + "x " * 9),
        (33, generate_text(33, 19)),
        (34, generate_text(34, 20)),
        (35, "again and " * 100_000),
    ]
    return make_documents_df(spark, [*rows, *make_edge_case_rows()])


@pytest.fixture(scope="module")
def judged(docs):
    return apply_quality_rules(docs).collect()


def test_metrics_and_flags_match_reference_implementation(docs, judged):
    assert Counter(
        tuple(row[name] for name in RESULT_COLUMNS) for row in judged
    ) == compute_expected_results(docs)


def test_removes_boilerplate_only_on_hosts_where_it_is_frequent(judged):
    rows_by_id = {row.doc_id: row for row in judged}
    assert (rows_by_id[1].text, rows_by_id[1].n_lines_removed) == (
        generate_text(1, 60) + "\n",
        2,
    )
    assert (rows_by_id[6].text, rows_by_id[6].base_failed, rows_by_id[6].kept) == (
        "only this",
        False,
        False,
    )
    assert rows_by_id[7].text.endswith(FOOTER) and rows_by_id[20].text == generate_text(
        20, 30
    )
    assert rows_by_id[900].text is None and rows_by_id[1].host == "extra"


def test_keeps_exact_duplicates_and_documents_at_thresholds(judged):
    kept_ids = {row.doc_id for row in judged if row.kept}
    assert {10, 19, 30, 34, 905, 906} <= kept_ids and not {
        31,
        33,
        35,
        900,
        901,
    } & kept_ids


def test_keeps_lines_below_max_line_share(docs):
    result_df = apply_quality_rules(
        docs.filter("source = 'site'"), limits=QualityThresholds(max_line_share=0.5)
    )
    assert result_df.filter("n_lines_removed > 0").isEmpty()


def test_removes_boilerplate_regardless_of_host_size(spark):
    rows = [
        *[(n, f"{FOOTER}\n{generate_text(n, 3)}") for n in range(20)],
        *[
            (n, f"{generate_text(n, 20)}\nfive documents say this")
            for n in range(20, 25)
        ],
        *[
            (n, f"{generate_text(n, 20)}\nfour documents say this")
            for n in range(25, 29)
        ],
        *[(n, generate_text(n, 20)) for n in range(29, 4000)],
    ]
    actual = apply_quality_rules(make_documents_df(spark, rows)).collect()
    assert {row.doc_id for row in actual if row.n_lines_removed} == set(range(25))
    assert {row.doc_id for row in actual if not row.kept} == set(range(20))


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_implementation(spark, data_dir):
    actual = (
        queries.quality_rule_results(spark, f"{data_dir}/sf0.01")
        .select(RESULT_COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == compute_expected_results(
        read_documents(spark, f"{data_dir}/sf0.01")
    )
