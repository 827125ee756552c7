from collections import Counter

from forecourt.llm import queries
from forecourt.llm.corpus import read_documents
from forecourt.llm.sentence_dedup import drop_repeated_sentences, sentences
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def compute_expected_removals(texts):
    """Count the sentences removed per document by a sequential scan that tracks all spans seen."""

    def meets_min_length(span_sentences):
        n_chars = sum(map(len, span_sentences))
        return n_chars >= 200 or (n_chars >= 100 and len(span_sentences) >= 3)

    seen_spans, removal_counts = set(), {}
    for doc_id in sorted(texts):
        normalized = [
            " ".join(sentence.lower().split()) for sentence in sentences(texts[doc_id])
        ]
        boundaries, spans, removed_indices = range(len(normalized) + 1), set(), set()
        for i in boundaries:
            spans.add(
                next(
                    (
                        (i, end)
                        for end in boundaries[i:]
                        if meets_min_length(normalized[i:end])
                    ),
                    None,
                )
            )
            spans.add(
                next(
                    (
                        (s, i)
                        for s in reversed(boundaries[:i])
                        if meets_min_length(normalized[s:i])
                    ),
                    None,
                )
            )
        for start, end in sorted(spans - {None}):
            if (span_text := " ".join(normalized[start:end])) in seen_spans:
                removed_indices.update(range(start, end))
            seen_spans.add(span_text)
        removal_counts[doc_id] = len(removed_indices)
    return removal_counts


def test_splits_sentences_at_punctuation_and_line_breaks():
    expected = ['Pi is 3.14, "he said." ', "Really?! ", "A list\n\n ", "好。", "no end"]
    assert sentences("".join(expected)) == expected and sentences("") == []


def test_keeps_only_first_occurrence_of_repeated_span(spark):
    def make_text(seed):
        return generate_text(seed, 36, line=99)

    passage = make_text("passage")
    sentence_pair = generate_text("pair", 18)
    long_sentence = generate_text("lone", 55, 55, line=99)
    cases = [
        (2, f"{make_text(2)} {passage} {make_text(-2.5)}", None),
        (
            3,
            f"{make_text(3)} {passage.upper()}\n{make_text(-3.5)}",
            f"{make_text(3)}\n{make_text(-3.5)}",
        ),
        (None, passage.replace(" ", "  "), ""),
        *[(n, f"{passage} {make_text(n)}", make_text(n)) for n in range(100, 160)],
        (
            4,
            f"{make_text(4)} {make_text(-4.5)} {make_text(4)}",
            f"{make_text(4)} {make_text(-4.5)} ",
        ),
        *[
            (
                n,
                f"{make_text(n)} {sentence_pair} {make_text(-n - 0.5)} Yes. No. Yes. No.",
                None,
            )
            for n in (5, 6)
        ],
        (7, long_sentence, None),
        (8, f"{make_text(8)}\n{long_sentence}", f"{make_text(8)}\n"),
        *[(*row[:2], None) for row in make_edge_case_rows()],
    ]
    actual = drop_repeated_sentences(
        make_documents_df(spark, [case[:2] for case in cases])
    ).collect()
    expected = Counter(
        (n, text if cleaned_text is None else cleaned_text, cleaned_text is None)
        for n, text, cleaned_text in cases
    )
    assert (
        Counter((r.doc_id, r.text, r.n_sentences_removed == 0) for r in actual)
        == expected
    )
    assert {row.spans for row in actual} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_sentences(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_implementation(spark, data_dir):
    texts = collect_by_doc_id(read_documents(spark, f"{data_dir}/sf0.01"), "text")
    cleaned_df = queries.texts_without_repeated_sentences(spark, f"{data_dir}/sf0.01")
    assert collect_by_doc_id(
        cleaned_df, "n_sentences_removed"
    ) == compute_expected_removals(texts)
