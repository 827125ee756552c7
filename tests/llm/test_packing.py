import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from forecourt.llm import production, queries
from forecourt.llm.bin_completion import best_fit_decreasing, solve_bin_packing
from forecourt.llm.corpus import read_documents
from forecourt.llm.packing import tokenize_and_split, assemble_sequences, pack_pieces
from forecourt.llm.token_ids import TokenEncoder
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "'s",
    "'",
    "the",
    "é",
    "😀",
    "_",
    "12",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<", ".", " the", " é", "́", "字", "\0"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(production.get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return TokenEncoder(tokenizer.to_str())


def encode_token_bytes(tokenizer, text, *extra_ids):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *extra_ids], "<u4").tobytes()


def compute_min_bins(sizes, capacity):
    @cache
    def search(n_placed, loads):
        if n_placed == len(sizes):
            return len(loads)
        candidates = [
            (*loads[:i], load + sizes[n_placed], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            search(n_placed + 1, tuple(sorted(c)))
            for c in candidates
            if max(c) <= capacity
        )

    return search(0, ())


def group_by_sequence(pieces, capacity):
    """Group pieces by sequence ID, asserting that each sequence is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(4, 14) | st.integers(1, 24), max_size=11))
def test_bin_completion_is_optimal(sizes):
    bins = solve_bin_packing(sizes, 24, max_steps=10**6)
    assert Counter(size for contents in bins for size in contents) == Counter(sizes)
    assert all(sum(contents) <= 24 for contents in bins)
    assert len(bins) == compute_min_bins(sizes, 24)


def test_bin_completion_beats_best_fit_and_falls_back_to_it():
    rng = random.Random(0)
    sizes = [rng.randint(200, 500) for _ in range(600)]
    assert len(solve_bin_packing(sizes, 1000, max_steps=1000)) < len(
        best_fit_decreasing(sizes, 1000)
    )
    assert solve_bin_packing(sizes, 1000, max_steps=0) == best_fit_decreasing(
        sizes, 1000
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    encoded = encoder.encode([text.encode() for text in texts])
    assert [ids.tobytes() for ids in encoded] == [
        encode_token_bytes(tokenizer, text) for text in texts
    ]


def test_encodes_whole_text_if_tokenizer_may_merge_across_spaces(tokenizer):
    custom_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    custom_tokenizer.normalizer = normalizers.Replace("a b", "c")
    (ids,) = TokenEncoder(custom_tokenizer.to_str()).encode([b"a b a d"])
    assert ids.tobytes() == encode_token_bytes(custom_tokenizer, "a b a d")


def test_packs_every_token_of_edge_case_rows_exactly_once(spark, tokenizer):
    rows = [(n, " a" * count) for n, count in enumerate([62, 63, 64, 127])]
    rows += [
        *[(n, generate_text(n, n % 17)) for n in range(10, 90)],
        *make_edge_case_rows(),
    ]
    pieces_df = tokenize_and_split(
        make_documents_df(spark, rows), production.get_tokenizer_path(), 64, end_id=7
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("_number", pieces_df.piece), 64, group_size=30
    )
    actual = packed_df.collect()

    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = encode_token_bytes(tokenizer, text, 7)
        end_offsets = range(len(ids) // 4 % 64 or 64, len(ids) // 4 + 1, 64)
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected[
                doc_id,
                piece_index,
                start,
                end - start,
                ids[4 * start : 4 * end],
                piece_index,
            ] += 1
    assert (
        Counter((*row[:4], bytes(row.ids), row["_number"]) for row in actual)
        == expected
    )
    assert {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(piece.ids for piece in pieces)
        for sequence_id, pieces in group_by_sequence(actual, 64).items()
    }


def test_empty_input_returns_no_pieces(spark):
    assert queries.build_sequence_layout(make_documents_df(spark, [])).collect() == []


def test_query_packs_all_tokens_with_minimal_padding(spark, data_dir, tokenizer):
    texts = collect_by_doc_id(read_documents(spark, f"{data_dir}/sf0.001"), "text")
    token_bytes_by_doc = {
        doc_id: encode_token_bytes(tokenizer, text, 0) for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, f"{data_dir}/sf0.001").collect()
    for piece in pieces:
        remaining_bytes = token_bytes_by_doc[piece.doc_id][4 * piece.start :]
        assert piece.ids_crc32 == zlib.crc32(remaining_bytes[: 4 * piece.length])
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, token_bytes_by_doc.values())) // 4
    assert len(group_by_sequence(pieces, 2048)) <= total_tokens / 2048 + 2
