"""Encode texts to the same ids as the tokenizers library, tokenizing each distinct word once."""

import json
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from forecourt.llm.steps import pack_slices

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_BATCH_SIZE = 32
# True for bytes that cannot start a UTF-8 whitespace character or a special token.
_IS_WORD_START_BYTE = np.array(
    [byte > 0x20 and byte not in b"<\xc2\xe1\xe2\xe3" for byte in range(256)]
)


class TokenEncoder:
    """Encodes texts with a JSON-serialized tokenizer, without adding special tokens.

    Byte-level BPE never merges across a space that precedes a word, so texts are split there and
    only the distinct words are encoded. Other tokenizers fall back to encoding each text in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._token_bytes = (
            _token_bytes(config) if _splits_tokens_at_spaces(config) else None
        )

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield the token ids of each UTF-8 text. Larger batches deduplicate more words."""
        if self._token_bytes is None or not any(texts):
            yield from map(self._ids, texts)
            return
        words, text_offsets = _dictionary_encode_words(texts)
        ids_by_word = self._ids_of_words(words.dictionary.to_pylist())
        for start, end in pairwise(text_offsets):
            yield ids_by_word.take(words.indices[start:end]).values.to_numpy()

    def _ids_of_words(self, words: list[bytes]) -> pa.ListArray:
        """Encode space-separated words in batches, then split the ids per word by byte offset."""
        data, offsets, is_boundary = _concatenate_texts(words)
        is_batch_start = ~is_boundary[offsets]
        is_batch_start[::_WORD_BATCH_SIZE] = True
        batch_ids = [
            self._ids(data[start:end].tobytes())
            for start, end in pairwise(offsets[is_batch_start])
        ]
        ids = np.concatenate(batch_ids)
        cumulative_bytes = self._token_bytes[ids].cumsum()
        return pa.ListArray.from_arrays(
            cumulative_bytes.searchsorted(offsets, "right"), ids
        )

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _concatenate_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes, the text offsets, and a mask of spaces that precede words."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    np.equal(data[:-1], ord(" "), out=is_boundary[:-2])
    is_boundary[:-2] &= _IS_WORD_START_BYTE[data[1:]]
    is_boundary[offsets - 1] = False
    return data, offsets, is_boundary


def _dictionary_encode_words(
    texts: list[bytes],
) -> tuple[pa.DictionaryArray, list[int]]:
    """Return the dictionary-encoded words, with leading spaces, and each text's word offset."""
    data, offsets, is_boundary = _concatenate_texts(texts)
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1])
    return (
        pack_slices(data, starts).dictionary_encode(),
        starts.searchsorted(offsets).tolist(),
    )


def _splits_tokens_at_spaces(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            byte in config["model"]["vocab"]
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            map(
                config["model"].get, ("continuing_subword_prefix", "end_of_word_suffix")
            )
        )
        and all(
            re.fullmatch(r"<\S*>", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token by id. The vocabulary uses one character per byte."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)
