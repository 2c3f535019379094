"""Encode texts to token ids using a tokenizer in the JSON format of the ``tokenizers`` library."""

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from tailback.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)
from tailback.llm.words import hash_spans, is_ascii_alphanumeric

# Word cache limit, at about 40 bytes per word. Words first seen after it fills tend to be rare and are re-encoded.
_REMEMBERED_WORDS = 1 << 19
_WORDS_PER_CALL = 1 << 12


class TextEncoder:
    """Encodes whole texts without adding special tokens."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null texts produce no tokens."""
        encodings = self._tokenizer.encode_batch_fast(
            texts.fill_null("").to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, lengths_to_offsets(
            np.array([len(encoding) for encoding in encodings])
        )


class WordEncoder(TextEncoder):
    """Byte-level BPE encoder that caches each distinct word to produce the same ids several times faster.

    Relies on the tokenizer starting a new token at every space, except within a run of whitespace.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._hashes = np.zeros(0, np.uint64)
        self._starts, self._counts = np.zeros((2, 0), np.int32)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        data, byte_offsets = flatten_bytes(texts.fill_null(""))
        data = np.pad(data, (0, 8))
        is_boundary = data == ord(" ")
        is_boundary[1:-1] &= (
            data[:-2] - np.uint8(ord("!")) <= ord("~") - ord("!")
        ) | is_ascii_alphanumeric(data[2:])
        is_boundary[byte_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_codes, hashes = pd.factorize(
            hash_spans(data, boundaries[:-1], np.diff(boundaries)), sort=True
        )
        unique_idx = np.empty(len(hashes), np.int64)
        unique_idx[word_codes] = np.arange(len(word_codes))
        ids, starts, counts = self._look_up(
            hashes, data.tobytes(), boundaries[unique_idx], boundaries[unique_idx + 1]
        )
        offsets = lengths_to_offsets(counts[word_codes])[
            np.searchsorted(boundaries, byte_offsets)
        ]
        return ids[concat_ranges(starts[word_codes], counts[word_codes])], offsets

    def _look_up(
        self,
        hashes: np.ndarray,
        data: bytes,
        byte_starts: np.ndarray,
        byte_ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer and each word's start offset and token count, encoding any cache misses."""
        positions = np.searchsorted(self._hashes, hashes)
        is_cached = positions < len(self._hashes)
        is_cached[is_cached] = self._hashes[positions[is_cached]] == hashes[is_cached]
        misses = np.flatnonzero(~is_cached)
        words = [
            data[start:end].decode()
            for start, end in zip(
                byte_starts[misses].tolist(), byte_ends[misses].tolist()
            )
        ]
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        new_ids = np.fromiter(
            chain.from_iterable(map(self._encode_words, batches)), np.uint32
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[new_ids]),
            lengths_to_offsets(byte_ends[misses] - byte_starts[misses]),
        )

        starts, counts = np.empty((2, len(hashes)), np.int64)
        starts[is_cached], counts[is_cached] = (
            self._starts[positions[is_cached]],
            self._counts[positions[is_cached]],
        )
        starts[misses], counts[misses] = offsets[:-1] + len(self._ids), np.diff(offsets)
        ids = np.concatenate([self._ids, new_ids])
        if len(self._hashes) < _REMEMBERED_WORDS and len(ids) < 8 * _REMEMBERED_WORDS:
            self._ids, self._hashes = ids, np.insert(
                self._hashes, positions[misses], hashes[misses]
            )
            self._starts = np.insert(self._starts, positions[misses], starts[misses])
            self._counts = np.insert(self._counts, positions[misses], counts[misses])
        return ids, starts, counts

    def _encode_words(self, words: list[str]) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )[0].ids


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """Return the fastest encoder that reproduces the tokenizer's ids. Cached per worker across tasks."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    splits_at_spaces = (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(_is_plain_added_token(token) for token in config["added_tokens"])
    )
    return (WordEncoder if splits_at_spaces else TextEncoder)(definition)


def _is_plain_added_token(token: dict) -> bool:
    text = token["content"]
    return (
        text.isascii()
        and text.split() == [text]
        and not (text[0].isalnum() or token["lstrip"] or token["rstrip"])
    )
