"""Tests for sequence packing: lossless round trips, tokenization and the packing plan."""

import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tailback.llm import queries, tokens
from tailback.llm.packing import assemble_sequences, pack_documents
from tailback.llm.packing_plan import exact_fit_combinations, plan_slots, solve_repeats
from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def check_fill_ratio(placements, window):
    """Assert that (sequence, offset, length) placements are contiguous and fit the window; return the fill ratio."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id] and 0 < length <= window - offset
        end_offsets[sequence_id] += length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return sum(end_offsets.values()) / (window * len(end_offsets))


@pytest.mark.parametrize(
    ("name", "kind"),
    [("byte_bpe_50k", tokens.WordEncoder), ("word_bpe_49k", tokens.TextEncoder)],
)
def test_token_ids_match_tokenizer_even_when_cache_is_full(monkeypatch, name, kind):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 1000)
    tokenizer_json = (
        Path(queries.default_tokenizer_file()).with_stem(name).read_text("utf-8")
    )
    encoder = tokens.encoder_for(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = Random(0)
    assert type(encoder) is kind
    fragments = [*"    \n\t  \x85\x00aZ9'.é🚧", "'s", "the", "<|endoftext|>"]
    for _ in range(5):
        texts = EDGE_CASE_TEXTS + [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == expected


def test_solve_repeats_finds_nonnegative_least_squares_optimum():
    combinations = exact_fit_combinations(24)
    assert len(combinations) == round((24 + 3) ** 2 / 12) and set(
        combinations.sum(axis=1)
    ) == {24}
    demand = np.append(0, np.random.default_rng(0).integers(0, 1000, 24))
    matrix = np.array([np.bincount(sizes, minlength=25)[1:] for sizes in combinations])
    repeats = solve_repeats(combinations, demand)
    neg_gradient = matrix @ (demand[1:] - repeats @ matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-5
        and np.abs(neg_gradient[repeats > 0]).max() < 1e-5
    )


def test_plan_for_trillions_of_pieces_is_compact_and_needs_no_extra_splits():
    histogram = np.append(0, np.random.default_rng(0).integers(10**9, 2 * 10**9, 1024))
    slots = plan_slots(histogram, min_fill=0)
    planned_counts = np.bincount(
        [slot.length for slot in slots],
        [slot.end_rank - slot.first_rank for slot in slots],
    )
    end_position = max(
        slot.position + (slot.end_rank - slot.first_rank) * slot.stride
        for slot in slots
    )
    assert (planned_counts == histogram).all() and len(slots) < 10_000
    assert histogram @ np.arange(1025) / end_position > 0.99


@pytest.mark.parametrize("window", [64, 1001])
def test_each_token_is_packed_once_and_sequences_match_pieces(spark, ids_of, window):
    rng = Random(window)
    texts = (
        [prose(rng, rng.randrange(200)) for _ in range(200)]
        + EDGE_CASE_TEXTS
        + [prose(rng, 20_000)]
    )
    texts += [" a" * (window * 6 // 10)] * 100 + [" a" * (window - 1), " a" * window]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    pieces = pack_documents(
        documents(spark, rows), queries.default_tokenizer_file(), window
    )
    sequences = {
        sequence_id: token_bytes
        for sequence_id, token_bytes, _ in collect_rows(
            assemble_sequences(pieces, window, pad_id=7)
        )
    }
    actual, piece_rows = [], collect_rows(pieces)
    for doc_id, doc_tokens, start, length, data, sequence_id, offset in piece_rows:
        assert sequences[sequence_id][4 * offset : 4 * (offset + length)] == data
        actual += [
            (str(doc_id), doc_tokens, *pair)
            for pair in enumerate(np.frombuffer(data, "<u4").tolist(), start)
        ]
    encoded = [(str(doc_id), ids_of(text)) for doc_id, text in rows]
    expected = [
        (doc_id, len(token_ids), *pair)
        for doc_id, token_ids in encoded
        for pair in enumerate(token_ids)
    ]
    assert sorted(actual) == sorted(expected)
    assert {len(token_bytes) for token_bytes in sequences.values()} == {4 * window}
    assert check_fill_ratio([(*row[5:], row[3]) for row in piece_rows], window) > 0.97


def test_empty_corpus_has_no_pieces(spark):
    assert (
        pack_documents(documents(spark, []), queries.default_tokenizer_file()).collect()
        == []
    )


def test_packs_sample_corpus_with_correct_checksums_and_high_fill_ratio(
    spark, data_dir, ids_of
):
    rows = collect_rows(
        queries.read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    token_ids = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in rows}
    pieces = collect_rows(queries.packed_pieces(spark, data_dir))
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert (checksum, doc_tokens) == (
            zlib.crc32(token_ids[doc_id][start : start + length]),
            len(token_ids[doc_id]),
        )
    assert sum(piece[2] for piece in pieces) == sum(map(len, token_ids.values()))
    assert check_fill_ratio([(*piece[5:], piece[2]) for piece in pieces], 1024) > 0.99
