"""Tests for substring deduplication against a brute-force index of all word windows."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailback.llm import queries, substrings
from tailback.llm.parcels import Census
from tailback.llm.substrings import remove_repeated_substrings
from tailback.llm.suffix_automaton import SuffixAutomaton, build_automaton
from tailback.llm.words import Words
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    replace_random_words,
    prose,
    split_words,
)


def deduplicate_brute_force(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    first_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_ids |= dict.fromkeys(get_ngrams(split_words(text)), doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and first_ids[ngram] < doc_id
        ]
        removed_indices = {i for start in starts for i in range(start, start + window)}
        yield doc_id, " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        ), len(words), len(removed_indices)


def assert_matches_brute_force(spark, rows, window):
    result = remove_repeated_substrings(documents(spark, rows), window).select(
        "doc_id", "text", "n_words", "n_removed"
    )
    actual = [
        (doc_id, " ".join(split_words(text)), *counts)
        for doc_id, text, *counts in collect_rows(result)
    ]
    assert_same_rows(actual, deduplicate_brute_force(rows, window))


def generate_repetitive_corpus(seed):
    """Generate a passage shared by a third of the rows, near-duplicates, low-vocabulary texts and text/ID edge cases."""
    rng = Random(seed)
    passage = prose(rng, 60)
    original = prose(rng, 200)
    long_text = prose(rng, 15_000)
    texts = [f"{prose(rng, 9)}\n{passage}\t{prose(rng, 9)}" for _ in range(60)]
    texts += [replace_random_words(rng, original, rng.randrange(6)) for _ in range(40)]
    texts += [" ".join(rng.choices("aab", k=rng.randrange(60))) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(rng, long_text, 300),
        "a " * 300,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-20))
    edge_case_id_rows = [
        (rows[0][0], passage),
        (None, original),
        (-(2**63), "a " * 70),
        (2**63 - 1, passage),
    ]
    return [*rows, rows[0], rows[50], *edge_case_id_rows]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=20), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_returns_longest_suffix_match_lengths(passages, text):
    automaton = SuffixAutomaton(
        **build_automaton(" ".join(passage).encode() for passage in passages)
    )
    expected = [
        max(
            length
            for length in range(end + 1)
            if text[end - length : end] in "|".join(passages)
        )
        for end in range(1, len(text) + 1)
    ]
    assert automaton.matching_statistics(letter.encode() for letter in text) == expected


@pytest.mark.parametrize(
    ("window", "broadcast_bytes"), [(1, 1 << 25), (13, -1), (50, 1 << 25)]
)
def test_deduplication_matches_brute_force(
    spark, small_blocks, monkeypatch, window, broadcast_bytes
):
    monkeypatch.setattr(substrings, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    assert_matches_brute_force(spark, generate_repetitive_corpus(window), window)


def test_hash_collisions_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(
        substrings, "Census", lambda n_buckets, bits: Census(n_buckets, 14)
    )
    assert_matches_brute_force(spark, generate_repetitive_corpus(0)[:100], 8)


def test_anchors_are_evenly_distributed_across_buckets():
    router = substrings._Router(
        window=50, anchor_words=12, seed=0, census=Census(16, bits=64)
    )
    anchors, _, _ = router._anchors(Words(pa.array([prose(Random(0), 100_000)])))
    bucket_sizes = np.bincount((anchors >> 60).astype(int), minlength=16)
    assert bucket_sizes.max() < 1.3 * bucket_sizes.mean()


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d"),
        (2, "d e f"),
        (3, " x\n\na  b c d e f\ty\n"),
        (4, "z\nb c d\n"),
        (5, None),
        (6, "A b c "),
    ]
    result = remove_repeated_substrings(documents(spark, rows), 3).select(
        "doc_id", "text", "removed.first", "removed.end"
    )
    modified_rows = {3: (3, " x\n\ny\n", [1], [7]), 4: (4, "z", [1], [4])}
    assert sorted(collect_rows(result)) == [
        modified_rows.get(doc_id, (doc_id, text, [], [])) for doc_id, text in rows
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_sample_corpus_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, data_dir),
        queries.REPEATED_PASSAGES_SQL,
        data_dir,
    )
