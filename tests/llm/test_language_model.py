"""Tests for the sharded n-gram automaton against a dictionary-based reference model. All texts are synthetic."""

import zlib
from collections import Counter
from math import log10
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tailback.llm import language_model, queries
from tailback.llm.backoff_automaton import DISCOUNT
from tailback.llm.language_model import NgramModel
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    split_lowercase_words,
    prose,
)

END_TOKEN = " "


@pytest.fixture(autouse=True)
def few_common_arcs(monkeypatch):
    """Lower the broadcast arc limit so that most arcs stay sharded, even in a small model."""
    monkeypatch.setattr(language_model, "_MAX_COMMON_ARCS", 300)


class ReferenceModel:
    def __init__(self, texts, order, min_count):
        self.order = order
        counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.counts = {
            ngram: count
            for ngram, count in counts.items()
            if count >= min_count or len(ngram) == 1
        }
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.n_tokens = sum(self.counts[word,] for word in self.words)
        self.taken = Counter()
        for ngram, count in self.counts.items():
            self.taken[ngram[:-1]] += count - DISCOUNT

    def grams(self, text):
        tokens = (END_TOKEN, *split_lowercase_words(text), END_TOKEN)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        count = self.counts.get(ngram, 0)
        context_count = self.counts.get(ngram[:-1])
        if len(ngram) == 1:
            return (count + 0.1) / (self.n_tokens + 0.1 * (len(self.words) + 1))
        backoff_prob = self.probability(ngram[1:])
        return (
            (
                max(count - DISCOUNT, 0)
                + (context_count - self.taken[ngram[:-1]]) * backoff_prob
            )
            / context_count
            if context_count
            else backoff_prob
        )

    def scores(self, text):
        ngrams = self.grams(text)
        unigram_score, ngram_score = (
            sum(log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
            unigram_score,
            ngram_score,
        )


@pytest.mark.parametrize(("order", "min_count"), [(3, 3), (4, 1)])
def test_scores_match_reference_model(spark, small_blocks, order, min_count):
    rng = Random(order)
    texts = (
        [prose(rng, rng.randrange(150), 300) for _ in range(200)]
        + EDGE_CASE_TEXTS * 3
        + ["Ke KE li"] * 40
    )
    unseen_texts = [prose(rng, 20_000, 600), "quite unknown words"]
    rows = [*enumerate(texts + unseen_texts), (0, texts[0]), (None, texts[1])]
    reference = ReferenceModel(texts, order, min_count)
    model = NgramModel.fit(documents(spark, list(enumerate(texts))), order, min_count)
    assert model.n_shards > 5 and (model.n_tokens, model.n_words) == (
        reference.n_tokens,
        len(reference.words),
    )

    scores = sorted(
        (str(doc_id), metrics)
        for doc_id, *metrics in collect_rows(model.score(documents(spark, rows)))
    )
    expected = sorted((str(doc_id), reference.scores(text)) for doc_id, text in rows)
    assert scores == [
        (doc_id, pytest.approx(metrics, rel=1e-6)) for doc_id, metrics in expected
    ]
    for context in [(END_TOKEN,), ("ke", "ke"), ("li", "unknown")]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "min_count", "max_busy_words"), [(1, 3, 9), (2, 2, 0), (3, 0, 2)]
)
def test_counts_null_empty_and_duplicate_rows_regardless_of_hot_word_limit(
    spark, small_blocks, monkeypatch, order, min_count, max_busy_words
):
    monkeypatch.setattr(language_model, "_MAX_BUSY_WORDS", max_busy_words)
    rows = [
        (1, None),
        (1, ""),
        (None, "ke"),
        (2, "ke ke li"),
        (3, " li\tke  mo ke "),
    ] * 100 + [(4, "mo nu")]
    reference = ReferenceModel([text for _, text in rows], order, min_count)
    model = NgramModel.fit(documents(spark, rows), order, min_count)
    scores = sorted(
        (str(doc_id), metrics)
        for doc_id, *metrics in collect_rows(model.score(documents(spark, rows[-11:])))
    )
    expected = sorted(
        (str(doc_id), reference.scores(text)) for doc_id, text in rows[-11:]
    )
    assert scores == [
        (doc_id, pytest.approx(metrics, rel=1e-6)) for doc_id, metrics in expected
    ]


def test_fit_shuffles_one_entry_per_token_and_hot_bigram_does_not_skew_shards(
    spark, small_blocks, monkeypatch
):
    rng = Random(0)
    map_groups = language_model.map_groups
    entry_counts = Counter()
    texts = [
        " ".join(f"ke li {rng.random():.6f} {rng.random():.6f}" for _ in range(50))
        for _ in range(90)
    ]

    def map_groups_spy(packed_df, *args):
        if "head" in packed_df.columns:
            entry_counts.update(
                dict(collect_rows(packed_df.groupBy("block").sum("size")))
            )
        return map_groups(packed_df, *args)

    monkeypatch.setattr(language_model, "map_groups", map_groups_spy)
    model = NgramModel.fit(documents(spark, list(enumerate(texts))))
    assert entry_counts.total() < 1.05 * (model.n_tokens + model.n_words)
    assert (
        model.n_shards > 10
        and max(entry_counts.values()) < 1.5 * entry_counts.total() / model.n_shards
    )


def test_broadcast_arcs_respect_limit_reduce_shuffle_and_preserve_scores(
    spark, small_blocks, monkeypatch
):
    rng = Random(0)
    map_blocks = language_model.map_blocks
    entry_counts = Counter()
    scores = {}
    texts = [prose(rng, 150, 30) for _ in range(100)] + EDGE_CASE_TEXTS
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])])

    def map_blocks_spy(df, packed_df, *args):
        entry_counts[language_model._MAX_COMMON_ARCS] += sum(
            size for (size,) in collect_rows(packed_df.select("size"))
        )
        return map_blocks(df, packed_df, *args)

    monkeypatch.setattr(language_model, "map_blocks", map_blocks_spy)
    for limit in (0, 500, 100_000):
        monkeypatch.setattr(language_model, "_MAX_COMMON_ARCS", limit)
        model = NgramModel.fit(docs)
        scores[limit] = Counter(collect_rows(model.score(docs)))
        assert sum(model.common_arcs.value["size"].to_pylist()) <= limit
    assert scores[0] == scores[500] == scores[100_000]
    assert entry_counts[500] < 0.8 * entry_counts[0]


def test_model_fitted_on_empty_corpus_assigns_probability_one(spark):
    model = NgramModel.fit(documents(spark, []))
    assert collect_rows(model.score(documents(spark, [(1, "some words")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(documents(spark, [])).isEmpty()


def test_unigram_scores_match_sql_and_context_improves_held_out_scores(spark, data_dir):
    scores = queries.language_model_scores(spark, data_dir)
    doc_ids = [
        doc_id
        for (doc_id,) in collect_rows(
            queries.read_corpus_table(spark, data_dir, "documents").select("doc_id")
        )
    ]
    folds = pa.table(
        {
            "doc_id": doc_ids,
            "held_out": [
                zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in doc_ids
            ],
        }
    )
    assert_matches_sql(scores, queries.UNIGRAM_SCORES_SQL, data_dir, folds=folds)
    ngram_score, unigram_score = (
        scores.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert unigram_score < ngram_score < 0
