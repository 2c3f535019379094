"""Tests for benchmark contamination detection, with its components checked against reference implementations."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from tailback.llm import decontamination, queries
from tailback.llm.decontamination import ContaminationSearch
from tailback.llm.documents import with_doc_keys
from tailback.llm.latent_space import right_singular_vectors
from tests.awkward_data import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string, answer string"
WORDS_STRATEGY = st.lists(st.integers(0, 4), max_size=80)


@settings(deadline=None, database=None)
@given(WORDS_STRATEGY, WORDS_STRATEGY)
def test_lcs_length_matches_dynamic_programming(item, text):
    row = [0] * (len(item) + 1)
    for word in text:
        prev_row = row.copy()
        for i, item_word in enumerate(item):
            row[i + 1] = (
                prev_row[i] + 1 if item_word == word else max(prev_row[i + 1], row[i])
            )
    assert decontamination._Item(item, [])._common_subsequence(text) == row[-1]


def test_distributed_svd_finds_leading_singular_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(200, 5)) * [16, 8, 4, 2, 1] @ rng.normal(size=(5, 40))
    matrix += rng.normal(scale=0.01, size=matrix.shape)
    matrix_df = make_df(
        spark,
        "columns array<long>, values array<double>",
        [(range(40), row) for row in matrix],
    )
    actual = right_singular_vectors(matrix_df.repartition(4), 40, 5)
    expected = np.linalg.svd(matrix)[2][:5]
    assert np.abs(actual @ expected.T) == pytest.approx(np.eye(5), abs=1e-2)


@pytest.mark.parametrize("part_bytes", [200_000, 70_000])
def test_detects_copies_and_paraphrases_without_false_positives(spark, part_bytes):
    rng = Random(part_bytes)
    items = [prose(rng, rng.randint(15, 70), 50_000) for _ in range(450)]
    perturbations = [
        lambda item: item,
        lambda item: item.upper().replace(" ", ",\n"),
        lambda item: replace_random_words(rng, item, len(item.split()) // 4),
        lambda item: " ".join(
            f"{word} well" if i % 5 == 0 else word
            for i, word in enumerate(item.split())
        ),
    ]
    injected = {
        doc_id: perturbations[doc_id % 4](items[doc_id]) for doc_id in range(400)
    }
    injected |= dict.fromkeys(range(1000, 1300), items[449])
    shuffled = [
        " ".join(rng.sample(words, len(words))) for words in map(str.split, items[:50])
    ]
    snippets = (
        injected
        | dict(enumerate(shuffled, 2000))
        | dict.fromkeys(range(3000, 3200), "")
    )
    filler = [prose(rng, rng.randrange(200), 50_000) for _ in range(2 * len(snippets))]
    rows = [
        (doc_id, f"{filler.pop()} {text} {filler.pop()}")
        for doc_id, text in snippets.items()
    ]

    benchmark = make_df(spark, ITEMS_SCHEMA, list(enumerate(items)))
    leaks = ContaminationSearch(part_bytes=part_bytes).find(
        documents(spark, rows), benchmark
    )
    actual = set(collect_rows(leaks.select("doc_id", "item_id")))
    expected = {(doc_id, min(doc_id, 449)) for doc_id in injected}
    verbatim = {pair for pair in expected if pair[0] % 4 < 2 or pair[1] == 449}
    assert verbatim <= actual <= expected
    assert len(actual - verbatim) >= 0.95 * len(expected - verbatim)


def test_loose_paraphrase_requires_answer_and_edge_case_rows_do_not_match(spark):
    question = "which river runs through the old town of velmar before it reaches the northern sea"
    paraphrase = "which river runs past historic velmar on its way to the northern sea"
    items = [
        (1, question, "the Orn"),
        (1, question, "the Orn"),
        (2, None, None),
        (3, "", ""),
        (None, "x", None),
    ]
    long_text = f"{prose(Random(0), 100_000)} {question}"
    rows = [
        (10, f"{paraphrase}? The Orn."),
        (11, f"{paraphrase}? Nobody knows."),
        (None, question),
        *[(12, long_text)] * 2,
    ]
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), *rows])
    benchmark = with_clashing_columns(make_df(spark, ITEMS_SCHEMA, items))
    leaks = (
        ContaminationSearch()
        .find(docs, benchmark, answer="answer")
        .select("doc_id", "item_id", "overlap", "answer_found")
    )
    assert_same_rows(
        leaks, [(10, 1, 7 / 15, True), (None, 1, 1.0, False), (12, 1, 1.0, False)]
    )


def test_latent_space_is_fitted_on_all_documents(spark):
    items = [
        " ".join(f"{letter}{i}" for i in range(12)) for letter in "abcdefghijklmnopqrst"
    ]
    words = [item.split()[0] for item in items]
    docs = documents(
        spark, list(enumerate([*words, *(f"filler{i}" for i in range(30_000))]))
    )
    benchmark = decontamination._Benchmark(
        make_df(spark, ITEMS_SCHEMA, list(enumerate(items))).toArrow()
    )
    vectors = ContaminationSearch()._term_vectors(
        with_doc_keys(docs).drop("row"), benchmark
    )
    # Each item adds a dimension, as does each of the few documents that share a word with an item.
    assert vectors.shape[1] == len(items) + len(words)


def test_empty_tables_have_no_leaks(spark):
    text = prose(Random(0), 30)
    assert (
        ContaminationSearch()
        .find(documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, text)]))
        .collect()
        == []
    )
    assert (
        ContaminationSearch()
        .find(documents(spark, [(1, text)]), make_df(spark, ITEMS_SCHEMA, []))
        .collect()
        == []
    )


def test_flags_sample_documents_containing_benchmark_items(spark, data_dir):
    docs, items = (
        collect_rows(queries.read_corpus_table(spark, data_dir, name))
        for name in ("documents", "benchmark")
    )
    expected_ids = {doc[0] for doc in docs if any(text in doc[1] for _, text in items)}
    result = collect_rows(queries.benchmark_contamination(spark, data_dir))
    flagged_ids = {doc_id for doc_id, contaminated, *_ in result if contaminated}
    assert (
        len(result) == len(docs)
        and expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(expected_ids) + 1
    )


def test_pipeline_fits_latent_space_on_all_documents(spark, tmp_path, monkeypatch):
    item = prose(Random(0), 30)
    make_df(spark, ITEMS_SCHEMA, [(1, item)]).drop("answer").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs = documents(
        spark, list(enumerate([item, *(f"filler{i}" for i in range(30_000))]))
    )
    svd_row_counts = []

    def svd_spy(rows, *args, **kwargs):
        svd_row_counts.append(rows.count())
        return right_singular_vectors(rows, *args, **kwargs)

    monkeypatch.setattr(decontamination, "right_singular_vectors", svd_spy)
    clean_docs = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(collect_rows(clean_docs.select("doc_id"))) == [
        (doc_id,) for doc_id in range(1, 30_001)
    ]
    assert svd_row_counts == [30_002]
