"""Tests for the quality and toxicity classifiers on held-out data. The insults are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, lit, md5, sha1, when

import corpus_pipeline
from tailback.llm import queries, toxicity
from tailback.llm.boosting import GradientBoostingTrainer
from tailback.llm.documents import labelled_sample
from tailback.llm.logistic import LogisticModel, SparseMatrix
from tailback.llm.quality import QualityClassifier, text_statistics
from tailback.llm.toxicity import ClassifierChain
from tests.awkward_data import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose


def test_boosted_trees_learn_feature_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(0).random((3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)).astype(int)
    model = GradientBoostingTrainer().fit(rows[:2000], labels[:2000])
    predicted = model.predict(rows[2000:])
    assert np.mean((predicted >= 0.5) == labels[2000:]) > 0.96

    def traverse(row, features, thresholds, leaves, node=0):
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    for row, probability in zip(rows[2000:2020], predicted):
        margin = model.prior + sum(
            traverse(row, *tree)
            for tree in zip(model.features, model.thresholds, model.leaves)
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_statistics_match_hand_computed_values():
    statistics = text_statistics(pa.array(["Aa b.\nAa b.\n\n#1 Aa", *EDGE_CASE_TEXTS]))
    expected = {
        "n_bytes": 18,
        "n_words": 6,
        "n_lines": 3,
        "repeated_lines": 1 / 3,
        "lines_with_full_stop": 2 / 3,
        "upper_bytes": 3 / 18,
        "symbol_word_starts": 1 / 6,
        "top_1_gram": 3 / 6,
        "repeated_2_grams": 1 / 5,
    }
    assert {name: statistics[name][0] for name in expected} == pytest.approx(expected)
    assert all(
        np.isfinite(values).all() and values[1] == values[2] == 0
        for values in statistics.values()
    )


def test_training_sample_is_bounded_and_deduplicated_by_text(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "unlabelled"), (None, "no id")],
    )
    labels = make_df(
        spark,
        "doc_id long, good int",
        [(1, 0), (2, 0), (2, 1), (3, 0), (4, None), (None, 1), (9, 1)],
    )
    assert_same_rows(labelled_sample(docs, labels, ["good"], 100), [("a", 1), ("", 0)])
    assert labelled_sample(docs, labels, ["good"], 1).count() == 1


def test_quality_classifier_has_high_recall_on_held_out_documents(spark, data_dir):
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    scores = queries.quality_scores(spark, data_dir).join(labels, "doc_id")
    recalls = (
        scores.filter("held_out")
        .groupBy("quality")
        .agg(avg((scores.predicted == scores.quality).cast("int")))
    )
    assert [recall > 0.93 for _, recall in recalls.collect()] == [True, True]


@pytest.mark.parametrize(("label", "low", "high"), [(None, 0.5, 0.5), (1, 0.8, 1.0)])
def test_edge_case_texts_are_scored_when_classes_are_missing(spark, label, low, high):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, prose(Random(0), 200_000)), (3, "x")]
    docs = documents(spark, rows)
    labels = make_df(
        spark,
        "doc_id long, quality int, rude int",
        [(doc_id, label, label) for doc_id, _ in rows],
    )
    quality_score = QualityClassifier.fit(docs, labels).score("text")
    probabilities = ClassifierChain.fit(
        docs, labels, ["quality", "rude"]
    ).probabilities("text")
    scores = collect_rows(docs.select(quality_score, probabilities["rude"]))
    assert len(scores) == len(rows) and all(
        low <= score <= high for pair in scores for score in pair
    )
    assert documents(spark, []).select(quality_score, probabilities).collect() == []


def test_chain_detects_toxicity_in_held_out_documents(spark, data_root):
    docs, labels = (
        queries.read_corpus_table(spark, data_root / "sf0.1", name)
        for name in ("documents", "labels")
    )
    chain = ClassifierChain.fit(docs, labels.filter("doc_id % 3 > 0"), ["toxic"])
    rejected = (
        (chain.probabilities("text")["toxic"] > queries.MAX_TOXICITY)
        .cast("int")
        .alias("rejected")
    )
    held_out = docs.join(labels.filter("doc_id % 3 = 0"), "doc_id").select(
        "toxic", rejected
    )
    rejection_rates = dict(held_out.groupBy("toxic").avg("rejected").collect())
    assert rejection_rates[0] < 0.005 and rejection_rates[1] > 0.88


def test_chain_trains_on_out_of_fold_probabilities_of_previous_category(
    spark, monkeypatch
):
    rng = Random(0)
    insults = [f"{letter * 3}brain" for letter in "abcdefghijkl"]
    texts = [
        f"{prose(rng, 20)} {insults[doc_id % 12] if doc_id < 240 else ''} ke"
        for doc_id in range(1200)
    ]
    # No single insult occurs in enough threats to become a feature for them, so the signal must come from the chain.
    labels = [(doc_id, int(doc_id < 240), int(doc_id < 48)) for doc_id in range(1200)]
    train_sizes, original_fit = [], LogisticModel.fit

    def spy_fit(matrix, targets, l2):
        train_sizes.append(len(targets) // toxicity._COPIES)
        return original_fit(matrix, targets, l2)

    monkeypatch.setattr(LogisticModel, "fit", spy_fit)
    labels = make_df(spark, "doc_id long, insult int, threat int", labels)
    chain = ClassifierChain.fit(
        documents(spark, list(enumerate(texts))), labels, ["insult", "threat"]
    )
    assert (
        train_sizes[0] == train_sizes[-1] == 1200
        and sum(1200 - size for size in train_sizes[1:-1]) == 1200
    )

    held_out = documents(
        spark, [(0, prose(rng, 3000) + " CCCbrain!"), (1, prose(rng, 3000))]
    )
    toxic, non_toxic = (
        row[1]
        for row in sorted(
            held_out.select("doc_id", chain.probabilities("text")).collect()
        )
    )
    assert toxic.insult > 0.95 and 0.1 < toxic.threat < 0.3
    assert non_toxic.insult < 0.05 and non_toxic.threat < 0.02


def test_pipeline_trains_toxicity_classifier_on_all_labelled_texts(spark, tmp_path):
    # Each synthetic insult occurs in exactly two texts, the minimum needed to become a feature.
    doc_id = col("doc_id")
    insult = when(doc_id < 400, md5((doc_id % 200).cast("string")))
    docs = (
        spark.range(40_000)
        .toDF("doc_id")
        .withColumn("text", concat_ws(" ", insult, sha1(F.hex(doc_id))))
    )
    labels = docs.select(
        "doc_id", lit(1).alias("quality"), (doc_id < 400).cast("int").alias("toxic")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    non_toxic_docs = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert tuple(non_toxic_docs.agg(F.min("doc_id"), count("*")).first()) == (
        400,
        39_600,
    )


def test_chain_trains_on_all_blocks_when_data_exceeds_block_size(spark, monkeypatch):
    docs = documents(
        spark,
        [
            (doc_id, f"{doc_id} {'numbskull' if doc_id < 60 else ''}")
            for doc_id in range(300)
        ],
    )
    labels = docs.select(
        "doc_id",
        *((col("doc_id") < 60).cast("int").alias(name) for name in ("rude", "toxic")),
    )
    sizes = []

    def fake_fit_blocks(blocks, l2):
        collected_blocks = blocks.collect()
        sizes.append(
            [len(targets) // toxicity._COPIES for _, targets in collected_blocks]
        )
        return LogisticModel.fit(*collected_blocks[0], l2)

    monkeypatch.setattr(LogisticModel, "fit_blocks", fake_fit_blocks)
    ClassifierChain.fit(docs, labels, ["rude", "toxic"], block_entries=200, n_folds=2)
    assert (
        sum(sizes[0]) == sum(sizes[1] + sizes[2]) == sum(sizes[3]) == 300
        and max(sizes[0]) < 200
    )


def test_distributed_fit_matches_local_fit(spark):
    def to_sparse(dense):
        return SparseMatrix(*np.nonzero(dense), dense[dense != 0], dense.shape)

    rng = np.random.default_rng(0)
    features = rng.random((600, 5)) * (rng.random((600, 5)) < 0.4)
    labels = (features @ [3, -2, 1, 0, 0] + rng.normal(size=600) > 1).astype(int)
    blocks = [
        (to_sparse(features[indices]), labels[indices])
        for indices in np.array_split(np.argsort(labels), 3)
    ]
    distributed = LogisticModel.fit_blocks(
        spark.sparkContext.parallelize(blocks, 4), 0.3
    )
    local = LogisticModel.fit(to_sparse(features), labels, 0.3)
    assert [*distributed.weights, distributed.bias] == pytest.approx(
        [*local.weights, local.bias]
    )
