"""End-to-end pipeline tests on a corpus with injected cases for every stage. The toxic texts are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, length

import corpus_pipeline
from tailback.llm.tasks import materialize
from tests.awkward_data import make_df
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, replace_random_words, prose

RANDOM = Random(0)
ITEM = prose(RANDOM, 30)
PASSAGE = prose(RANDOM, 60)
OWN_WORDS = prose(RANDOM, 150)
CLEAN_DOCS = [
    *enumerate(
        [f"{prose(RANDOM, 100)} {PASSAGE}", *(prose(RANDOM, 200) for _ in range(99))]
    )
]
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS, start=100),
    (100, None),
    (None, prose(RANDOM, 80)),
    (120, prose(RANDOM, 50_000)),
]
TOXIC_DOCS = [
    (200 + i, f"{prose(RANDOM, 50)} numbskull {prose(RANDOM, 50)}") for i in range(30)
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[1][1]),
    (301, replace_random_words(RANDOM, CLEAN_DOCS[2][1], 2)),
    CLEAN_DOCS[3],
]
SHARED_PASSAGE_DOCS = [(400, f"{PASSAGE}\n{OWN_WORDS}"), (401, PASSAGE)]
CONTAMINATED_DOCS = [(500, f"{prose(RANDOM, 90)} {ITEM} {prose(RANDOM, 90)}")]


def write_folder(spark, corpus_dir, rows):
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    labels = [
        (doc_id, 1, int(doc_id >= 200))
        for doc_id, _ in CLEAN_DOCS[::2] + TOXIC_DOCS[::2]
    ] + [(1, None, None)]
    tables = {
        "documents": docs,
        "labels": make_df(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": make_df(
            spark, "item_id long, text string", [(1, ITEM), (2, None)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return docs


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    docs = input_docs = write_folder(
        spark,
        tmp_path,
        CLEAN_DOCS
        + EDGE_CASE_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS
        + CONTAMINATED_DOCS,
    )
    expected = {
        "toxicity": DUPLICATE_DOCS + SHARED_PASSAGE_DOCS + CONTAMINATED_DOCS,
        "near_duplicates": SHARED_PASSAGE_DOCS + CONTAMINATED_DOCS,
        "substring_dedup": [(400, OWN_WORDS), *CONTAMINATED_DOCS],
        "decontamination": [(400, OWN_WORDS)],
    }
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        if name in expected:
            assert docs.dtypes == input_docs.dtypes
            assert_same_rows(
                docs.select("doc_id", "text"),
                CLEAN_DOCS + EDGE_CASE_DOCS + expected[name],
            )
            assert docs.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    expected_ids = [
        doc_id
        for doc_id, _ in CLEAN_DOCS + EDGE_CASE_DOCS + expected["decontamination"]
    ]
    assert_same_rows(docs.filter("start = 0").select("doc_id"), zip(expected_ids))


def test_filtering_emptied_documents_evaluates_udf_once(spark, tmp_path, capsys):
    corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, SHARED_PASSAGE_DOCS), str(tmp_path)
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_folder(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_packs_most_sample_documents_into_full_sequences(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir)
    n_docs, avg_sequence_length = pieces.agg(
        count_distinct("doc_id"), F.sum("length") / count_distinct("sequence_id")
    ).first()
    assert 120 < n_docs < 190 and avg_sequence_length == pytest.approx(1024, rel=0.02)
