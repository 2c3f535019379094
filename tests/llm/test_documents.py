"""Tests for joining corpus texts to their labels. All texts are synthetic."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, repeat

from tailback.llm.documents import labelled_texts
from tailback.session import session_settings
from tests.awkward_data import make_df
from tests.compare import assert_same_rows
from tests.llm.corpora import documents

N_DOCS, TEXT_BYTES = 2_000, 4_096


@pytest.fixture(autouse=True)
def labels_too_many_to_broadcast(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def docs(spark, tmp_path):
    text = repeat(md5(F.hex("doc_id")), TEXT_BYTES // 32)
    spark.range(N_DOCS).toDF("doc_id").withColumn("text", text).write.parquet(
        str(tmp_path / "docs")
    )
    return spark.read.parquet(str(tmp_path / "docs"))


def get_shuffle_bytes(executed_df, capsys):
    """Return the total uncompressed shuffle bytes of an already collected DataFrame. Reused exchanges count once."""
    executed_df.explain("formatted")
    sizes = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w+).*\n.*- Exchange",
        capsys.readouterr().out,
    )
    return sum(
        float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit) for size, unit in sizes
    )


@pytest.mark.parametrize("every", [1, 4])
def test_shuffles_only_labelled_texts_exactly_once(spark, docs, capsys, every):
    labels = (
        spark.range(N_DOCS).toDF("doc_id").withColumn("good", col("doc_id") % 3 == 0)
    )
    texts = labelled_texts(docs, labels.filter(col("doc_id") % every == 0), ["good"])
    assert len(texts.collect()) == N_DOCS // every
    assert 1 <= get_shuffle_bytes(texts, capsys) / (N_DOCS // every * TEXT_BYTES) < 1.3


def test_saturated_filter_does_not_change_results(docs, monkeypatch):
    monkeypatch.setattr("tailback.llm.documents._MAX_FILTER_ROWS", 2)
    labelled_docs = docs.filter("doc_id % 4 = 0").withColumn("good", lit(1))
    assert_same_rows(
        labelled_texts(docs, labelled_docs.drop("text"), ["good"]),
        labelled_docs.select("text", "good"),
    )


@pytest.mark.parametrize("id_type", ["long", "int"])
def test_deduplicates_by_id_and_takes_max_labels_per_text(spark, id_type):
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, ""), (-5, "a")]
    docs = documents(
        spark,
        [*rows, (6, "b"), (6, "c"), (-7, "b"), (8, "half labelled"), (None, "no id")],
    )
    label_rows = [
        (1, 0, 1),
        (2, 0, 0),
        (2, 1, 0),
        (3, 0, 0),
        (4, 1, 0),
        (6, 1, 1),
        (-7, 0, 0),
        (8, 1, None),
    ]
    labels = make_df(
        spark,
        f"doc_id {id_type}, good int, rude int",
        [*label_rows, (None, 1, 1), (9, 1, 1)],
    )
    expected = [("a", 1, 1), ("", 1, 0), ("c", 1, 1), ("b", 0, 0)]
    assert_same_rows(labelled_texts(docs, labels, ["good", "rude"]), expected)
