"""Helpers for keying and filtering documents, regardless of any extra columns."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tailback.functions.columns import fingerprint, all_not_null
from tailback.llm.tasks import lot
from tailback.operators.groups import lookup_join

# The key includes the text hash so that results join back to the right row even when ids are null or duplicated.
DOC_KEY_COLUMNS = ["doc_id", "text_hash"]

# Blocked Bloom filter with 64-bit rows. The false positive rate is about 3% until the row limit is reached.
_IDS_PER_FILTER_ROW = 8
_BITS_PER_ID = 4
_MAX_FILTER_ROWS = 500_000


def with_doc_keys(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``text``, plus the full original record as a ``row`` struct."""
    return docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        make_valid_utf8("text").alias("text"),
        struct("*").alias("row"),
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents with no match in ``excluded`` on ``DOC_KEY_COLUMNS``."""
    return lookup_join(
        with_doc_keys(docs),
        excluded.select(DOC_KEY_COLUMNS),
        DOC_KEY_COLUMNS,
        "left_anti",
    ).select("row.*")


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str]
) -> DataFrame:
    """Return ``text`` and ``label_cols`` for each distinct labelled text.

    Rows with a null label are dropped, and conflicting labels for a text resolve to the maximum.
    Labelled texts are shuffled once; most unlabelled texts are filtered out before the shuffle.
    """
    valid_labels = labels.filter(all_not_null(*label_cols)).select(
        "doc_id", *label_cols
    )
    texts = (
        _bloom_filter_labelled(docs, valid_labels)
        .groupBy("doc_id")
        .agg(F.max(coalesce("text", lit(""))).alias("text"))
    )
    # Deduplicate by fingerprint so both joins reuse the same shuffle of the texts. The first must be an outer join,
    # or Spark would push any filter on the label ids down to that branch only and shuffle it separately.
    joined = texts.select("doc_id", fingerprint("text").alias("_fingerprint")).join(
        valid_labels, "doc_id", "left"
    )
    deduplicated = joined.groupBy("_fingerprint").agg(
        F.min("doc_id").alias("doc_id"), *_max_label_aggs(label_cols)
    )
    return texts.join(deduplicated.filter(all_not_null(*label_cols)), "doc_id").select(
        "text", *label_cols
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Like ``labelled_texts``, but return at most ``max_rows`` texts, sampled by the hash of ``doc_id``."""
    valid_labels = labels.filter(all_not_null(*label_cols)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(*_max_label_aggs(label_cols))
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    return _join_labels(docs, broadcast(sampled), label_cols)


def _bloom_filter_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for all labelled documents, plus some false positives, without shuffling text.

    The labels may be too large to broadcast, so a size-bounded Bloom filter of their ids is broadcast instead.
    """
    n_rows = min(labels.count() // _IDS_PER_FILTER_ROW + 1, _MAX_FILTER_ROWS)
    # Cast to a common type, because equal ids of different types hash differently.
    doc_id = col("doc_id").cast(
        docs.select("doc_id").union(labels.select("doc_id")).schema[0].dataType
    )
    bit_positions = [
        lot(64, doc_id, lit(seed)).cast("int") for seed in range(_BITS_PER_ID)
    ]
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (call_function("shiftleft", lit(1).cast("long"), p) for p in bit_positions),
    )
    row_index = lot(n_rows, doc_id)
    bloom_filter = labels.groupBy(row_index.alias("row")).agg(
        bit_or(mask).alias("bits")
    )
    might_contain = (row_index == col("row")) & (mask.bitwiseAND(col("bits")) == mask)
    return (
        docs.select("doc_id", "text")
        .filter(all_not_null("doc_id"))
        .join(broadcast(bloom_filter), might_contain, "left_semi")
    )


def _join_labels(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str]
) -> DataFrame:
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        labels, "doc_id"
    )
    deduplicated_by_id = texts.groupBy("doc_id").agg(
        F.max("text").alias("text"), *_max_label_aggs(label_cols)
    )
    return deduplicated_by_id.groupBy("text").agg(*_max_label_aggs(label_cols))


def _max_label_aggs(label_cols: Sequence[str]) -> list[Column]:
    return [F.max(col(name).cast("int")).alias(name) for name in label_cols]
