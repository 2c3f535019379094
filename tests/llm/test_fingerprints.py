"""Tests for quartile fingerprints: agreement with a byte-by-byte reference and sensitivity to edits."""

from math import log
from random import Random

from tailback.llm import fingerprints
from tailback.llm.fingerprints import (
    MAX_DIFFERENCE,
    fingerprint_distance,
    fingerprint,
    fingerprint_similarity,
)
from tests.awkward_data import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, replace_random_words, prose


def reference_fingerprint(text):
    data = (text or "").encode() + bytes(4)
    counts = [0] * 128
    for start in range(len(data) - 4):
        for (second_offset, third_offset), multiplier in fingerprints._TRIPLETS:
            triplet = int.from_bytes(
                [data[start], data[start + second_offset], data[start + third_offset]],
                "little",
            )
            counts[triplet * multiplier % 2**32 // 2**25] += 1
    quartiles = sorted(counts)[31:96:32]
    ratios = [15 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]]
    body = int(
        "".join(
            str(sum(count > quartile for quartile in quartiles)) for count in counts
        ),
        4,
    )
    return f"{int(log(len(data) - 3, 1.3)):02x}{ratios[0]:x}{ratios[1]:x}{body:064x}"


def test_fingerprint_matches_reference_implementation(spark):
    rng = Random(0)
    rows = list(
        enumerate(
            EDGE_CASE_TEXTS * 2 + [prose(rng, size) for size in (1, 2, 30, 400, 20_000)]
        )
    )
    rows += [(None, "no id"), rows[3]]
    result = documents(spark, rows).select("doc_id", fingerprint("text"))
    assert_same_rows(
        result, [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    assert documents(spark, []).select(fingerprint("text")).collect() == []


def test_similarity_decreases_with_edit_count(spark):
    rng = Random(1)
    originals = [prose(rng, 400) for _ in range(30)]
    rows = [
        (n_edits, text, replace_random_words(rng, text, n_edits))
        for text in originals
        for n_edits in (0, 10, 100, 400)
    ]
    pairs = make_df(spark, "edits int, first string, second string", rows)
    scores = pairs.select(
        "edits",
        fingerprint_similarity(fingerprint("first"), fingerprint("second")).alias(
            "score"
        ),
    )
    means = [mean for _, mean in sorted(scores.groupBy("edits").avg("score").collect())]
    assert 1 == means[0] > means[1] > means[2] > means[3] >= 0


def test_distance_is_symmetric_bounded_and_null_for_invalid_input(spark):
    zeros = "00" * 34
    ones = "ff" * 34
    one_bucket_changed = "00" * 33 + "03"
    cases = [
        (zeros, ones, MAX_DIFFERENCE),
        (zeros, one_bucket_changed, 6),
        (None, ones, None),
        ("junk", ones, None),
    ]
    pairs = make_df(spark, "a string, b string, expected long", cases)
    for distance_ab, distance_ba, expected in collect_rows(
        pairs.select(
            fingerprint_distance("a", "b"), fingerprint_distance("b", "a"), "expected"
        )
    ):
        assert distance_ab == distance_ba == expected
