"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tailback.llm import queries
from tailback.llm.jaccard import JaccardJoin
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    replace_random_words,
    split_lowercase_words,
    prose,
)


def get_shingles(text, size):
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def generate_near_duplicate_corpus(seed):
    """Generate a near-threshold cluster, an edit chain, prefixes across size bands, a shared passage and edge cases."""
    rng = Random(seed)
    original = prose(rng, 120)
    passage = prose(rng, 40)
    prefix_words = prose(rng, 400).split()
    texts = [replace_random_words(rng, original, rng.randrange(6)) for _ in range(90)]
    edit_chain = [prose(rng, 100)]
    while len(edit_chain) < 20:
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts += edit_chain + [
        " ".join(prefix_words[: int(6 * 1.12**step)]) for step in range(38) if step % 7
    ]
    texts += [f"{passage} {prose(rng, rng.randrange(12))}" for _ in range(40)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\nwords",
        "two words more",
    ]
    texts += [long_text := prose(rng, 30_000), long_text[9:]]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize(
    ("size", "threshold", "tile_rows"),
    [(4, "0.85", 512), (5, "0.8", 7), (1, "0.5", 30)],
)
def test_links_and_components_match_brute_force(
    spark, small_blocks, size, threshold, tile_rows
):
    rows = generate_near_duplicate_corpus(size)
    shingle_sets = {doc_id: get_shingles(text, size) for doc_id, text in rows}
    first_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    duplicates = [
        (doc_id, first_ids[shingles])
        for doc_id, shingles in shingle_sets.items()
        if shingles and first_ids[shingles] < doc_id
    ]
    overlaps = [
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(first_ids.values()), 2)
    ]
    similarities = [
        (
            a,
            b,
            Fraction(n_shared, len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared),
        )
        for a, b, n_shared in overlaps
    ]
    links = [
        (a, b, float(similarity))
        for a, b, similarity in similarities
        if similarity >= Fraction(threshold)
    ]
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, *_ in links + duplicates:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)

    join = JaccardJoin(documents(spark, rows), size, float(threshold), tile_rows)
    assert_same_rows(
        join.components(),
        [
            (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
            for doc_id in shingle_sets
        ],
    )
    for actual, expected in zip(join.links(), (links, duplicates)):
        assert_same_rows(actual, expected)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(43)]
    rows = [
        (1, " ".join(words[:23])),
        (2, " ".join(words[:20])),
        (3, " ".join(words[20:])),
        (4, " ".join(words[24:])),
    ]
    components = JaccardJoin(documents(spark, rows), 4, 0.85).components()
    assert_same_rows(components, [(1, 20, 1), (2, 17, 1), (3, 20, 3), (4, 16, 4)])


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    expected = [
        (1, "a b"),
        (1, "other text"),
        (None, "alone"),
        (None, "twice"),
        (7, "c d"),
        (8, None),
        (8, None),
        (9, ""),
    ]
    docs = documents(
        spark, [*expected, (1, "a b"), (2, "A B"), (None, "twice"), (None, "c d")]
    )
    result = JaccardJoin(docs).one_per_component()
    assert result.columns == docs.columns
    assert_same_rows(result.select("doc_id", "text"), expected)


def test_empty_corpus_has_no_components(spark):
    assert collect_rows(JaccardJoin(documents(spark, [])).components()) == []


def test_sample_corpus_matches_sql(spark, data_dir):
    result = queries.near_duplicate_components(spark, data_dir)
    assert_matches_sql(result, queries.NEAR_DUPLICATE_COMPONENTS_SQL, data_dir)
