"""Exact substring deduplication: use suffix automata to remove passages that occur in an earlier document.

Matching every text against every reference shard would be quadratic, so texts are routed by hash. Each word
window has an *anchor* (its minimizer, the minimum hash of its shorter n-grams), and the first document with
that anchor is its *owner*. Identical windows share an owner, so only that owner's shard is searched. A window
missing from its owner can only duplicate another unmatched window; these are routed again with the full
window as the anchor. Hashes are used only for routing: all removed text is matched word for word.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    inline,
    lit,
    octet_length,
    struct,
)

from tailback.functions.columns import total
from tailback.llm.arrays import (
    lengths_to_offsets,
    list_column,
    mix64,
    reduce_rows,
    runs,
)
from tailback.llm.documents import DOC_KEY_COLUMNS, with_doc_keys
from tailback.llm.parcels import Census
from tailback.llm.suffix_automaton import (
    AUTOMATON_SCHEMA,
    SuffixAutomaton,
    build_automaton,
)
from tailback.llm.tasks import (
    block_bytes,
    count_blocks,
    lot,
    map_blocks,
    map_groups,
    map_partitions,
    materialize,
    map_text_column,
)
from tailback.llm.words import Words, hash_ngrams
from tailback.operators.groups import lookup_join, union_by_name

# A passage covers a document's words from position ``first`` (inclusive) to ``end`` (exclusive).
_PASSAGES = "doc_id long, text_hash long, first long, end long, text string"
_REMAINS = "text string, n_words long, n_removed long, removed array<struct<first: long, end: long>>"
# Longer anchors are barely more selective, and there would be more of them.
_MAX_ANCHOR_WORDS = 12
# Building an automaton takes about 100 times as much memory as its input text.
_SHARDS_PER_BLOCK = 16
_MAX_BROADCAST_BYTES = 32 << 20


def remove_repeated_substrings(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that also occurs in a document with a smaller ID.

    Words are split on ASCII whitespace and compared without normalization, always against the original
    input. Returns, per row, ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``, the maximal
    ``removed`` spans of word positions, and the original ``row``.

    Null text stays null and has zero words. Rows with the same ID are not deduplicated against each other,
    and rows with a null ID are excluded from matching. Text with no duplicate spans is returned unchanged.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    keyed_docs = with_doc_keys(docs)
    spans = _repeated_spans(keyed_docs.filter(col("doc_id").isNotNull()), min_words)
    spans = spans.groupBy(*DOC_KEY_COLUMNS).agg(
        array_sort(collect_set(struct("first", "end"))).alias("spans")
    )
    keyed_docs = lookup_join(
        keyed_docs, materialize(spans, "repeats"), DOC_KEY_COLUMNS, "left"
    )
    deduplicated = map_text_column(_remove_spans, _REMAINS, "row.text", "spans")
    # With a plain projection, a caller's filter would be pushed down and rerun the UDF in a second Python worker.
    return keyed_docs.select("doc_id", inline(F.array(deduplicated)), "row")


def _repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    pending = docs.select(*DOC_KEY_COLUMNS, lit(0).cast("long").alias("first"), "text")
    matched_spans = []
    for seed in count():
        anchor_words = window if seed else min(window // 2 + 1, _MAX_ANCHOR_WORDS)
        passages = _Router(
            window, anchor_words, seed, Census(count_blocks(pending), bits=64)
        ).route(pending)
        match_results = materialize(_stream_through_shards(passages, window), "matches")
        matched_spans.append(match_results.filter(col("text").isNull()))
        pending = match_results.filter(col("text").isNotNull())
        if pending.isEmpty():
            return union_by_name(*matched_spans)


@dataclass(frozen=True)
class _Router:
    window: int
    anchor_words: int
    seed: int
    census: Census

    def route(self, passages: DataFrame) -> DataFrame:
        """Return maximal runs of windows that share an ``owner`` and whose anchors occur in multiple documents."""
        blocks = passages.withColumn(
            "block", lot(self.census.n_buckets, *DOC_KEY_COLUMNS, "first")
        )
        anchor_counts = self.census.take(blocks, self._holdings)
        routed = map_blocks(
            blocks, anchor_counts, self._stretches, f"{_PASSAGES}, owner long"
        )
        return materialize(
            routed.withColumn("n_bytes", octet_length("text")), "passages"
        )

    def _anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start position and window count for each run of windows with the same anchor."""
        min_hashes = mix64(
            hash_ngrams(words.hashes, self.anchor_words) + np.uint64(self.seed)
        )
        n_covered = 1
        n_candidates = self.window - self.anchor_words + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            min_hashes[:-step] = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered += step
        window_starts = words.window_starts(self.window)
        run_starts, run_lengths = runs(
            min_hashes[window_starts], words.rows[window_starts]
        )
        # Minimum hashes are biased toward small values, so rehash them to avoid skew in the first buckets.
        return (
            mix64(min_hashes[window_starts[run_starts]]),
            window_starts[run_starts],
            run_lengths,
        )

    def _holdings(self, passages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = Words(passages["text"])
        anchors, starts, _ = self._anchors(words)
        return anchors, passages["doc_id"].to_numpy()[words.rows[starts]]

    def _stretches(self, passages: pa.Table, anchor_counts: pa.Table) -> pa.Table:
        words = Words(passages["text"])
        anchors, starts, n_windows = self._anchors(words)
        counts, owners = self.census.look_up(anchor_counts, anchors)
        run_starts, run_lengths = runs(counts > 0, owners, words.rows[starts])
        run_starts, last_idx = (
            run_starts[counts[run_starts] > 0],
            (run_starts + run_lengths - 1)[counts[run_starts] > 0],
        )
        starts, ends = (
            starts[run_starts],
            starts[last_idx] + n_windows[last_idx] + self.window - 1,
        )
        row_idx = words.rows[starts]
        texts = pa.array(words.passages(starts, ends), pa.string())
        routed = _slice_passages(
            passages,
            row_idx,
            starts - words.bounds[row_idx],
            ends - words.bounds[row_idx],
            texts,
        )
        return routed.append_column("owner", pa.array(owners[run_starts]))


def _stream_through_shards(passages: DataFrame, window: int) -> DataFrame:
    """Match passages against their owner's shard. Matched spans have null text; unmatched spans keep their text."""
    block_size = block_bytes(passages.sparkSession)
    is_reference = col("doc_id") == col("owner")
    n_shards = math.ceil(
        passages.agg(total("n_bytes", is_reference)).first()[0]
        * _SHARDS_PER_BLOCK
        / block_size
    )
    passages = passages.withColumn("shard", lot(max(n_shards, 1), "owner"))
    references = passages.filter(is_reference).select("shard", "text")
    automata = map_groups(
        references,
        ["shard"],
        _build_shard,
        f"shard long, n_bytes long, {AUTOMATON_SCHEMA}",
    )
    automata = materialize(automata, "automata")
    # Above the broadcast threshold, the join shuffles each automaton only to the tasks that need it.
    if automata.agg(total("n_bytes")).first()[0] <= _MAX_BROADCAST_BYTES:
        automata = broadcast(automata)
    # Salt hot shards so that each group holds about one block of candidate passages.
    candidates = passages.filter(~is_reference)
    salt_counts = candidates.groupBy("shard").agg(
        ceil(F.sum("n_bytes") / block_size).alias("n_lots")
    )
    salted_groups = (
        lookup_join(candidates, materialize(salt_counts, "shard-sizes"), ["shard"])
        .groupBy("shard", lot(col("n_lots"), *DOC_KEY_COLUMNS, "first").alias("lot"))
        .agg(collect_list(struct(*DOC_KEY_COLUMNS, "first", "text")).alias("passages"))
    )
    return map_partitions(
        lookup_join(salted_groups, automata, ["shard"]),
        partial(_match_batches, window=window),
        _PASSAGES,
    )


def _build_shard(references: pa.Table) -> pa.Table:
    automaton = build_automaton(
        dict.fromkeys(references["text"].cast(pa.binary()).to_pylist())
    )
    n_bytes = sum(map(len, automaton.values()))
    return pa.Table.from_pylist(
        [{"shard": references["shard"][0].as_py(), "n_bytes": n_bytes, **automaton}]
    )


def _match_batches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.Table]:
    for batch in batches:
        for passages, *arrays in zip(
            *batch.select(["passages", "words", "states", "arcs"]).columns
        ):
            automaton = SuffixAutomaton(*(array.as_py() for array in arrays))
            yield _match(automaton, pa.Table.from_struct_array(passages.values), window)


def _match(automaton: SuffixAutomaton, passages: pa.Table, window: int) -> pa.Table:
    words = Words(passages["text"])
    match_lengths = np.empty(len(words.starts), np.int64)
    for text, start, end in zip(
        passages["text"].cast(pa.binary()).to_pylist(), words.bounds, words.bounds[1:]
    ):
        match_lengths[start:end] = automaton.matching_statistics(text.split())
    window_starts = words.window_starts(window)
    is_duplicate = match_lengths[window_starts + window - 1] >= window
    run_starts, run_lengths = runs(is_duplicate, words.rows[window_starts])
    starts = window_starts[run_starts]
    ends = window_starts[run_starts] + run_lengths + window - 1
    row_idx = words.rows[starts]
    texts = pa.array(
        words.passages(starts, ends), pa.string(), mask=is_duplicate[run_starts]
    )
    return _slice_passages(
        passages,
        row_idx,
        starts - words.bounds[row_idx],
        ends - words.bounds[row_idx],
        texts,
    )


def _slice_passages(
    passages: pa.Table,
    row_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    texts: pa.Array,
) -> pa.Table:
    """Build a passage row for each slice, with word positions relative to the start of the document."""
    offsets = passages["first"].to_numpy()[row_idx]
    doc_keys = {name: passages[name].take(row_idx) for name in DOC_KEY_COLUMNS}
    return pa.table(
        {**doc_keys, "first": starts + offsets, "end": ends + offsets, "text": texts}
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    row_idx = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    # Use batch-wide positions with a gap of one after each text, so spans never merge across texts.
    row_offsets = words.bounds + np.arange(len(words.bounds))
    starts, ends = (
        spans.flatten().field(name).to_numpy() + row_offsets[row_idx]
        for name in ("first", "end")
    )
    ends = np.maximum.accumulate(ends)
    run_starts, run_lengths = runs(np.cumsum(starts > np.append(-1, ends[:-1])))
    row_idx = row_idx[run_starts]
    starts = starts[run_starts] - row_offsets[row_idx]
    ends = ends[run_starts + run_lengths - 1] - row_offsets[row_idx]

    buffers = texts.cast(pa.binary()).to_pylist()
    for row, start, end in zip(
        row_idx[::-1].tolist(), starts[::-1].tolist(), ends[::-1].tolist()
    ):
        word_offsets = words.starts[words.bounds[row] : words.bounds[row + 1]]
        text_offset = words.byte_bounds[row]
        if end == len(word_offsets):
            buffers[row] = buffers[row][: word_offsets[start] - text_offset].rstrip()
        else:
            buffers[row] = (
                buffers[row]
                if isinstance(buffers[row], bytearray)
                else bytearray(buffers[row])
            )
            del buffers[row][
                word_offsets[start] - text_offset : word_offsets[end] - text_offset
            ]

    span_offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(texts)))
    columns = {
        "text": pa.array(buffers, pa.binary()).cast(pa.string()),
        "n_words": words.counts,
        "n_removed": reduce_rows(ends - starts, span_offsets),
        "removed": list_column(
            pa.StructArray.from_arrays([starts, ends], ["first", "end"]), span_offsets
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
