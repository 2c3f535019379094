"""Score texts with a distributed n-gram language model trained on the full corpus.

The model is a table of automaton arcs, sharded by key range. Each block of texts requests the arcs it
can reach from the shards, then builds and runs the automaton locally. A fixed number of the most
frequent arcs, which most blocks would request, are broadcast instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tailback.functions.columns import total
from tailback.llm.arrays import Grouping, distinct, reduce_rows
from tailback.llm.backoff_automaton import (
    DISCOUNT,
    ROOT_KEY,
    BackoffAutomaton,
    Paths,
    arc_keys,
    ngram_paths,
    ngrams,
    hash_tokens,
)
from tailback.llm.documents import with_doc_keys
from tailback.llm.parcels import (
    get_block_id,
    pack,
    packed_batch_schema,
    repeat_per_entry,
    unpack,
)
from tailback.llm.tasks import (
    block_bytes,
    chunks,
    count_blocks,
    lot,
    map_blocks,
    map_groups,
    map_partitions,
    materialize,
)
from tailback.operators.groups import union_by_name

_ARC_FIELDS = ("key", "count", "failure_weight")
_ARCS = packed_batch_schema(*_ARC_FIELDS)
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"
# Requests identify an arc by these bits of its key. Responses carry full keys, so collisions are harmless.
_TAG_BITS = np.uint64(0xFFFFFFFF)
# A word is a hot key if its corpus count exceeds the block size divided by this value: about 5% of a shard's words.
_BYTES_PER_BUSY_WORD = 128
_MAX_BUSY_WORDS = 100_000
_NO_WORDS = np.empty(0, np.uint64)
# Caps the broadcast arcs at 5 MB regardless of corpus size. Their packed batches are addressed to every block.
_MAX_COMMON_ARCS = 250_000
_EVERY_BLOCK = -1


@dataclass(frozen=True)
class NgramModel:
    """A backoff n-gram model over words (split on ASCII whitespace, A-Z lowercased) and an end-of-text token."""

    shards: DataFrame
    common_arcs: Broadcast
    n_shards: int
    order: int
    n_tokens: int
    n_words: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 3, min_count: int = 3) -> "NgramModel":
        """Fit the model by counting each row's n-grams. Null text is treated as empty, and duplicate rows all count.

        Every unigram becomes an arc. Longer n-grams seen fewer than ``min_count`` times are pruned, and their
        probability mass goes to their state's failure arc. With an empty corpus, every text has probability 1.
        """
        texts = with_doc_keys(docs).select("text")
        n_shards = count_blocks(texts)
        ngram_counts = [_frequent_ngrams(texts, 1, min_count, n_shards, _NO_WORDS)]
        if order > 1:
            ngram_counts.append(
                _frequent_ngrams(
                    texts, order, min_count, n_shards, _hot_word_keys(ngram_counts[0])
                )
            )
        build_shard = partial(_build_shard, n_common=_MAX_COMMON_ARCS // n_shards)
        shards = map_groups(
            union_by_name(*ngram_counts),
            ["block"],
            build_shard,
            f"{_ARCS}, n_tokens long, n_words long",
        )
        shards = materialize(shards, "ngram-model")
        n_tokens, n_words = shards.agg(total("n_tokens"), total("n_words")).first()
        is_common = col("block") == _EVERY_BLOCK
        common_arcs = docs.sparkSession.sparkContext.broadcast(
            shards.where(is_common).toArrow()
        )
        return cls(
            shards.where(~is_common), common_arcs, n_shards, order, n_tokens, n_words
        )

    def score(self, docs: DataFrame, waves: int = 3) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities of its full text.

        ``score`` uses the full model and ``base_score`` uses unigrams only. A null or empty text is scored as
        a single end-of-text token. Arc requests and responses are larger than the texts, so blocks are processed
        in sequential ``waves``, which reduces peak scratch space without affecting the results.
        """
        texts = with_doc_keys(docs).select("doc_id", "text")
        n_blocks = count_blocks(texts)
        blocks = texts.withColumn("block", lot(n_blocks, "doc_id", "text"))
        waves = max(
            1, min(waves, n_blocks // docs.sparkSession.sparkContext.defaultParallelism)
        )
        return union_by_name(
            *(
                self._score_blocks(blocks.where(col("block") % waves == wave))
                for wave in range(waves)
            )
        )

    def _score_blocks(self, blocks: DataFrame) -> DataFrame:
        shared_kwargs = {"common": self.common_arcs, "order": self.order}
        request_arcs = partial(_request_arcs, **shared_kwargs, n_shards=self.n_shards)
        arcs = map_blocks(
            self.shards,
            map_groups(blocks, ["block"], request_arcs, packed_batch_schema("tag")),
            _lookup_arcs,
            _ARCS,
        )
        score_block = partial(
            _score_block, **shared_kwargs, n_tokens=self.n_tokens, n_words=self.n_words
        )
        return materialize(map_blocks(blocks, arcs, score_block, _SCORES), "scores")


def _frequent_ngrams(
    texts: DataFrame, order: int, min_count: int, n_shards: int, hot_words: np.ndarray
) -> DataFrame:
    """Count arcs using ``ngram_paths``, so that an n-gram is shuffled as the prefix of a longer one."""
    chunk_bytes = block_bytes(texts.sparkSession)
    steps = [f"label_{step}" for step in range(max(order - 1, 1))]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        count_paths = partial(_count_paths, steps=steps, n_shards=n_shards)
        for rows in chunks(batches, chunk_bytes):
            yield from map(
                count_paths, ngram_paths(hash_tokens(rows["text"])[0], order, hot_words)
            )

    def merge_counts(parcels: pa.Table) -> pa.Table:
        prefixes = (steps[:length] for length in range(1, len(steps) + 1))
        return pa.concat_tables(
            _aggregate_arc_counts(parcels, prefix, order == 1, min_count, n_shards)
            for prefix in prefixes
        )

    counts = map_partitions(
        texts, count_partition, packed_batch_schema("head", "length", *steps, "count")
    )
    if order > 1:
        # Each shard receives all n-gram lengths at once, so scale the partitions by their number, with at least one per shard.
        n_tasks = len(steps) * int(
            texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        counts = counts.repartition(max(n_tasks, n_shards), "block")
    return materialize(
        map_groups(
            counts,
            ["block"],
            merge_counts,
            packed_batch_schema("key", "count", "leaving", "n_arcs"),
        ),
        "ngrams",
    )


def _hot_word_keys(words: DataFrame) -> np.ndarray:
    """Return the keys of words that start too many n-grams for a single shard."""
    threshold = block_bytes(words.sparkSession) // _BYTES_PER_BUSY_WORD

    def filter_hot_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            keys, counts = (
                unpack(batch, field).astype(np.int64) for field in ("key", "count")
            )
            yield pa.table({"key": keys, "count": counts}).filter(counts > threshold)

    hot_words = (
        map_partitions(words, filter_hot_words, "key long, count long")
        .orderBy(desc("count"))
        .limit(_MAX_BUSY_WORDS)
    )
    return hot_words.toArrow()["key"].to_numpy().astype(np.uint64)


def _count_paths(paths: Paths, steps: list[str], n_shards: int) -> pa.Table:
    path_groups = Grouping(
        reduce(arc_keys, [*paths.labels, paths.lengths], paths.heads)
    )
    shard_keys = path_groups.any(paths.homes)
    # Sorting by shard key also makes equal heads adjacent, which improves shuffle compression.
    sort_order = np.argsort(shard_keys)
    fields = {
        "head": paths.heads,
        "length": paths.lengths,
        **dict(zip(steps, paths.labels)),
    }
    fields = {
        name: path_groups.any(values)[sort_order] for name, values in fields.items()
    }
    return pack(
        _shard_ids(shard_keys[sort_order], n_shards),
        0,
        **fields,
        count=path_groups.sizes[sort_order],
    )


def _aggregate_arc_counts(
    parcels: pa.Table, steps: list[str], is_unigram: bool, min_count: int, n_shards: int
) -> pa.Table:
    """Return each retained arc's ``count``, and the number and total count of retained arcs leaving each state.

    Only the arcs at the last of the given ``steps`` of each path are counted.
    """
    heads = reduce(
        arc_keys,
        (unpack(parcels, step) for step in steps[:-1]),
        unpack(parcels, "head"),
    )
    arcs = Grouping(arc_keys(heads, unpack(parcels, steps[-1])))
    counts = arcs.reduce(
        (unpack(parcels, "length") >= len(steps)) * unpack(parcels, "count")
    )
    is_retained = counts >= (1 if is_unigram else max(min_count, 1))
    counts = counts[is_retained]
    states = Grouping(
        np.full(len(counts), ROOT_KEY) if is_unigram else arcs.any(heads)[is_retained]
    )
    keys = np.concatenate([arcs.keys[is_retained], states.keys])
    return pack(
        _shard_ids(keys, n_shards),
        get_block_id(parcels),
        key=keys,
        count=np.pad(counts, (0, len(states.keys))),
        leaving=np.pad(states.reduce(counts), (len(counts), 0)),
        n_arcs=np.pad(states.sizes, (len(counts), 0)),
    )


def _build_shard(parcels: pa.Table, n_common: int) -> pa.Table:
    """Pack the shard's ``n_common`` most frequent arcs into one batch for broadcast, and the rest into another."""
    arcs = Grouping(unpack(parcels, "key"))
    counts, outgoing_counts, n_arcs = (
        arcs.reduce(unpack(parcels, field)) for field in ("count", "leaving", "n_arcs")
    )
    is_root = arcs.keys == ROOT_KEY
    backoff_mass = np.divide(
        counts - outgoing_counts + DISCOUNT * n_arcs,
        counts,
        out=np.ones(len(counts)),
        where=~is_root,
    )
    weights = np.log10(backoff_mass).astype(np.float32).view(np.uint32)
    sort_order = np.argsort(counts, kind="stable")[::-1]
    blocks = np.where(
        np.arange(len(counts)) < n_common, _EVERY_BLOCK, get_block_id(parcels)
    )
    shard = pack(
        blocks,
        0,
        key=arcs.keys[sort_order],
        count=counts[sort_order],
        failure_weight=weights[sort_order],
    )
    for name, values in (("n_tokens", outgoing_counts), ("n_words", n_arcs)):
        shard = shard.append_column(
            name, pa.array([int(values[is_root].sum()), 0][: len(shard)])
        )
    return shard


def _request_arcs(
    rows: pa.Table, common: Broadcast, order: int, n_shards: int
) -> pa.Table:
    def exclude_broadcast_keys(keys: np.ndarray) -> np.ndarray:
        return keys[~pd.Index(keys, copy=False).isin(unpack(common.value, "key"))]

    keys_by_order = (
        exclude_broadcast_keys(arc_keys(*parts))
        for parts in ngrams(hash_tokens(rows["text"])[0], order)
    )
    requests = distinct(
        np.concatenate(
            [
                distinct((_shard_ids(keys, n_shards) << 32) | (keys & _TAG_BITS))
                for keys in keys_by_order
            ]
        )
    )
    return pack(requests >> 32, get_block_id(rows), tag=requests & _TAG_BITS)


def _lookup_arcs(shard: pa.Table, requests: pa.Table) -> pa.Table:
    by_tag = Grouping(unpack(shard, "key") & _TAG_BITS)
    tag_indices = pd.Index(by_tag.keys).get_indexer(unpack(requests, "tag"))
    requesters = repeat_per_entry(requests, "sender")[tag_indices >= 0]
    tag_indices = tag_indices[tag_indices >= 0]
    arc_indices = by_tag.members(tag_indices)
    fields = {field: unpack(shard, field)[arc_indices] for field in _ARC_FIELDS}
    return pack(np.repeat(requesters, by_tag.sizes[tag_indices]), 0, **fields)


def _score_block(
    rows: pa.Table,
    arcs: pa.Table,
    common: Broadcast,
    order: int,
    n_tokens: int,
    n_words: int,
) -> pa.Table:
    def concat_arc_field(field: str) -> np.ndarray:
        return np.concatenate([unpack(common.value, field), unpack(arcs, field)])

    # Tokenisation uses the most memory, so run it before building the automaton.
    tokens, offsets = hash_tokens(rows["text"])
    failure_weights = (
        concat_arc_field("failure_weight").astype(np.uint32).view(np.float32)
    )
    automaton = BackoffAutomaton(
        concat_arc_field("key"),
        concat_arc_field("count"),
        failure_weights,
        n_tokens,
        n_words,
    )
    counts = automaton.word_counts(tokens)
    scores = {
        "doc_id": rows["doc_id"],
        "n_tokens": np.diff(offsets),
        "n_known": reduce_rows(counts > 0, offsets),
        "base_score": reduce_rows(automaton.root_weights(counts), offsets),
        "score": reduce_rows(automaton.traverse(tokens, order), offsets),
    }
    return pa.table(scores)


def _shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each key's shard ID. Keys are range-partitioned, so sorted keys give sorted shard IDs."""
    return ((keys >> 32) * np.uint64(n_shards)) >> 32
