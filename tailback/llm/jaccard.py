"""Exact Jaccard similarity self-join of documents, based on their word shingle sets.

Candidates come from prefix filtering: with shingles sorted by ascending corpus frequency, similar sets
share a shingle in their prefixes (Chaudhuri, Ganti and Kaushik, 2006). Sets are therefore compared only
within *cells*, keyed by a prefix shingle's owner (the first document containing it) and a size band.
Each cell is split into tiles of bounded size. Within a tile, the Hamming distance between bitmap
signatures gives an upper bound on the overlap (Sandes, Teodoro and Melo, 2020), and the remaining
candidate pairs are verified by exact intersection. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    struct,
    when,
)

from tailback.functions.columns import floor_div
from tailback.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    distinct_per_row,
    mix64,
    concat_ranges,
    reduce_rows,
)
from tailback.llm.documents import DOC_KEY_COLUMNS, with_doc_keys, exclude_documents
from tailback.llm.parcels import Census, get_block_id
from tailback.llm.tasks import count_blocks, lot, map_blocks, map_groups, materialize
from tailback.llm.words import Words, hash_ngrams
from tailback.operators.graphs import with_component
from tailback.operators.groups import first_per_group, lookup_join

_CELL_KEYS = ["owner", "band"]
_BAND_RATIO = 1.5
_SHINGLES_PER_TILE_SIDE = 1 << 19
_BITS_PER_SHINGLE = 4
# ``node`` is the digest of a candidate set. ``rest`` is its suffix length, starting at each owner's first shingle.
_SHINGLE_SET_SCHEMA = "doc_id long, text_hash long, size long, node binary, shingles binary, owner array<long>, rest array<long>"


class JaccardJoin:
    """Find document pairs whose sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle yields one
    shingle, and a null or wordless text matches nothing. Each row is a separate document, even if it is a
    duplicate or has a null ID. Each side of a tile holds about ``tile_rows`` sets, or fewer if they are large.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        tile_rows: int = 512,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._docs, self._tile_rows = docs, tile_rows
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        texts = with_doc_keys(docs).drop("row")
        # Hash collisions only inflate a shingle's frequency, which adds work but never loses a match.
        shingler = _Shingler(
            shingle_words, self._threshold, Census(count_blocks(texts), bits=32)
        )
        self._sets = shingler.sets(texts)
        self._linkable = self._sets.filter(col("node").isNotNull())

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's minimum ID)."""
        members = self._members()
        min_ids = members.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        singletons = self._sets.filter(col("node").isNull()).withColumn(
            "component_id", col("doc_id")
        )
        columns = ["doc_id", col("size").alias("n_shingles"), "component_id"]
        return (
            lookup_join(members, min_ids, ["component"])
            .select(columns)
            .unionByName(singletons.select(columns))
        )

    def one_per_component(self) -> DataFrame:
        """Deduplicate documents, keeping the full row with the smallest ID in each component. Null IDs sort last."""
        row_counts = self._members().groupBy("component", *DOC_KEY_COLUMNS).count()
        retained = first_per_group(
            row_counts, ["component"], [asc_nulls_last("doc_id"), "text_hash"]
        )
        excluded = lookup_join(
            row_counts,
            retained.filter(col("count") == 1).select(DOC_KEY_COLUMNS),
            DOC_KEY_COLUMNS,
            "left_anti",
        )
        duplicate_keys = materialize(
            retained.filter(col("count") > 1).select(DOC_KEY_COLUMNS), "repeated-rows"
        )
        deduplicated = lookup_join(
            with_doc_keys(self._docs), duplicate_keys, DOC_KEY_COLUMNS, "left_semi"
        ).dropDuplicates(DOC_KEY_COLUMNS)
        return exclude_documents(
            self._docs, materialize(excluded, "near-duplicates")
        ).union(deduplicated.select("row.*"))

    def links(self) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct shingle sets, and the documents with duplicate sets.

        Each set is represented by its minimum document ID. The first DataFrame has ``doc_id``, a greater
        ``other_id`` and their ``similarity``. The second maps each duplicate ``doc_id`` to its ``representative``.
        """
        representatives = self._linkable.groupBy("node").agg(
            F.min("doc_id").alias("representative")
        )
        pairs = self._compare(
            self._cells().withColumn("open", lit(True)), spanning=False
        )
        for endpoint in ("source", "target"):
            pairs = lookup_join(
                pairs, representatives.toDF(endpoint, f"{endpoint}_id"), [endpoint]
            )
        id_columns = ["source_id", "target_id"]
        pairs = pairs.select(
            least(*id_columns).alias("doc_id"),
            greatest(*id_columns).alias("other_id"),
            "similarity",
        )
        duplicates = lookup_join(self._linkable, representatives, ["node"]).filter(
            col("doc_id") != col("representative")
        )
        return pairs.distinct(), duplicates.select("doc_id", "representative")

    def _members(self) -> DataFrame:
        """Return the candidate rows, each labelled with its connected ``component``.

        In an oversized cell, all sets are first compared with the most central one. Sets that match it
        need not be compared with each other, so a large cluster of near-duplicates takes linear time.
        """
        cells = self._cells()
        is_centre = col("node") == col("centre")
        centre_edges = self._compare(
            cells.filter("crowded").withColumn("open", is_centre), spanning=True
        )
        centre_edges = materialize(centre_edges.distinct(), "central-links")
        centre_matches = centre_edges.select(
            col("source").alias("centre"), col("target").alias("node"), "similarity"
        )
        is_open = ~col("crowded") | (col("similarity").isNull() & ~is_centre)
        cells = (
            lookup_join(cells, centre_matches, ["centre", "node"], "left")
            .withColumn("open", is_open)
            .drop("similarity")
        )
        edges = centre_edges.unionByName(self._compare(cells, spanning=True)).drop(
            "similarity"
        )
        nodes = self._linkable.select(*DOC_KEY_COLUMNS, "size", "node")
        return materialize(
            with_component(nodes, materialize(edges, "links")), "components"
        )

    def _cells(self) -> DataFrame:
        """Assign each distinct set to its own size band and replicate it to lower bands that may contain a match."""
        sets = self._linkable.select(
            "node", "size", inline(arrays_zip("owner", "rest"))
        ).distinct()
        min_match_size = -floor_div(
            -col("size") * self._threshold.numerator, self._threshold.denominator
        )
        assignments = sets.withColumn(
            "band",
            explode(sequence(_size_band(min_match_size), _size_band(col("size")))),
        )
        assignments = assignments.withColumn(
            "at_home", col("band") == _size_band(col("size"))
        )
        cells = assignments.groupBy(*_CELL_KEYS).agg(
            ((count("*") > 1) & bool_or("at_home")).alias("has_pairs"),
            (count("*") > self._side_rows()).alias("crowded"),
            F.max(struct(col("rest") / col("size"), "node"))["node"].alias("centre"),
        )
        return materialize(
            lookup_join(assignments, cells.filter("has_pairs"), _CELL_KEYS).drop(
                "has_pairs", "size"
            ),
            "cells",
        )

    def _compare(self, cells: DataFrame, spanning: bool) -> DataFrame:
        """Find each cell's similar pairs with an ``open`` endpoint. If ``spanning``, keep a spanning forest per tile."""
        is_open, side, n_open, n_closed = map(
            col, ("open", "side", "n_open", "n_closed")
        )
        side_counts = cells.groupBy(*_CELL_KEYS).agg(
            ceil(count_if(is_open) / self._side_rows()).alias("n_open"),
            ceil(count_if(~is_open) / self._side_rows()).alias("n_closed"),
        )
        own_side = when(is_open, lot(n_open, "node")).otherwise(
            n_open + lot(n_closed, "node")
        )
        paired_sides = sequence(
            lit(0), n_open + when(is_open, n_closed).otherwise(0) - 1
        )
        shingles = self._linkable.select("node", "shingles").dropDuplicates(["node"])
        tiles = (
            lookup_join(
                lookup_join(cells, side_counts.filter(n_open > 0), _CELL_KEYS),
                shingles,
                ["node"],
            )
            .withColumns({"side": own_side, "facing": explode(paired_sides)})
            .withColumns(
                {"low": least(side, "facing"), "high": greatest(side, "facing")}
            )
            .select(
                *_CELL_KEYS,
                "low",
                "high",
                "side",
                "node",
                "shingles",
                "rest",
                "at_home",
            )
        )
        compare_tile = partial(
            _tile_links, threshold=self._threshold, spanning=spanning
        )
        return map_groups(
            tiles,
            [*_CELL_KEYS, "low", "high"],
            compare_tile,
            "source binary, target binary, similarity double",
        )

    def _side_rows(self) -> Column:
        max_rows = ceil(
            _SHINGLES_PER_TILE_SIDE / F.pow(lit(_BAND_RATIO), col("band") + 1)
        )
        return least(max_rows, lit(self._tile_rows))


def _size_band(size: Column) -> Column:
    return floor(log(_BAND_RATIO, size))


@dataclass(frozen=True)
class _Shingler:
    shingle_words: int
    threshold: Fraction
    census: Census

    def sets(self, texts: DataFrame) -> DataFrame:
        blocks = texts.withColumn("block", lot(self.census.n_buckets, *DOC_KEY_COLUMNS))
        shared_shingles = materialize(
            self.census.take(blocks, self._holdings), "shared-shingles"
        )
        return materialize(
            map_blocks(blocks, shared_shingles, self._describe, _SHINGLE_SET_SCHEMA),
            "shingle-sets",
        )

    def _shingles(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = Words.ascii_lower(rows["text"])
        padding = self.shingle_words - 1
        # Zero-pad each text so that one shorter than a shingle needs no special handling.
        padded_hashes = np.zeros(len(words.starts) + padding * len(rows), np.uint64)
        text_starts = words.bounds[:-1] + padding * np.arange(len(rows))
        padded_hashes[concat_ranges(text_starts, words.counts)] = words.hashes
        counts = np.maximum(words.counts - padding, words.counts > 0)
        return mix64(
            hash_ngrams(padded_hashes, self.shingle_words)[
                concat_ranges(text_starts, counts)
            ]
        ), lengths_to_offsets(counts)

    def _holdings(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, offsets = self._shingles(rows)
        return shingles, np.repeat(
            np.arange(len(rows)) + (get_block_id(rows) << 32), np.diff(offsets)
        )

    def _describe(self, rows: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        """Return each set's size, plus its digest, shingles and prefix if it shares enough shingles to be a candidate."""
        shingles, offsets = distinct_per_row(*self._shingles(rows))
        counts, owners = self.census.look_up(shared_shingles, shingles)
        sizes = np.diff(offsets)
        n_shared = reduce_rows(counts > 0, offsets)
        min_overlaps = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        records = [{}] * len(rows)
        for row in np.flatnonzero((n_shared >= min_overlaps) & (sizes > 0)).tolist():
            row_slice = slice(offsets[row], offsets[row + 1])
            size = sizes[row]
            shared_prefix = np.argsort(counts[row_slice], kind="stable")[
                size - n_shared[row] : size - min_overlaps[row] + 1
            ]
            prefix_owners, first_positions = np.unique(
                owners[row_slice][shared_prefix], return_index=True
            )
            data = shingles[row_slice].tobytes()
            node = xxhash.xxh3_128_digest(data)
            records[row] = {
                "node": node,
                "shingles": data,
                "owner": prefix_owners,
                "rest": n_shared[row] - first_positions,
            }
        int_list_type = pa.list_(pa.int64())
        types = {
            "node": pa.binary(),
            "shingles": pa.binary(),
            "owner": int_list_type,
            "rest": int_list_type,
        }
        candidate_columns = {
            name: pa.array([record.get(name) for record in records], dtype)
            for name, dtype in types.items()
        }
        return pa.table(
            {
                **{name: rows[name] for name in DOC_KEY_COLUMNS},
                "size": sizes,
                **candidate_columns,
            }
        )


def _tile_links(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    edges = np.fromiter(_similar_pairs(tile, threshold, spanning), "i8, i8, f8")
    sources, targets, similarities = (
        edges[field].copy() for field in edges.dtype.names
    )
    nodes = tile["node"]
    return pa.table(
        {
            "source": nodes.take(sources),
            "target": nodes.take(targets),
            "similarity": similarities,
        }
    )


def _similar_pairs(
    tile: pa.Table, threshold: Fraction, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    data, offsets = flatten_bytes(tile["shingles"])
    sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)
    sizes = np.diff(offsets) // 8
    suffix_lengths, in_own_band, side = (
        tile[name].to_numpy() for name in ("rest", "at_home", "side")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    n_bits = max(64, 1 << int(_BITS_PER_SHINGLE * sizes.max()).bit_length())
    signatures = np.array([_signature(shingles, n_bits) for shingles in sets])
    right_indices = np.flatnonzero(side == high)
    components = np.arange(len(tile))
    for left in np.flatnonzero(side == low).tolist():
        candidates = right_indices[left + 1 :] if low == high else right_indices
        size_sums = sizes[left] + sizes[candidates]
        min_overlaps = -(
            -size_sums
            * threshold.numerator
            // (threshold.numerator + threshold.denominator)
        )
        # Two replicas are compared in a higher band; a match with too short a suffix is found under an earlier shingle's owner.
        mask = (in_own_band[left] | in_own_band[candidates]) & (
            np.minimum(suffix_lengths[left], suffix_lengths[candidates]) >= min_overlaps
        )
        mask &= components[candidates] != components[left]
        candidates = candidates[mask]
        size_sums = size_sums[mask]
        min_overlaps = min_overlaps[mask]
        hamming_distances = np.bitwise_count(
            signatures[candidates] ^ signatures[left]
        ).sum(axis=1, dtype=np.int64)
        mask = size_sums - hamming_distances >= 2 * min_overlaps
        for right, min_overlap in zip(
            candidates[mask].tolist(), min_overlaps[mask].tolist()
        ):
            if (
                components[right] != components[left]
                and (overlap := _intersection_size(sets[left], sets[right]))
                >= min_overlap
            ):
                yield left, right, overlap / (sizes[left] + sizes[right] - overlap)
                if spanning:
                    components[components == components[right]] = components[left]


def _signature(shingles: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the set's bitmap signature. Each bit that differs between two signatures implies an unshared shingle."""
    bits = np.zeros(n_bits, bool)
    bits[shingles.view(np.int64) & (n_bits - 1)] = True
    return np.packbits(bits).view(np.uint64)


def _intersection_size(first: np.ndarray, second: np.ndarray) -> int:
    """Count the values common to two sorted arrays."""
    return np.count_nonzero(
        second.take(np.searchsorted(second, first), mode="clip") == first
    )
