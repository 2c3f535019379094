"""Detect benchmark contamination, including paraphrases, using latent semantic retrieval and a word-order check.

Passages are TF-IDF vectors over the benchmark's unigrams and bigrams, with document frequencies
from the whole corpus. A randomised SVD defines the latent space in which every document window is
compared with the benchmark passages. Documents are only scanned, never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, make_valid_utf8, octet_length

from tailback.functions.columns import total
from tailback.llm.arrays import (
    ArrowColumn,
    distinct,
    list_column,
    concat_ranges,
    reduce_rows,
    runs,
    flatten_lists,
)
from tailback.llm.documents import DOC_KEY_COLUMNS, with_doc_keys
from tailback.llm.latent_space import right_singular_vectors
from tailback.llm.tasks import chunks, lot, map_partitions, materialize
from tailback.llm.words import Words, hash_ngrams
from tailback.operators.groups import union_by_name

_LEAKS = "doc_id long, text_hash long, item_id long, cosine double, overlap double, answer_found boolean"
# A window spans two strides. Items are split into passages no longer than one window.
_STRIDE = 16
_WINDOW = 2 * _STRIDE
# An item without an answer is treated as a cloze task, with its final words as the answer.
_CLOZE_WORDS = 4
# Each SVD task sends a full basis, so it should read several times that much text to amortise the cost.
_PASSAGES_PER_TASK = 200_000


@dataclass(frozen=True)
class ContaminationSearch:
    """Settings for a benchmark contamination search.

    A window is a candidate for a passage if their latent vectors have a cosine similarity of at least ``min_cosine``
    and it covers ``min_coverage`` of the passage's weight. It is a leak if the surrounding text contains
    ``min_overlap`` of the item's words in order, ``min_overlap_with_answer`` of them plus the answer, or ``min_run``
    of them consecutively. Matches of fewer than ``min_words`` words are ignored as coincidental.

    The latent space has ``rank`` dimensions and is fitted to all benchmark and corpus passages, including
    duplicates in the corpus. The benchmark is processed in parts of about ``part_bytes``.
    """

    rank: int = 128
    min_cosine: float = 0.3
    min_coverage: float = 0.18
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_run: int = 13
    min_words: int = 6
    part_bytes: int = 200_000

    def find(
        self, docs: DataFrame, benchmark: DataFrame, answer: str | None = None
    ) -> DataFrame:
        """Return one row per document and leaked ``benchmark`` item (``item_id``, ``text``, optional ``answer`` column).

        Each row has the document's ``doc_id`` and ``text_hash``, the ``item_id``, and the best window's ``cosine``,
        ``overlap`` and ``answer_found``. Matching ignores case and ASCII punctuation. Null and empty texts never
        match, and duplicate rows in either input are reported once.
        """
        texts = with_doc_keys(docs).drop("row")
        answer_col = (
            make_valid_utf8(col(answer).cast("string"))
            if answer
            else lit(None).cast("string")
        )
        items = benchmark.select(
            col("item_id").cast("long"), make_valid_utf8("text"), answer_col
        )
        items = items.toDF("item_id", "text", "answer").distinct()
        total_bytes = items.agg(
            total(octet_length(concat_ws(" ", "item_id", "text", "answer")))
        ).first()[0]
        n_parts = math.ceil(total_bytes / self.part_bytes)
        leak_dfs = [docs.sparkSession.createDataFrame([], _LEAKS).limit(0)]
        for part_id in range(n_parts):
            part = _Benchmark(
                items.where(lot(n_parts, "item_id", "text") == part_id)
                .toArrow()
                .sort_by("text")
            )
            if len(part.terms):
                search = _BenchmarkIndex(
                    self, part, self._term_vectors(texts, part)
                ).search
                leak_dfs.append(
                    materialize(
                        map_partitions(texts, search, _LEAKS).distinct(), "leaks"
                    )
                )
        return union_by_name(*leak_dfs)

    def _term_vectors(self, texts: DataFrame, part: "_Benchmark") -> np.ndarray:
        """Compute each term's IDF-weighted latent vector, plus a final zero row for out-of-vocabulary terms."""
        partial_counts = map_partitions(
            texts.select("text"), part.count_terms, "term long, n long"
        )
        term_counts = (
            partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.bincount(
            term_counts["term"].to_numpy(),
            term_counts["n"].to_numpy(),
            len(part.terms) + 2,
        )
        doc_freqs, (n_docs, n_words) = counts[:-2], counts[-2:]
        idf = 1 + np.log((n_docs + 1) / (doc_freqs + 1))

        def compute_tf_idf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            return (
                part.tf_idf(chunk["text"], idf, chunk["norm"].to_numpy())
                for chunk in chunks(batches)
            )

        # Scale the corpus passages to the benchmark's total weight, which is enough to separate out common words.
        spark = texts.sparkSession
        n_passages = max(n_words / _WINDOW, n_docs, 1)
        norm = math.sqrt(
            min(len(part.tf_idf(part.items["text"], idf, None)) / n_passages, 1)
        )
        n_tasks = max(
            math.ceil(n_passages / _PASSAGES_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )
        corpus = texts.select("text", lit(norm).alias("norm")).coalesce(n_tasks)
        benchmark = (
            spark.createDataFrame(part.items.select(["text"]))
            .withColumn("norm", lit(1.0))
            .coalesce(1)
        )
        basis = right_singular_vectors(
            corpus.union(benchmark),
            len(part.terms),
            self.rank,
            make_rows=compute_tf_idf,
        )
        vectors = basis.T * idf[:, None]
        return np.ascontiguousarray(np.pad(vectors, ((0, 1), (0, 0))), np.float32)


class _Benchmark:
    """A part of the benchmark that is small enough to fit in each task's memory."""

    def __init__(self, items: pa.Table):
        self.items = items
        words = Words.normalized(items["text"])
        bigrams = hash_ngrams(words.hashes, 2)[words.window_starts(2)]
        self.terms = pd.Index(distinct(np.concatenate([words.hashes, bigrams])))

    def term_numbers(self, words: Words) -> np.ndarray:
        """Return the term ids of the unigram (row 0) and bigram (row 1) starting at each word, or -1 if absent."""
        term_ids = np.full((2, len(words.starts)), -1)
        term_ids[0] = self.terms.get_indexer(words.hashes)
        in_vocab = term_ids[0] >= 0
        bigram_starts = np.flatnonzero(
            in_vocab[:-1] & in_vocab[1:] & (words.rows[:-1] == words.rows[1:])
        )
        term_ids[1, bigram_starts] = self.terms.get_indexer(
            hash_ngrams(words.hashes, 2)[bigram_starts]
        )
        return term_ids

    def count_terms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Yield each term's document frequency. Two extra term ids hold the total document and word counts."""
        counts = np.zeros(len(self.terms) + 2, np.int64)
        for chunk in chunks(batches):
            words = Words.normalized(chunk["text"])
            term_ids = self.term_numbers(words)
            doc_term_keys = distinct(
                (words.rows * len(counts) + term_ids)[term_ids >= 0]
            )
            counts += np.bincount(doc_term_keys % len(counts), minlength=len(counts))
            counts[-2:] += len(chunk), len(words.starts)
        yield pa.table({"term": np.flatnonzero(counts), "n": counts[counts > 0]})

    def tf_idf(
        self, texts: ArrowColumn, idf: np.ndarray, norms: np.ndarray | None
    ) -> pa.Table:
        """Return a sparse TF-IDF row per passage, scaled to its text's target L2 norm if ``norms`` is given."""
        words = Words.normalized(texts)
        term_ids, (text_indices, _, lengths) = self.term_numbers(
            words
        ), _split_passages(words.counts)
        passage_term_keys = np.sort(
            (np.repeat(np.arange(len(lengths)), lengths) * len(idf) + term_ids)[
                term_ids >= 0
            ]
        )
        starts, term_freqs = runs(passage_term_keys)
        passages, columns = np.divmod(passage_term_keys[starts], len(idf))
        values = term_freqs * idf[columns]
        offsets = np.searchsorted(passages, np.arange(len(lengths) + 1))
        if norms is not None:
            values *= (
                norms[text_indices][passages]
                / np.sqrt(reduce_rows(values**2, offsets))[passages]
            )
        return pa.table(
            {
                "columns": list_column(columns, offsets),
                "values": list_column(values, offsets),
            }
        )


def _split_passages(n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts evenly into passages of at most one window. Return their text indices, word offsets and lengths."""
    counts = -(-n_words // _WINDOW)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    positions = concat_ranges(np.zeros_like(counts), counts)
    starts, ends = (
        boundary * n_words[text_indices] // counts[text_indices]
        for boundary in (positions, positions + 1)
    )
    return text_indices, starts, ends - starts


class _BenchmarkIndex:
    """A latent vector index of benchmark passages that retrieves and verifies candidate matches."""

    def __init__(
        self,
        settings: ContaminationSearch,
        benchmark: _Benchmark,
        term_vectors: np.ndarray,
    ):
        self._settings = settings
        self._benchmark = benchmark
        self._term_vectors = term_vectors
        texts = benchmark.items["text"]
        self._item_of, self._first_word, _ = _split_passages(
            Words.normalized(texts).counts
        )
        counts = benchmark.tf_idf(texts, np.ones(len(benchmark.terms)), None)
        (terms, offsets), (freqs, _) = flatten_lists(counts["columns"]), flatten_lists(
            counts["values"]
        )
        vectors = np.array(
            [
                freqs[a:b] @ term_vectors[terms[a:b]]
                for a, b in zip(offsets, offsets[1:])
            ],
            np.float32,
        )
        self._norms = np.maximum(np.linalg.norm(vectors, axis=1), np.float32(1e-6))
        self._directions = (vectors / self._norms[:, None]).T

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for chunk in chunks(batches):
            words, best_matches = Words.normalized(chunk["text"]), {}
            for row, window_start, passage, cosine in zip(
                *(column.tolist() for column in self._candidates(words))
            ):
                item_index = self._item_of[passage]
                item = self._items[item_index]
                start = window_start - self._first_word[passage]
                # The passage may lie anywhere in the window, and a paraphrase may be longer than the original item.
                margin = _STRIDE + len(item.words) // 4
                end = start + len(item.words) + len(item.answer) + _STRIDE
                context = words.hashes[words.bounds[row] : words.bounds[row + 1]][
                    max(start - margin, 0) : end + margin
                ]
                if match := item.leak_in(context.tolist(), self._settings):
                    best_matches[row, item_index] = max(
                        best_matches.get((row, item_index), ()), (*match, cosine)
                    )
            if best_matches:
                row_indices, item_indices = np.array(list(best_matches)).T
                overlaps, answer_found, cosines = zip(*best_matches.values())
                leaks = {
                    name: chunk[name].take(row_indices) for name in DOC_KEY_COLUMNS
                }
                leaks["item_id"] = self._benchmark.items["item_id"].take(item_indices)
                yield pa.table(
                    {
                        **leaks,
                        "cosine": cosines,
                        "overlap": overlaps,
                        "answer_found": answer_found,
                    }
                )

    @cached_property
    def _items(self) -> list["_Item"]:
        texts, answers = (
            Words.normalized(self._benchmark.items[name]) for name in ("text", "answer")
        )
        pairs = zip(
            np.split(texts.hashes, texts.bounds[1:-1]),
            np.split(answers.hashes, answers.bounds[1:-1]),
        )
        return [
            _Item(words.tolist(), answer.tolist() or words[-_CLOZE_WORDS:].tolist())
            for words, answer in pairs
        ]

    def _candidates(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word offset, passage index and cosine of each candidate window-passage pair."""
        n_strides = -(-words.counts // _STRIDE)
        rows = np.repeat(np.arange(len(n_strides)), n_strides)
        strides = concat_ranges(np.zeros_like(n_strides), n_strides)
        positions = concat_ranges(
            (np.cumsum(n_strides) - n_strides) * _STRIDE, words.counts
        )
        term_ids = np.full((2, len(rows) * _STRIDE), -1)
        term_ids[:, positions] = self._benchmark.term_numbers(words)
        vectors = np.zeros((len(rows), self._term_vectors.shape[1]), np.float32)
        for unigram_ids, bigram_ids in term_ids.reshape(2, -1, _STRIDE).transpose(
            2, 0, 1
        ):
            vectors += self._term_vectors.take(unigram_ids, axis=0)
            vectors[bigram_ids >= 0] += self._term_vectors[bigram_ids[bigram_ids >= 0]]
        vectors[:-1] += vectors[1:] * (strides[1:, None] > 0)
        window_norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        projections = vectors @ self._directions
        candidate_pairs = np.flatnonzero(
            projections >= self._settings.min_coverage * self._norms
        )
        windows, passages = np.divmod(candidate_pairs, len(self._norms))
        cosines = projections[windows, passages] / window_norms[windows]
        mask = cosines >= self._settings.min_cosine
        return (
            rows[windows[mask]],
            strides[windows[mask]] * _STRIDE,
            passages[mask],
            np.minimum(cosines[mask], 1),
        )


class _Item:
    def __init__(self, words: list[int], answer: list[int]):
        self.words, self.answer = words, answer

    def leak_in(
        self, text: list[int], settings: ContaminationSearch
    ) -> tuple[float, bool] | None:
        """Return the fraction of item words found in order and whether the answer was found, or None if no leak."""
        lcs_length = self._common_subsequence(text)
        lowest_threshold = min(settings.min_overlap, settings.min_overlap_with_answer)
        if (
            lcs_length < settings.min_run
            and lcs_length / len(self.words) < lowest_threshold
        ):
            return None
        if lcs_length >= max(
            settings.min_words, settings.min_overlap_with_answer * len(self.words)
        ):
            lcs_length = self._compact_subsequence(text, lcs_length)
        if lcs_length < settings.min_words:
            return None
        overlap = lcs_length / len(self.words)
        answer_found = tuple(self.answer) in _ngram_set(text, len(self.answer))
        threshold = (
            settings.min_overlap_with_answer if answer_found else settings.min_overlap
        )
        if overlap >= threshold or _ngram_set(
            self.words, settings.min_run
        ) & _ngram_set(text, settings.min_run):
            return overlap, answer_found
        return None

    @cached_property
    def _places(self) -> dict[int, int]:
        position_masks = dict.fromkeys(self.words, 0)
        for position, word in enumerate(self.words):
            position_masks[word] |= 1 << position
        return position_masks

    def _compact_subsequence(self, text: list[int], upper_bound: int) -> int:
        """Return the best LCS length over spans 1.5 times the item's length. Common words inflate it in longer spans."""
        span_length = len(self.words) * 3 // 2
        best_length = 0
        for start in range(0, len(text), len(self.words) // 8 + 1):
            best_length = max(
                best_length, self._common_subsequence(text[start : start + span_length])
            )
            if best_length == upper_bound or start + span_length >= len(text):
                break
        return best_length

    def _common_subsequence(self, text: list[int]) -> int:
        """Compute the longest common subsequence (LCS) length using bit-parallel DP (Crochemore et al., 2001)."""
        dp_row = all_ones = (1 << len(self.words)) - 1
        for position_mask in filter(None, map(self._places.get, text)):
            matches = dp_row & position_mask
            dp_row = ((dp_row + matches) | (dp_row - matches)) & all_ones
        return len(self.words) - dp_row.bit_count()


def _ngram_set(words: list[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[offset:] for offset in range(length))))
