"""Classify text quality with gradient-boosted trees over language-agnostic features that need no word lists."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tailback.functions.columns import ColumnOrName
from tailback.llm.arrays import (
    flatten_bytes,
    list_column,
    reduce_rows,
    offsets_to_row_indices,
    runs,
    flatten_lists,
)
from tailback.llm.boosting import GradientBoostingTrainer, TreeEnsemble
from tailback.llm.documents import labelled_sample
from tailback.llm.tasks import map_text_column
from tailback.llm.words import Words, hash_ngrams

# Where byte classes overlap, the later class takes precedence.
_BYTE_CLASSES = {
    "symbol": bytes(range(0x80)),
    "non_ascii": bytes(range(0x80, 0x100)),
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "bracket": b"<>{}[]()",
}
_BYTE_TO_CLASS = np.array(
    [
        max(
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        )
        for byte in range(0x100)
    ]
)
_SHORT_WORD_BYTES = 3
_REPETITION_NGRAM_SIZES = (1, 2, 5)
# The high bits of each sort key hold the row index, so a single sort groups by both row and hash.
_ROW_BITS = 20


@dataclass(frozen=True)
class QualityClassifier:
    """Scores text quality using only the features from ``text_statistics``."""

    forest: TreeEnsemble

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_rows: int = 30_000,
        trainer: GradientBoostingTrainer = GradientBoostingTrainer(),
    ) -> "QualityClassifier":
        """Train on up to ``max_rows`` documents labelled 0 or 1 in ``labels``. If there are none, all scores are 0.5."""
        sample = labelled_sample(docs, labels, [label_col], max_rows)
        table = sample.select(
            map_text_column(_statistics_lists, "array<double>", "text"), label_col
        ).toArrow()
        n_features = len(text_statistics(pa.array([""])))
        features = flatten_lists(table.column(0))[0].reshape(-1, n_features)
        targets = table[label_col].to_numpy()
        # Sort so that floating-point rounding and split tie-breaking do not depend on input partitioning.
        order = np.lexsort([targets, *features.T])
        return cls(trainer.fit(features[order], targets[order]))

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability of label 1 for each full text. Null text is scored as an empty string."""
        return map_text_column(
            lambda texts: pa.array(self.forest.predict(_statistics_matrix(texts))),
            "double",
            text,
        )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute size, byte class, word, line and repetition features. Ratios with a zero denominator are 0."""
    words = Words(texts)
    lines = Words(texts, lambda data: data != ord("\n"))
    data, byte_offsets = flatten_bytes(texts.fill_null(""))
    mean_length = _row_means(words.lengths, words.bounds)
    features = {
        "n_bytes": np.diff(byte_offsets),
        "n_words": words.counts,
        "n_lines": lines.counts,
        "word_length": mean_length,
        "word_length_variance": _row_means(words.lengths**2, words.bounds)
        - mean_length**2,
        "longest_word": reduce_rows(words.lengths, words.bounds, np.maximum),
        "short_words": _row_means(words.lengths <= _SHORT_WORD_BYTES, words.bounds),
        "line_length": _row_means(lines.lengths, lines.bounds),
        "lines_with_full_stop": _row_means(
            lines.data[lines.ends - 1] == ord("."), lines.bounds
        ),
        "repeated_lines": _repetition_ratios(lines, 1)[0],
        **_byte_class_ratios("bytes", data, byte_offsets),
        **_byte_class_ratios("word_starts", words.data[words.starts], words.bounds),
    }
    for n in _REPETITION_NGRAM_SIZES:
        features[f"repeated_{n}_grams"], features[f"top_{n}_gram"] = _repetition_ratios(
            words, n
        )
    return features


def _row_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return reduce_rows(values, offsets) / np.maximum(np.diff(offsets), 1)


def _byte_class_ratios(
    suffix: str, data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    n_classes = len(_BYTE_CLASSES)
    sizes = np.maximum(np.diff(offsets), 1)
    counts = np.bincount(
        offsets_to_row_indices(offsets) * n_classes + _BYTE_TO_CLASS[data],
        minlength=len(sizes) * n_classes,
    )
    return {
        f"{name}_{suffix}": counts[class_id::n_classes] / sizes
        for class_id, name in enumerate(_BYTE_CLASSES)
    }


def _repetition_ratios(tokens: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of n-grams that repeat an earlier one, and its top n-gram's relative frequency."""
    ngram_starts = tokens.window_starts(n)
    row_keys = np.arange(len(tokens.bounds), dtype=np.uint64) << (64 - _ROW_BITS)
    keys = np.sort(
        row_keys[tokens.rows[ngram_starts]]
        | (hash_ngrams(tokens.hashes, n)[ngram_starts] >> _ROW_BITS)
    )
    run_starts, counts = runs(keys)
    offsets = np.searchsorted(keys[run_starts], row_keys)
    totals = np.maximum(reduce_rows(counts, offsets), 1)
    return (
        reduce_rows(counts - 1, offsets) / totals,
        reduce_rows(counts, offsets, np.maximum) / totals,
    )


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


def _statistics_lists(texts: pa.Array) -> pa.Array:
    features = _statistics_matrix(texts)
    return list_column(
        features.ravel(), np.arange(len(features) + 1) * features.shape[1]
    )
