"""Score toxicity categories with a chain of linear classifiers (Read et al., 2011).

Each model uses hashed text features (``cues``) and the probabilities of the preceding categories. It is
trained on out-of-fold probabilities, which are as noisy as those it receives at inference time.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    inline,
    lit,
    log,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tailback.functions.columns import ColumnOrName, total
from tailback.llm.arrays import distinct, distinct_per_row, list_column, mix64
from tailback.llm.documents import labelled_texts
from tailback.llm.logistic import LogisticModel, SparseMatrix
from tailback.llm.tasks import lot, materialize, map_text_column
from tailback.llm.words import Words, read_leading_bytes

_STEM_BYTES = (4, 6, 8)
_PUNCTUATION_BYTES = 2
# Minimum G statistic for feature selection (p < 0.001).
_MIN_EVIDENCE = 12.0
# In a large corpus, common words also pass the G-test. They carry little signal and would bloat the training matrix.
_MIN_ODDS_RATIO = 2.0
# Toxic texts usually contain several features. Dropout teaches the model that a single one can be enough.
_DROPOUT = 0.3
_COPIES = 2
_EMPTY_BLOCK = Row(block=0, cues=[], sizes=[], labels=[], folds=[])


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category. ``cues`` holds the feature hashes selected for at least one category."""

    categories: tuple[str, ...]
    cues: pd.Index
    models: tuple[LogisticModel, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        block_entries: int = 500_000,
        max_features: int = 2_000,
        n_folds: int = 3,
        l2: float = 0.3,
    ) -> "ClassifierChain":
        """Fit the chain on all labelled texts. ``categories`` names the 0/1 columns of ``labels``, in chain order.

        Spark selects each model's top ``max_features`` features from its training folds. Training data stays
        on the executors in blocks of about ``block_entries`` entries (texts plus feature occurrences), unless
        it fits in one block. Texts are deduplicated and rows with a null label are ignored. With no
        labelled rows, every probability is 0.5.
        """
        texts = labelled_texts(docs, labels, categories)
        texts = texts.select(
            "text",
            array(*categories).alias("labels"),
            lot(n_folds, "text").alias("fold"),
        )
        texts = materialize(texts, "labelled")
        selected = _select_features(texts, len(categories), n_folds, max_features)
        features = pd.Index(distinct(selected["cue"].to_numpy()))
        training_df = materialize(
            _build_training_rows(texts, features), "training-rows"
        )
        n_blocks = max(
            math.ceil(
                training_df.agg(total(F.size("cues") + 1)).first()[0] / block_entries
            ),
            1,
        )
        blocks = _group_into_blocks(training_df, n_blocks)
        if n_blocks == 1:
            local_block = blocks.first() or _EMPTY_BLOCK
        else:
            blocks_rdd = blocks.rdd.coalesce(
                docs.sparkSession.sparkContext.defaultParallelism
            )

        def fit_excluding_fold(
            fold: int, earlier: Sequence[Sequence[LogisticModel]]
        ) -> LogisticModel:
            mask = features.isin(
                selected["cue"][
                    (selected["fold"] == fold) & (selected["category"] == len(earlier))
                ]
            )
            build_examples = partial(
                _build_training_examples, own_cues=mask, left_out=fold, earlier=earlier
            )
            if n_blocks == 1:
                return LogisticModel.fit(*build_examples(local_block), l2)
            return LogisticModel.fit_blocks(blocks_rdd.map(build_examples), l2)

        models = [fit_excluding_fold(n_folds, [])]
        fold_models = []
        for _ in categories[1:]:
            fold_models.append(
                [fit_excluding_fold(fold, fold_models) for fold in range(n_folds)]
            )
            models.append(fit_excluding_fold(n_folds, fold_models))
        return cls(tuple(categories), features, tuple(models))

    def probabilities(self, text: ColumnOrName) -> Column:
        """Return a struct of per-category probabilities for the whole text. Null or empty texts have no features."""
        return map_text_column(
            self._predict,
            ", ".join(f"`{name}` double" for name in self.categories),
            text,
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        matrix = _feature_matrix(texts, self.cues)
        predictions = []
        for model in self.models:
            predictions.append(model.predict(matrix))
            matrix = matrix.with_column(predictions[-1])
        return pa.StructArray.from_arrays(predictions, self.categories)


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word, its stems and its trailing punctuation. Return the hashes and per-text offsets."""
    words = Words.normalized(texts)
    gaps = np.append(words.starts[1:], len(words.data)) - words.ends
    parts = [
        read_leading_bytes(words.data, words.starts, np.minimum(words.lengths, size))
        for size in _STEM_BYTES
    ]
    parts.append(
        read_leading_bytes(words.data, words.ends, np.minimum(gaps, _PUNCTUATION_BYTES))
    )
    hashes_by_type = [
        words.hashes,
        *(mix64(part) + np.uint64(type_id) for type_id, part in enumerate(parts)),
    ]
    return np.column_stack(hashes_by_type).ravel().view(np.int64), words.bounds * len(
        hashes_by_type
    )


def _feature_matrix(texts: pa.Array, features: pd.Index) -> SparseMatrix:
    """Build a binary feature matrix. Rows are not length-normalized, so long texts do not dilute toxic terms."""
    hashes, offsets = _hash_features(texts)
    columns = features.get_indexer(hashes)
    hits = np.flatnonzero(columns >= 0)
    cells = distinct(
        (np.searchsorted(offsets, hits, "right") - 1) * len(features) + columns[hits]
    )
    return SparseMatrix(
        *np.divmod(cells, max(len(features), 1)),
        np.ones(len(cells)),
        (len(texts), len(features)),
    )


def _build_training_examples(
    block: Row,
    own_cues: np.ndarray,
    left_out: int,
    earlier: Sequence[Sequence[LogisticModel]],
) -> tuple[SparseMatrix, np.ndarray]:
    """Build a block's features and targets for the next category, given the ``earlier`` categories' fold models."""
    folds, columns, sizes = (
        np.array(block[name], np.int64) for name in ("folds", "cues", "sizes")
    )
    rows = np.repeat(np.arange(len(folds)), sizes)
    matrix = SparseMatrix(
        rows, columns, np.ones(len(columns)), (len(folds), len(own_cues))
    )
    for models in earlier:
        predictions = np.array([model.predict(matrix) for model in models])
        matrix = matrix.with_column(predictions[folds, np.arange(len(folds))])
    targets = np.array([labels[len(earlier)] for labels in block["labels"]], np.int64)
    matrix = matrix.masked(
        folds != left_out, np.append(own_cues, np.ones(len(earlier), bool))
    )
    return _augment_with_dropout(matrix, len(own_cues), block["block"]), np.tile(
        targets[folds != left_out], _COPIES
    )


def _augment_with_dropout(
    matrix: SparseMatrix, n_features: int, seed: int
) -> SparseMatrix:
    """Stack copies of the rows, applying feature dropout to each. Probability columns are never dropped."""
    random_values = np.random.default_rng(seed).random((_COPIES, len(matrix.rows)))
    copies, entries = np.nonzero(
        (random_values >= _DROPOUT) | (matrix.columns >= n_features)
    )
    n_rows, n_columns = matrix.shape
    rows = matrix.rows[entries] + copies * n_rows
    return SparseMatrix(
        rows,
        matrix.columns[entries],
        matrix.values[entries],
        (_COPIES * n_rows, n_columns),
    )


def _select_features(
    labelled_df: DataFrame, n_categories: int, n_folds: int, max_features: int
) -> pd.DataFrame:
    """Select the top features (``cue``) per ``category`` and held-out ``fold``. Fold ``n_folds`` holds out no rows."""
    counts = [
        count("*").alias("n"),
        *(F.sum(col("labels")[c]).alias(f"n{c}") for c in range(n_categories)),
    ]
    sizes = labelled_df.groupBy("fold").agg(*counts).collect()
    features = map_text_column(
        lambda texts: list_column(*distinct_per_row(*_hash_features(texts))),
        "array<long>",
        "text",
    )
    indicators = [
        lit(1).alias("n"),
        *(col("labels")[c].alias(f"n{c}") for c in range(n_categories)),
    ]
    occurrences = labelled_df.select(
        "fold", *indicators, explode(features).alias("cue")
    )

    def build_contingency_table(fold: int, category: int) -> Column:
        aliases = {"n": "texts", f"n{category}": "positives"}
        return struct(
            lit(fold).alias("fold"),
            lit(category).alias("category"),
            *(
                total(column, col("fold") != fold).alias(f"cued_{name}")
                for column, name in aliases.items()
            ),
            *(
                lit(sum(s[column] for s in sizes if s.fold != fold)).alias(name)
                for column, name in aliases.items()
            ),
        )

    model_keys = list(product(range(n_folds + 1), range(n_categories)))
    tables = array(
        *(build_contingency_table(fold, category) for fold, category in model_keys)
    )
    scored_df = (
        occurrences.groupBy("cue")
        .agg(tables.alias("tables"))
        .select("cue", inline("tables"))
    )
    scored_df = scored_df.select(
        "fold", "category", "cue", _g_statistic().alias("evidence")
    )
    significant_df = materialize(
        scored_df.where(col("evidence") >= _MIN_EVIDENCE), "cues"
    )
    top_features = []
    # A window would sort all of a model's features in one task. With a limit, each task sends only its top k.
    for fold, category in model_keys:
        candidates = significant_df.where(
            (col("fold") == fold) & (col("category") == category)
        )
        top_features += (
            candidates.orderBy(desc("evidence"), "cue")
            .drop("evidence")
            .take(max_features)
        )
    return pd.DataFrame(
        top_features, columns=["fold", "category", "cue"], dtype=np.int64
    )


def _g_statistic() -> Column:
    """Return a feature's G statistic, or null unless its odds ratio for the category exceeds ``_MIN_ODDS_RATIO``."""

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0.0)
            for n in (successes, trials - successes)
        )

    n_texts, positives, support, true_pos = map(
        col, ("texts", "positives", "cued_texts", "cued_positives")
    )
    alt_log_likelihood = log_likelihood(true_pos, support) + log_likelihood(
        positives - true_pos, n_texts - support
    )
    false_neg = positives - true_pos
    false_pos = support - true_pos
    exceeds_odds_ratio = (
        true_pos * (n_texts - support - false_neg)
        > _MIN_ODDS_RATIO * false_neg * false_pos
    )
    return when(
        exceeds_odds_ratio,
        2 * (alt_log_likelihood - log_likelihood(positives, n_texts)),
    )


def _build_training_rows(labelled_df: DataFrame, features: pd.Index) -> DataFrame:
    """Return each text's feature indices, labels, fold and a sort key (``place``) independent of partitioning."""

    def get_feature_indices(texts: pa.Array) -> pa.Array:
        matrix = _feature_matrix(texts, features)
        return list_column(
            matrix.columns.astype(np.int32),
            np.searchsorted(matrix.rows, np.arange(len(texts) + 1)),
        )

    feature_indices = map_text_column(get_feature_indices, "array<int>", "text").alias(
        "cues"
    )
    return labelled_df.select(
        xxhash64("text").alias("place"), feature_indices, "labels", "fold"
    )


def _group_into_blocks(df: DataFrame, n_blocks: int) -> DataFrame:
    """Return one row per ``block``: flattened ``cues``, per-text counts in ``sizes``, ``labels`` and ``folds``."""
    return (
        df.select(
            lot(n_blocks, "place").cast("int").alias("block"), struct("*").alias("text")
        )
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .agg(sort_array(collect_list("text")).alias("texts"))
        .select(
            "block",
            flatten("texts.cues").alias("cues"),
            transform("texts.cues", lambda indices: F.size(indices)).alias("sizes"),
            col("texts.labels").alias("labels"),
            col("texts.fold").alias("folds"),
        )
    )
