"""Randomised singular value decomposition (Halko, Martinsson and Tropp, 2011) of a distributed row matrix."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tailback.llm.arrays import (
    Grouping,
    binary_column,
    flatten_bytes,
    distinct,
    offsets_to_row_indices,
    flatten_lists,
)
from tailback.llm.tasks import map_groups, map_partitions

RowTransform = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table | pa.RecordBatch]]

_OVERSAMPLING = 10
_BATCH_ROWS = 4_096


def right_singular_vectors(
    rows: DataFrame,
    n_columns: int,
    rank: int,
    n_passes: int = 2,
    make_rows: RowTransform = iter,
) -> np.ndarray:
    """Return up to ``rank`` top right singular vectors, one per row, of sparse rows with ``columns`` and ``values``.

    Each pass multiplies a basis by the matrix and its transpose on the executors. Only the basis, whose size
    is independent of the row count, is collected to the driver for orthonormalisation. If the matrix is too
    large to store, ``make_rows`` can recompute it from another table's batches on each pass.
    """
    product = np.random.default_rng(0).standard_normal(
        (min(rank + _OVERSAMPLING, n_columns), n_columns), np.float32
    )
    for _ in range(n_passes):
        basis = _orthonormal_basis(product)
        product = _gram_matrix_product(basis, rows, make_rows)
    _, rotation = np.linalg.eigh(product @ basis.T)
    return rotation.T[::-1][:rank] @ basis


def _orthonormal_basis(vectors: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for the row space of ``vectors``."""
    vectors = vectors.astype(np.float64)
    eigenvalues, eigenvectors = np.linalg.eigh(vectors @ vectors.T)
    is_significant = eigenvalues > 1e-10 * eigenvalues.max(initial=0)
    return (
        (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])).T
        @ vectors
    ).astype(np.float32)


def _add_product(
    out: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
) -> None:
    """Add a sparse-dense matrix product to ``out`` in place, batching rows with the same number of entries."""
    row_groups = Grouping(rows)
    for size in distinct(row_groups.sizes):
        group_indices = np.flatnonzero(row_groups.sizes == size)
        entries = row_groups.members(group_indices).reshape(-1, size)
        out[row_groups.keys[group_indices]] += (
            values[entries][:, None] @ dense.take(columns[entries], axis=0)
        )[:, 0]


def _gram_matrix_product(
    basis: np.ndarray, rows: DataFrame, make_rows: RowTransform
) -> np.ndarray:
    n_vectors, n_columns = basis.shape
    transposed_basis = np.ascontiguousarray(basis.T)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        product = np.zeros_like(transposed_basis)
        for batch in make_rows(batches):
            for start in range(0, len(batch), _BATCH_ROWS):
                block = batch.slice(start, _BATCH_ROWS)
                columns, offsets = flatten_lists(block["columns"])
                row_indices = offsets_to_row_indices(offsets)
                weights = flatten_lists(block["values"])[0].astype(np.float32)
                projected = np.zeros((len(block), n_vectors), np.float32)
                _add_product(projected, row_indices, columns, weights, transposed_basis)
                _add_product(product, columns, row_indices, weights, projected)
        values = binary_column(product.T.ravel(), np.arange(n_vectors + 1) * n_columns)
        yield pa.table({"vector": np.arange(n_vectors), "values": values})

    def sum_partials(partials: pa.Table) -> pa.Table:
        summed = (
            flatten_bytes(partials["values"])[0]
            .view(np.float32)
            .reshape(-1, n_columns)
            .sum(axis=0, dtype=np.float64)
        )
        return pa.table(
            {
                "vector": partials["vector"][:1],
                "values": [summed.astype(np.float32).tobytes()],
            }
        )

    schema = "vector long, values binary"
    sums = (
        map_groups(
            map_partitions(rows, multiply_partition, schema),
            ["vector"],
            sum_partials,
            schema,
        )
        .toArrow()
        .sort_by("vector")
    )
    return flatten_bytes(sums["values"])[0].view(np.float32).reshape(basis.shape)
