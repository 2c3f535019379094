"""Plan sequence packing using only the histogram of piece lengths (Krell et al., 2021).

The problem size depends on the window length, not the corpus size.
"""

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

# The piece lengths in one sequence, and the number of sequences with that layout.
Layout = tuple[tuple[int, ...], int]

# For the least-squares problem, lengths are rounded up into at most this many size classes.
_NUM_SIZE_CLASSES = 256
_TOLERANCE = 1e-9


class Slot(NamedTuple):
    """The placement of pieces of a given ``length`` with ranks from ``first_rank`` to ``end_rank`` (exclusive).

    With all windows concatenated, the first piece starts at ``position`` and the rest follow every ``stride`` tokens.
    """

    length: int
    first_rank: int
    end_rank: int
    position: int
    stride: int


def plan_slots(histogram: np.ndarray, min_fill: float) -> list[Slot]:
    """Assign every piece to a slot, given the piece count for each length from 0 to the window size.

    Layouts with a fill ratio below ``min_fill`` are discarded. Their pieces are concatenated after
    all other sequences and may cross a window boundary.
    """
    window = len(histogram) - 1
    remaining_counts = histogram.tolist()
    layouts = _least_squares_layouts(remaining_counts)
    layouts += _best_fit_layouts(remaining_counts)
    slots, ranks, position = [], [0] * (window + 1), 0
    for lengths, repeats in layouts:
        if sum(lengths) >= min_fill * window:
            offset = 0
            for length in lengths:
                slots.append(
                    Slot(
                        length,
                        ranks[length],
                        ranks[length] + repeats,
                        position + offset,
                        window,
                    )
                )
                ranks[length] += repeats
                offset += length
            position += repeats * window
    for length in range(window, 0, -1):
        if n_unassigned := int(histogram[length]) - ranks[length]:
            slots.append(
                Slot(
                    length,
                    ranks[length],
                    ranks[length] + n_unassigned,
                    position,
                    length,
                )
            )
            position += n_unassigned * length
    return slots


def exact_fit_combinations(capacity: int) -> np.ndarray:
    """Return all combinations of up to three sizes that sum to ``capacity``, each in descending order and zero-padded."""
    second, third = np.tril_indices(capacity // 2 + 1)
    combinations = np.column_stack([capacity - second - third, second, third])
    return combinations[combinations[:, 0] >= second]


def solve_repeats(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Fit each combination's repeat count to ``demand`` using Lawson-Hanson non-negative least squares (NNLS).

    An active-set method uses no more combinations than there are sizes, so the rounding error is small.
    """
    scale = max(demand.max(), 1)
    target = demand / scale
    active = np.zeros(0, np.int64)
    repeats = np.zeros(0)
    matrix = np.zeros((0, len(demand)))
    for _ in range(5 * len(demand)):
        gains = (target - repeats @ matrix)[combinations].sum(axis=1)
        best = gains.argmax()
        if gains[best] <= _TOLERANCE or best in active:
            break
        size_counts = np.bincount(
            combinations[best], combinations[best] > 0, len(demand)
        )
        active = np.append(active, best)
        repeats = np.append(repeats, 0.0)
        matrix = np.vstack([matrix, size_counts])
        while (
            unconstrained := np.linalg.solve(matrix @ matrix.T, matrix @ target)
        ).min() < 0:
            negative_indices = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[negative_indices] / (
                repeats[negative_indices] - unconstrained[negative_indices]
            )
            repeats += step_sizes.min() * (unconstrained - repeats)
            keep_mask = np.arange(len(active)) != negative_indices[step_sizes.argmin()]
            active = active[keep_mask]
            repeats = np.maximum(repeats[keep_mask], 0)
            matrix = matrix[keep_mask]
        repeats = unconstrained
    return np.bincount(active, repeats * scale, len(combinations))


def _least_squares_layouts(remaining_counts: list[int]) -> list[Layout]:
    """Build layouts from the rounded NNLS solution while pieces remain, decrementing ``remaining_counts`` in place."""
    window = len(remaining_counts) - 1
    class_width = -(-window // _NUM_SIZE_CLASSES)
    capacity = window // class_width
    lengths_by_class = defaultdict(list)
    for length in range(1, window + 1):
        if remaining_counts[length]:
            lengths_by_class[min(-(-length // class_width), capacity)].append(length)
    demand = np.array(
        [
            sum(remaining_counts[length] for length in lengths_by_class[size])
            for size in range(capacity + 1)
        ]
    )
    combinations = exact_fit_combinations(capacity)
    target_repeats = np.rint(solve_repeats(combinations, demand)).astype(np.int64)

    layouts = []
    for sizes, repeats_left in zip(
        combinations[target_repeats > 0].tolist(),
        target_repeats[target_repeats > 0].tolist(),
    ):
        while repeats_left and (
            lengths := _longest_available_lengths(
                [size for size in sizes if size], lengths_by_class, remaining_counts
            )
        ):
            repeats = min(
                repeats_left,
                *(
                    remaining_counts[length] // count
                    for length, count in Counter(lengths).items()
                ),
            )
            layouts.append((lengths, repeats))
            repeats_left -= repeats
            for length in lengths:
                remaining_counts[length] -= repeats
    return layouts


def _longest_available_lengths(
    sizes: list[int],
    lengths_by_class: dict[int, list[int]],
    remaining_counts: list[int],
) -> tuple[int, ...]:
    """Return the longest available length for each size class, or an empty tuple if any class is exhausted."""
    lengths = []
    for size in sizes:
        available = [
            length
            for length in lengths_by_class[size]
            if remaining_counts[length] > lengths.count(length)
        ]
        if not available:
            return ()
        lengths.append(available[-1])
    return tuple(lengths)


def _best_fit_layouts(remaining_counts: list[int]) -> list[Layout]:
    """Build layouts by best-fit decreasing bin packing, processing identical pieces and sequences in bulk."""
    window = len(remaining_counts) - 1
    by_free_space: list[list[Layout]] = [[] for _ in remaining_counts]
    for length in range(window, 0, -1):
        n_unassigned = remaining_counts[length]
        while n_unassigned:
            free_space = next(
                (space for space in range(length, window) if by_free_space[space]),
                window,
            )
            lengths, n_sequences = (
                by_free_space[free_space].pop()
                if free_space < window
                else ((), n_unassigned)
            )
            pieces_per_sequence = min(free_space // length, n_unassigned)
            repeats = min(n_sequences, n_unassigned // pieces_per_sequence)
            by_free_space[free_space - pieces_per_sequence * length].append(
                (lengths + (length,) * pieces_per_sequence, repeats)
            )
            if lengths and n_sequences > repeats:
                by_free_space[free_space].append((lengths, n_sequences - repeats))
            n_unassigned -= repeats * pieces_per_sequence
    return [layout for layouts in by_free_space for layout in layouts]
