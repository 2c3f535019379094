"""Locality-sensitive text fingerprints, based on the TLSH quartile digests of Oliver, Cheng and Chen (2013).

Byte triplets from a sliding window are hashed into 128 buckets. The digest encodes the log-scaled
text length, the quartile ratios of the bucket counts, and the quartile that each bucket falls in.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from tailback.functions.columns import ColumnOrName
from tailback.llm.arrays import binary_column
from tailback.llm.tasks import chunk_slices, map_text_column
from tailback.llm.words import to_padded_bytes

MAX_DIFFERENCE = 400

_BUCKET_BITS = 7
_NUM_BUCKETS = 1 << _BUCKET_BITS
_DIGEST_BYTES = 2 + _NUM_BUCKETS // 4
_WINDOW = 5
# A triplet is a window's first byte plus any two others. Each offset pair is hashed with its own odd multiplier.
_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xCC9E2D51)
_TRIPLETS = tuple(zip(combinations(range(1, _WINDOW), 2), _MULTIPLIERS))
_LENGTH_STEP = 1.3
_CODE_SHIFTS = np.array([6, 4, 2, 0], np.uint8)
# Distance penalty for a bucket whose quartile codes differ by 0, 1, 2 or 3.
_QUARTILE_PENALTY = np.array([0, 1, 2, 6])
_HEADER_PENALTY = 12
_CACHED_BYTES = 64 << 10


def fingerprint(text: ColumnOrName) -> Column:
    """Return a deterministic 68-digit hex fingerprint of the full text, with no minimum length. Null counts as empty."""
    return lower(F.hex(map_text_column(_digests, "binary", text)))


def fingerprint_distance(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return a distance from 0 (identical) to ``MAX_DIFFERENCE``, or null if either input is null or malformed."""
    return map_text_column(_compute_distances, "long", first, second)


def fingerprint_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Convert ``fingerprint_distance`` to a similarity score from 0 to 1, where 1 means identical fingerprints."""
    return 1 - fingerprint_distance(first, second) / MAX_DIFFERENCE


def _bucket_counts(texts: pa.Array) -> np.ndarray:
    data, offsets = to_padded_bytes(texts, "\0" * (_WINDOW - 1))
    n_windows = len(data) - _WINDOW + 1
    histogram_offsets = np.repeat(
        np.arange(len(texts)) * _NUM_BUCKETS, np.diff(offsets)
    )
    # Windows that start in the padding are counted in an extra row, which is dropped at the end.
    histogram_offsets[(offsets[1:, None] - np.arange(1, _WINDOW)).ravel()] = (
        len(texts) * _NUM_BUCKETS
    )
    low = data.astype(np.uint32)
    middle, high = low << 8, low << 16
    counts = np.zeros((len(texts) + 1) * _NUM_BUCKETS, np.int64)
    for (second, third), multiplier in _TRIPLETS:
        triplets = (
            low[:n_windows]
            | middle[second : second + n_windows]
            | high[third : third + n_windows]
        )
        buckets = (triplets * np.uint32(multiplier)) >> (32 - _BUCKET_BITS)
        counts += np.bincount(
            histogram_offsets[:n_windows] + buckets, minlength=len(counts)
        )
    return counts.reshape(-1, _NUM_BUCKETS)[:-1]


def _digests(texts: pa.Array) -> pa.Array:
    counts = np.concatenate(
        [_bucket_counts(texts[chunk]) for chunk in chunk_slices(texts, _CACHED_BYTES)]
    )
    quartiles = np.sort(counts)[:, np.arange(1, 4) * _NUM_BUCKETS // 4 - 1]
    codes = sum(
        (counts > quartile[:, None]).astype(np.uint8) for quartile in quartiles.T
    )
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    digests = np.empty((len(texts), _DIGEST_BYTES), np.uint8)
    digests[:, 0] = np.log1p(counts.sum(axis=1) / len(_TRIPLETS)) / np.log(_LENGTH_STEP)
    digests[:, 1] = ratios[:, 0] * 16 + ratios[:, 1]
    digests[:, 2:] = (codes.reshape(len(texts), -1, 4) << _CODE_SHIFTS).sum(axis=2)
    return binary_column(digests.ravel(), np.arange(len(texts) + 1) * _DIGEST_BYTES)


def _decode(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode each fingerprint into a validity flag, three header fields and per-bucket quartile codes."""
    valid = pc.match_substring_regex(
        fingerprints, f"^[0-9a-fA-F]{{{2 * _DIGEST_BYTES}}}$"
    ).fill_null(False)
    hex_digits = "".join(
        pc.if_else(valid, fingerprints, "00" * _DIGEST_BYTES).to_pylist()
    )
    digests = (
        np.frombuffer(bytes.fromhex(hex_digits), np.uint8)
        .reshape(-1, _DIGEST_BYTES)
        .astype(np.int16)
    )
    header = np.column_stack([digests[:, 0], *np.divmod(digests[:, 1], 16)])
    codes = (digests[:, 2:, None] >> _CODE_SHIFTS) & 3
    return valid.to_numpy(zero_copy_only=False), header, codes.reshape(-1, _NUM_BUCKETS)


def _compute_distances(first: pa.Array, second: pa.Array) -> pa.Array:
    (valid, header, codes), (other_valid, other_header, other_codes) = _decode(
        first
    ), _decode(second)
    header_diffs = np.abs(header - other_header)
    # A difference of 1 in a header field may be due to rounding alone.
    distances = np.where(
        header_diffs > 1, (header_diffs - 1) * _HEADER_PENALTY, header_diffs
    ).sum(axis=1)
    distances += _QUARTILE_PENALTY[np.abs(codes - other_codes)].sum(axis=1)
    return pa.array(np.minimum(distances, MAX_DIFFERENCE), mask=~(valid & other_valid))
