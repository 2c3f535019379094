"""Shuffle one or two integers per corpus word in packed batches, avoiding a Spark row per word.

Each document block sorts its entries by destination and emits one *packed batch* per destination: a
row with the destination ``block``, the ``sender`` ID, the entry count ``size`` and one binary value per field.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tailback.llm.arrays import (
    Grouping,
    binary_column,
    lengths_to_offsets,
    flatten_bytes,
    runs,
)
from tailback.llm.tasks import map_groups


def packed_batch_schema(*fields: str) -> str:
    return ", ".join(
        ["block long, sender long, size long", *(f"{field} binary" for field in fields)]
    )


def pack(destinations: np.ndarray, sender: int, **fields: np.ndarray) -> pa.Table:
    """Pack one batch per run of equal destinations, storing each unsigned field in the narrowest dtype that fits."""
    starts, sizes = runs(destinations)
    columns = {
        "block": destinations[starts].astype(np.int64),
        "sender": np.full(len(starts), sender),
        "size": sizes,
    }
    for name, values in fields.items():
        columns[name] = binary_column(
            values.astype(np.min_scalar_type(values.max(initial=0))),
            lengths_to_offsets(sizes),
        )
    return pa.table(columns)


def unpack(batches: pa.Table, field: str) -> np.ndarray:
    """Decode a field from all packed batches into a single array."""
    sizes = batches["size"].to_numpy()
    widths = pc.binary_length(batches[field]).to_numpy() // sizes
    values = np.empty(sizes.sum(), np.uint64)
    for width in set(widths.tolist()):
        mask = widths == width
        values[np.repeat(mask, sizes)] = flatten_bytes(batches[field].filter(mask))[
            0
        ].view(f"u{width}")
    return values


def repeat_per_entry(batches: pa.Table, column: str) -> np.ndarray:
    """Repeat each packed batch's ``column`` value once per entry in that batch."""
    return np.repeat(batches[column].to_numpy(), batches["size"].to_numpy())


def get_block_id(rows: pa.Table) -> int:
    return rows["block"][0].as_py()


@dataclass(frozen=True)
class Census:
    """Finds each block's hashes that occur in multiple sources, and each one's owner (the minimum source ID).

    Hashes are pre-aggregated per block, so even a hash found in a third of all documents adds only one
    entry per block to its bucket. Hashes are compared by their bucket and ``bits`` additional bits.
    """

    n_buckets: int
    bits: int

    def take(
        self,
        blocks: DataFrame,
        extract_hashes: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    ) -> DataFrame:
        """Build packed hash counts for ``look_up``. ``extract_hashes`` returns a block's hashes and source IDs."""
        schema = packed_batch_schema("key", "count", "holder") + ", least_holder long"
        partials = map_groups(
            blocks,
            ["block"],
            lambda rows: self._report(get_block_id(rows), *extract_hashes(rows)),
            schema,
        )
        return map_groups(
            partials,
            ["block"],
            self._answer,
            packed_batch_schema("key", "count", "owner"),
        )

    def look_up(
        self, hash_counts: pa.Table, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's occurrence count and minimum source ID; both are 0 if it has only one source."""
        keys = repeat_per_entry(hash_counts, "sender").astype(
            np.uint64
        ) * self._span + unpack(hash_counts, "key")
        indices = pd.Index(keys).get_indexer(self._keys(hashes))
        counts, owners = (
            np.append(unpack(hash_counts, field).view(np.int64), 0)
            for field in ("count", "owner")
        )
        return counts[indices], owners[indices]

    @property
    def _span(self) -> np.uint64:
        return np.uint64(min(1 << self.bits, ((1 << 64) - 1) // self.n_buckets))

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % (self._span * np.uint64(self.n_buckets))

    def _report(
        self, block_id: int, hashes: np.ndarray, source_ids: np.ndarray
    ) -> pa.Table:
        groups = Grouping(self._keys(hashes))
        min_ids = groups.reduce(source_ids, np.minimum)
        max_ids = groups.reduce(source_ids, np.maximum)
        base_id = min_ids.min() if len(min_ids) else 0
        buckets, keys = np.divmod(groups.keys, self._span)
        counts = np.where(min_ids == max_ids, 1, groups.sizes)
        batches = pack(
            buckets,
            block_id,
            key=keys,
            count=counts,
            holder=(min_ids - base_id).view(np.uint64),
        )
        return batches.append_column(
            "least_holder", pa.array(np.full(len(batches), base_id))
        )

    @staticmethod
    def _answer(partials: pa.Table) -> pa.Table:
        codes, keys = pd.factorize(unpack(partials, "key"))
        counts = np.bincount(codes, unpack(partials, "count")).astype(np.uint64)
        duplicate_indices = np.flatnonzero(counts[codes] > 1)
        codes = codes[duplicate_indices]
        source_ids = unpack(partials, "holder").view(np.int64) + repeat_per_entry(
            partials, "least_holder"
        )
        owners = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(owners, codes, source_ids[duplicate_indices])
        fields = {
            "key": keys[codes],
            "count": counts[codes],
            "owner": owners[codes].view(np.uint64),
        }
        return pack(
            repeat_per_entry(partials, "sender")[duplicate_indices],
            get_block_id(partials),
            **fields,
        )
