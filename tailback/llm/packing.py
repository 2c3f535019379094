"""Pack tokenised documents into fixed-length training sequences with few splits and little padding.

Only the histogram of piece lengths is collected to the driver. The resulting plan assigns a position
to the n-th piece of each length, so pieces need a rank but no global sort.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    rpad,
    struct,
    substring,
    when,
)

from tailback.functions.columns import floor_div
from tailback.llm.arrays import binary_column, lengths_to_offsets, concat_ranges
from tailback.llm.documents import with_doc_keys
from tailback.llm.packing_plan import Slot, plan_slots
from tailback.llm.tasks import chunks, map_partitions, materialize
from tailback.llm.tokens import encoder_for
from tailback.operators.groups import broadcast_if_small

ID_BYTES = 4

_PIECE_SCHEMA = "doc_id long, doc_tokens long, start long, length long, ids binary, part long, rank long"
_ENCODED_BYTES = 1 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    end_id: int = 0,
    min_fill: float = 0.97,
) -> DataFrame:
    """Tokenise each row's text, append ``end_id``, and pack the IDs into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, ``start`` within the document, ``length``, ``ids``
    as little-endian uint32 values, ``sequence_id`` and ``offset`` within the sequence, which has no gaps.
    Documents are split after each full window, and once more only if a sequence's fill ratio would otherwise
    be below ``min_fill``. A null or empty text yields only ``end_id``. Duplicate rows are packed separately.
    """
    split_documents = partial(
        _split_into_pieces,
        definition=Path(tokenizer_file).read_text("utf-8"),
        window=window,
        end_id=end_id,
    )
    pieces = materialize(
        map_partitions(
            with_doc_keys(docs).select("doc_id", "text"), split_documents, _PIECE_SCHEMA
        ),
        "pieces",
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    counts = materialize(
        pieces.groupBy("length", "part").count().withColumn("earlier", rank_offset),
        "piece-counts",
    )
    histogram = np.zeros(window + 1, np.int64)
    n_count_rows = 0
    for length, n_pieces, n_partitions in (
        counts.groupBy("length").agg(F.sum("count"), count("*")).collect()
    ):
        histogram[length] = n_pieces
        n_count_rows += n_partitions

    plan = np.array(plan_slots(histogram, min_fill), np.int64).reshape(
        -1, len(Slot._fields)
    )
    slots = docs.sparkSession.createDataFrame(
        pa.table(list(plan.T.copy()), names=Slot._fields)
    )
    global_rank = col("rank") + col("earlier")
    assigned_pieces = (
        pieces.join(broadcast_if_small(counts, n_count_rows), ["length", "part"])
        .join(broadcast_if_small(slots, len(plan)), "length")
        .filter((global_rank >= col("first_rank")) & (global_rank < col("end_rank")))
        .withColumn(
            "position",
            col("position") + (global_rank - col("first_rank")) * col("stride"),
        )
    )
    return _split_at_window_boundaries(assigned_pieces, window)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` padded to ``window`` and its piece ``lengths`` for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(ids, window * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences.select(
        "sequence_id", padded.alias("ids"), col("pieces.length").alias("lengths")
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], definition: str, window: int, end_id: int
) -> Iterator[pa.Table]:
    """Tokenise and split documents, giving each piece a ``rank`` among same-length pieces in its partition (``part``)."""
    encoder = encoder_for(definition)
    running_counts = np.zeros(window + 1, np.int64)
    for rows in chunks(batches, _ENCODED_BYTES):
        ids, offsets = encoder.encode(rows["text"])
        doc_tokens = np.diff(offsets) + 1
        n_pieces = -(-doc_tokens // window)
        doc_indices = np.repeat(np.arange(len(rows)), n_pieces)
        starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        counts = np.bincount(lengths, minlength=window + 1)
        ranks = np.empty_like(lengths)
        ranks[np.argsort(lengths, kind="stable")] = concat_ranges(
            running_counts, counts
        )
        running_counts += counts
        pieces = {
            "doc_id": rows["doc_id"].take(doc_indices),
            "doc_tokens": doc_tokens[doc_indices],
            "start": starts,
            "length": lengths,
            "ids": binary_column(
                np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False),
                lengths_to_offsets(lengths),
            ),
            "part": np.full(len(lengths), TaskContext.get().partitionId()),
            "rank": ranks,
        }
        yield pa.table(pieces)


def _split_at_window_boundaries(pieces: DataFrame, window: int) -> DataFrame:
    def make_segment(offset: Column, size: Column) -> Column:
        return struct(offset.cast("long").alias("skipped"), size.alias("size"))

    length = col("length")
    free_space = window - col("position") % window
    split_segments = array(
        make_segment(lit(0), free_space), make_segment(free_space, length - free_space)
    )
    segments = when(
        length <= free_space, array(make_segment(lit(0), length))
    ).otherwise(split_segments)
    segment_offset = col("skipped")
    size = col("size")
    position = col("position") + segment_offset
    return pieces.select("*", inline(segments)).select(
        "doc_id",
        "doc_tokens",
        (col("start") + segment_offset).alias("start"),
        size.alias("length"),
        substring(
            "ids",
            (segment_offset * ID_BYTES + 1).cast("int"),
            (size * ID_BYTES).cast("int"),
        ).alias("ids"),
        floor_div(position, window).alias("sequence_id"),
        (position % window).alias("offset"),
    )
