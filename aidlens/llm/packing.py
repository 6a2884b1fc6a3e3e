"""Pack tokenized documents into training sequences using shortest-pack-first histogram packing.

The plan is computed from the histogram of chunk lengths, so its size does not grow with the corpus. It is
a list of patterns, each describing a sequence layout and the number of sequences that use it. Each chunk
is then assigned to a sequence by its rank among chunks of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from aidlens.llm.batches import lengths_to_offsets, use_small_batches, split_bytes
from aidlens.llm.corpus import FINDINGS_BROADCAST_BYTES, select_texts
from aidlens.llm.tokenizing import DocumentEncoder
from aidlens.operators.joins import broadcast_if_small
from aidlens.operators.partitioning import (
    repartition_small_input,
    with_global_row_number,
    with_row_key,
)
from aidlens.sources.inputs import create_small_dataframe
from aidlens.workspace import materialize_result

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "sequence_tokens")
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long, filled long"


class Pattern(NamedTuple):
    """A layout used by ``sequences`` packs of ``filled`` tokens each. ``contents`` holds ordered (length, count) pairs."""

    filled: int
    contents: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, num_chunks: int, num_sequences: int) -> "Pattern":
        contents = dict(self.contents)
        contents[length] = contents.get(length, 0) + num_chunks
        return Pattern(
            self.filled + num_chunks * length, tuple(contents.items()), num_sequences
        )


def chunk_documents(
    documents: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Tokenize each document and split it into chunks of at most ``capacity`` tokens.

    Each chunk has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, and its
    token ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields one chunk containing
    only the end token. Rows with null or duplicate ids are chunked like any other.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_offsets in encoder.encode(batches):
            doc_lengths = np.diff(doc_offsets)
            chunk_counts = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            starts = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(chunk_counts)[doc_indices]
            ) * capacity
            chunk_offsets = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "start": starts,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": split_bytes(
                        token_ids.astype("<u4", copy=False), chunk_offsets
                    ).cast(pa.binary()),
                }
            )

    return repartition_small_input(select_texts(documents)).mapInArrow(
        chunk_batches, _CHUNK_SCHEMA
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id``, its ``offset`` in that sequence, and the sequence's total ``sequence_tokens``.

    Sequences are numbered from 0 and filled contiguously. Chunks of equal ``length`` are placed in
    ``doc_id`` and ``start`` order, and duplicate chunks each get their own slot. All other columns
    pass through; existing columns with the same names as the three new ones are replaced.
    """
    spark = chunks.sparkSession
    # Chunking is lazy and runs here, when the chunks are materialized.
    with use_small_batches(spark):
        keyed_chunks = with_row_key(
            chunks.drop(*_PLACEMENT_COLUMNS).select(struct("*").alias("piece")),
            "piece_id",
        )
    chunk_lengths = keyed_chunks.select(
        "piece.length", "piece.doc_id", "piece.start", "piece_id"
    )
    # There are only `capacity` valid lengths, so one extra row is enough to detect an invalid one.
    patterns = plan_patterns(
        dict(chunk_lengths.groupBy("length").count().take(capacity + 1)), capacity
    )

    def assign_slots() -> DataFrame:
        ranked = with_global_row_number(chunk_lengths, chunk_lengths.columns, "rank")
        slots = broadcast(
            create_small_dataframe(spark, _generate_slots(patterns), _SLOT_SCHEMA)
        )
        return (
            ranked.join(slots, "length")
            .filter("first_rank <= rank and rank < end_rank")
            .selectExpr(
                "piece_id",
                "first_sequence + (rank - first_rank) div copies as sequence_id",
                "first_offset + (rank - first_rank) % copies * length as offset",
                "filled as sequence_tokens",
            )
        )

    placements = broadcast_if_small(
        materialize_result(spark, assign_slots), FINDINGS_BROADCAST_BYTES
    )
    return keyed_chunks.join(placements, "piece_id").select(
        "piece.*", *_PLACEMENT_COLUMNS
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, keeping the chunks' ``doc_ids`` and ``offsets`` for attention masks.

    A sequence is padded to ``capacity`` unless its length is a power of two, which can be batched as is.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded_length = when(
        bit_count("sequence_tokens") == 1, col("sequence_tokens")
    ).otherwise(capacity)
    return (
        packed_chunks.groupBy("sequence_id", "sequence_tokens")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            "sequence_tokens",
            rpad(
                token_ids,
                (4 * padded_length).cast("int"),
                lit(pad_id.to_bytes(4, "little")),
            ).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Plan the packing: add chunks, longest first, to the shortest packs while they fit, then open new packs.

    Each length splits at most one pattern and creates at most two, giving at most ``3 * capacity`` patterns.
    """
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Every piece must hold from 1 to {capacity} tokens")
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= capacity:
            shortest = patterns[0]
            num_placed = min(remaining, shortest.sequences)
            heapq.heapreplace(patterns, shortest.extended(length, 1, num_placed))
            if num_placed < shortest.sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - num_placed),
                )
            remaining -= num_placed
        while remaining:
            num_chunks = min(remaining, capacity // length)
            num_sequences, remaining = divmod(remaining, num_chunks)
            heapq.heappush(
                patterns, Pattern(0, (), 0).extended(length, num_chunks, num_sequences)
            )
    return sorted(patterns, reverse=True)


def _generate_slots(patterns: list[Pattern]) -> Iterator[tuple]:
    """Yield one row per length in each pattern, with its rank range among all chunks sorted by length."""
    slots, first_sequence, first_rank = [], 0, 0
    for pattern in patterns:
        offset = 0
        for length, num_chunks in pattern.contents:
            slots.append((length, first_sequence, offset, num_chunks, pattern))
            offset += num_chunks * length
        first_sequence += pattern.sequences
    for length, first_sequence, offset, num_chunks, pattern in sorted(slots):
        end_rank = first_rank + num_chunks * pattern.sequences
        yield length, first_rank, end_rank, num_chunks, first_sequence, offset, pattern.filled
        first_rank = end_rank
