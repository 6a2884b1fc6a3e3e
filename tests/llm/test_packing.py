import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aidlens.llm import queries
from aidlens.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_patterns,
)
from aidlens.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, id_bytes, read_stored_rows
from tests.support import assert_rows


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(resolve_tokenizer_path(queries.TOKENIZER), end_id=0)


def expected_chunks(rows, tokenize, capacity):
    for doc_id, text in rows:
        token_ids = tokenize(text) + [0]
        for start in range(0, len(token_ids), capacity):
            chunk = token_ids[start : start + capacity]
            yield doc_id, start, len(chunk), len(token_ids), id_bytes(chunk)


def sequence_lengths(packed, capacity):
    """Return the sequence lengths, asserting that sequence ids and chunk offsets are contiguous."""
    token_counts = defaultdict(int)
    for row in sorted(packed.to_pylist(), key=lambda row: row["offset"]):
        assert row["offset"] == token_counts[row["sequence_id"]]
        token_counts[row["sequence_id"]] += row["length"]
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= capacity
    )
    assert all(
        row["sequence_tokens"] == token_counts[row["sequence_id"]]
        for row in packed.to_pylist()
    )
    return list(token_counts.values())


@given(st.lists(st.integers(1, 16), max_size=80))
def test_patterns_match_worst_fit_decreasing_packing(lengths):
    bins = []
    for length in sorted(lengths, reverse=True):
        if bins and min(bins) + length <= 16:
            bins[bins.index(min(bins))] += length
        else:
            bins.append(length)
    patterns = plan_patterns(Counter(lengths), 16)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: count * pattern.sequences for length, count in pattern.contents}
        )
    assert packed_counts == Counter(lengths)
    assert sorted(
        pattern.filled for pattern in patterns for _ in range(pattern.sequences)
    ) == sorted(bins)


def test_pattern_count_is_bounded_for_large_corpus():
    assert (
        len(
            plan_patterns(
                {length: 10**12 // length + length for length in range(1, 1025)}, 1024
            )
        )
        <= 3 * 1024
    )


@pytest.mark.parametrize("length", [0, 17, None])
def test_rejects_invalid_chunk_lengths(length):
    with pytest.raises(ValueError, match="from 1 to 16"):
        plan_patterns({length: 1}, 16)


def test_query_packs_every_token_once_with_little_padding(spark, medium_dir, tokenize):
    packed = queries.sequence_packing(spark, medium_dir).toArrow()
    chunks = expected_chunks(
        read_stored_rows(medium_dir, "documents", "doc_id", "text"), tokenize, 1024
    )
    actual = packed.select(["doc_id", "start", "length", "doc_tokens", "ids_crc32"])
    assert_rows(
        actual,
        [(*metadata, zlib.crc32(token_bytes)) for *metadata, token_bytes in chunks],
    )
    lengths = sequence_lengths(packed, 1024)
    assert sum(lengths) > 0.98 * 1024 * len(lengths)


def test_edge_case_rows_round_trip_through_assembled_sequences(
    spark, encoder, tokenize, no_broadcasts
):
    packed_df = pack_chunks(
        chunk_documents(documents(spark, EDGE_CASE_ROWS), encoder, 48), 48
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 48, pad_id=1).collect()
    }
    table = packed_df.toArrow()
    assert_rows(table.select(range(5)), expected_chunks(EDGE_CASE_ROWS, tokenize, 48))
    assert len(sequence_lengths(table, 48)) == len(sequences)
    for row in table.to_pylist():
        sequence = sequences[row["sequence_id"]]
        assert sequence.ids[4 * row["offset"] :].startswith(row["ids"])
        assert (row["doc_id"], row["offset"]) in zip(sequence.doc_ids, sequence.offsets)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [
        (1, 0, 8, id_bytes([5] * 8), "stale"),
        (2, 0, 9, id_bytes([6] * 9), "stale"),
    ]
    chunks_df = spark.createDataFrame(
        rows, "doc_id long, start long, length long, ids binary, offset string"
    )
    sequences_df = assemble_sequences(
        pack_chunks(chunks_df, 16), 16, pad_id=300
    ).select("doc_ids", "ids")
    assert_rows(
        sequences_df, [([1], id_bytes([5] * 8)), ([2], id_bytes([6] * 9 + [300] * 7))]
    )


def test_empty_input_returns_no_sequences(spark, encoder):
    assert (
        pack_chunks(chunk_documents(documents(spark, []), encoder, 16), 16).collect()
        == []
    )


def test_limits_arrow_batch_size_for_encoder(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": [0],
                    "start": [0],
                    "length": [1],
                    "batch_bytes": [batch.nbytes],
                }
            )

    texts_df = spark.range(0, 2000, 1, 1).selectExpr(
        "concat(id, repeat(' word', 1000)) as text"
    )
    chunks_df = texts_df.mapInArrow(
        measure_batch_sizes, "doc_id long, start long, length long, batch_bytes long"
    )
    assert (
        max(row.batch_bytes for row in pack_chunks(chunks_df, 8).collect()) < 3 * 2**20
    )
