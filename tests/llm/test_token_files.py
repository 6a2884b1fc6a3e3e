import json
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from aidlens.llm import queries
from aidlens.llm.elias_fano import EliasFano
from aidlens.llm.token_files import TokenShard, read_token_files, write_token_files
from aidlens.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, id_bytes, read_stored_rows
from tests.support import assert_rows


def make_encoder(end_id=2, kind=DocumentEncoder):
    return kind(resolve_tokenizer_path(queries.TOKENIZER), end_id)


@given(
    st.lists(st.one_of(st.integers(0, 50), st.integers(0, 2**64 - 1))),
    st.integers(1, 40),
)
def test_elias_fano_round_trips_sorted_sequences(values, repeats):
    values = sorted(values * repeats)
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_size_is_near_optimal():
    values = np.random.default_rng(0).integers(1, 2000, 100_000).cumsum()
    encoded = EliasFano.encode(values)
    assert (
        8 * len(encoded.to_bytes()) / len(values)
        < np.log2(values[-1] / len(values)) + 2.25
    )
    assert np.array_equal(encoded.select(np.arange(len(values))), values)


def test_elias_fano_rejects_unsorted_values_and_out_of_range_indexes():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode([2, 1])
    with pytest.raises(IndexError):
        EliasFano.encode([1, 2]).select([2])


def test_query_matches_tokenizer_output(spark, medium_dir, tokenize):
    rows = [
        (id, tokenize(text) + [2])
        for id, text in sorted(
            read_stored_rows(medium_dir, "documents", "doc_id", "text")
        )
    ]
    offsets = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (id, offset, len(ids), zlib.crc32(id_bytes(ids)))
        for (id, ids), offset in zip(rows, offsets)
    ]
    assert_rows(queries.token_files(spark, medium_dir), expected)


@pytest.mark.parametrize("end_id, shards", [(2, 1), (70_000, 4)])
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, tokenize, end_id, shards):
    rows = EDGE_CASE_ROWS + [(1000 + id, "word") for id in range(9000)]
    path = f"{tmp_path}/a folder"
    write_token_files(documents(spark, rows), make_encoder(end_id), path, shards)
    actual = read_token_files(spark, path).toArrow().sort_by("start")
    assert_rows(
        actual.select(["doc_id", "ids"]),
        [(id, id_bytes(tokenize(text) + [end_id])) for id, text in rows],
    )
    assert actual["doc_id"].to_pylist() == [
        None,
        *sorted(id for id, _ in rows if id is not None),
    ]
    assert actual["start"].to_pylist() == list(
        accumulate(actual["n_tokens"].to_pylist()[:-1], initial=0)
    )


def test_memory_mapped_shard_supports_random_access(spark, tmp_path, tokenize):
    df = documents(spark, [(8, "second text"), (3, "first")])
    write_token_files(df, make_encoder(), str(tmp_path), shards=1)
    (path,) = tmp_path.glob("*.tokens")
    shard = TokenShard(pa.memory_map(str(path)))
    assert [ids.tolist() for ids in shard] == [
        tokenize("first") + [2],
        tokenize("second text") + [2],
    ]
    assert shard[1].dtype == np.uint16 and shard.doc_ids([1]).to_pylist() == [8]
    with pytest.raises(ValueError, match="not a complete"):
        TokenShard(pa.BufferReader(path.read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(df, make_encoder(), str(tmp_path))


def test_manifest_excludes_files_from_failed_task_attempts(spark, tmp_path):
    class FailOnceEncoder(DocumentEncoder):
        def encode(self, batches):
            yield from super().encode(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise InterruptedError("failed on purpose")

    write_token_files(
        documents(spark, [(id, "a") for id in range(20)]),
        make_encoder(kind=FailOnceEncoder),
        str(tmp_path),
        2,
    )
    assert len(list(tmp_path.glob("*.tokens"))) == 4
    assert len(json.loads((tmp_path / "manifest.json").read_text())["shards"]) == 2
    assert_rows(
        read_token_files(spark, str(tmp_path)).drop("ids"),
        [(id, 2 * id, 2) for id in range(20)],
    )


def test_empty_input_writes_empty_corpus(spark, tmp_path):
    write_token_files(documents(spark, []), make_encoder(), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
