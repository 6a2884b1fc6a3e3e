"""Read and write a tokenized corpus as binary files that a trainer can memory-map.

A corpus directory holds shards in ascending ``doc_id`` order and a manifest listing them. Shard layout::

    concatenated token ids | document offsets | document ids | footer

Token ids are little-endian and 16 bits wide if the vocabulary allows, otherwise 32. Offsets and
document ids are Elias-Fano encoded, which takes about 2 bytes per document versus 16 for 64-bit arrays.

Each task attempt writes its own file and the manifest is committed last, so a lost executor or a
cancelled job can leave orphan files but never a corrupt corpus. Executors access the directory through
PyArrow, which supports shared filesystems, HDFS and the common object stores.
"""

import json
import struct
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from aidlens.llm.batches import lengths_to_offsets, split_bytes
from aidlens.llm.corpus import row_key, select_texts
from aidlens.llm.elias_fano import EliasFano
from aidlens.llm.tokenizing import DocumentEncoder, EncodedBatch
from aidlens.sources.files import SharedPath
from aidlens.sources.inputs import create_small_dataframe

_MANIFEST = "manifest.json"
_MAGIC = b"TOKENEF1"
# Fields: position of the offsets, position of the document ids, minimum document id, bytes per token id, magic.
_FOOTER = "<QQqB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_DOCUMENTS_PER_READ = 4096
_TOKENS_PER_READ = 2**21


class TokenShard:
    """Random access to a shard's documents by zero-based position. Only the shard's index is held in memory."""

    def __init__(self, file: pa.NativeFile):
        footer_pos = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, footer_pos) if footer_pos >= 0 else b""
        if not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token shard")
        offsets_pos, doc_ids_pos, self._first_doc_id, id_bytes, _ = struct.unpack(
            _FOOTER, footer
        )
        self._file = file
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._boundaries = EliasFano.from_bytes(
            file.read_at(doc_ids_pos - offsets_pos, offsets_pos)
        )
        self._doc_ids = EliasFano.from_bytes(
            file.read_at(footer_pos - doc_ids_pos, doc_ids_pos)
        )

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens(*self.offsets([index, index + 1]))

    def offsets(self, indices: np.ndarray) -> np.ndarray:
        """Return the token offset of each given document within the shard."""
        return self._boundaries.select(indices).astype(np.int64)

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        """Return the given documents' ids. Null ids sort first in a shard and are omitted from its id list."""
        id_indices = np.asarray(indices) - (len(self) - self._doc_ids.count)
        relative_ids = np.zeros(len(id_indices), np.int64)
        relative_ids[id_indices >= 0] = self._doc_ids.select(
            id_indices[id_indices >= 0]
        ).view(np.int64)
        return pa.array(relative_ids + self._first_doc_id, mask=id_indices < 0)

    def tokens(self, start: int, end: int) -> np.ndarray:
        width = self._id_type.itemsize
        return np.frombuffer(
            self._file.read_at((end - start) * width, start * width), self._id_type
        )


def write_token_files(
    documents: DataFrame, encoder: DocumentEncoder, path: str, shards: int | None = None
) -> None:
    """Tokenize the documents into a new corpus at ``path``, in ``shards`` files or one per shuffle partition.

    A null or empty text is stored as just the end token. Null ids sort first, and rows with duplicate
    ids are all stored, ordered by text hash. An empty input produces a corpus with no shards.
    """
    spark = documents.sparkSession
    manifest = SharedPath(spark, f"{path}/{_MANIFEST}")
    corpus_uri = SharedPath(spark, path).uri()
    if manifest.exists():
        raise FileExistsError(f"{path} already holds a corpus")
    token_dtype = np.dtype("<u2" if encoder.largest_id < 2**16 else "<u4")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        name = f"shard-{TaskContext.get().partitionId():08d}-{uuid4().hex}.tokens"
        file_system, directory = _resolve_filesystem(corpus_uri)
        file_system.create_dir(directory)
        with file_system.open_output_stream(f"{directory}/{name}") as file:
            counts = _write_shard(
                file, encoder.encode(chain([first_batch], batches)), token_dtype
            )
        yield pa.RecordBatch.from_pylist([{"name": name, **counts}])

    keyed = select_texts(documents).select("*", row_key())
    keys = ("doc_id", "row_key")
    sharded = (
        keyed.repartitionByRange(shards, *keys)
        if shards
        else keyed.repartitionByRange(*keys)
    )
    stats = sharded.sortWithinPartitions(*keys).mapInArrow(
        write_partition, "name string, documents long, tokens long"
    )
    entries = [shard.asDict() for shard in sorted(stats.collect())]
    manifest.create_text(
        json.dumps({"end_id": encoder.end_id, "shards": entries}),
        f"{uuid4().hex}.draft",
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    Token ids are returned as little-endian unsigned 32-bit integers, regardless of their stored width.
    """
    entries = json.loads(SharedPath(spark, f"{path}/{_MANIFEST}").read_text())["shards"]
    corpus_uri = SharedPath(spark, path).uri()
    starts = lengths_to_offsets([shard["tokens"] for shard in entries])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, directory = _resolve_filesystem(corpus_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{directory}/{shard['name']}") as file:
                yield from _read_shard(TokenShard(file), shard["start"])

    shards = create_small_dataframe(
        spark,
        zip([shard["name"] for shard in entries], starts),
        "name string, start long",
    )
    return shards.repartition(len(entries) or 1).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    file: pa.NativeFile, batches: Iterator[EncodedBatch], token_dtype: np.dtype
) -> dict[str, int]:
    lengths, non_null_doc_ids = [], []
    for doc_ids, token_ids, offsets in batches:
        file.write(token_ids.astype(token_dtype).tobytes())
        lengths.append(np.diff(offsets))
        non_null_doc_ids.append(doc_ids.drop_null().to_numpy())
    offsets = lengths_to_offsets(np.concatenate(lengths))
    doc_ids = np.concatenate(non_null_doc_ids)
    first_doc_id = doc_ids[0] if len(doc_ids) else 0
    offsets_pos = file.tell()
    file.write(EliasFano.encode(offsets).to_bytes())
    doc_ids_pos = file.tell()
    file.write(EliasFano.encode((doc_ids - first_doc_id).view(np.uint64)).to_bytes())
    file.write(
        struct.pack(
            _FOOTER,
            offsets_pos,
            doc_ids_pos,
            first_doc_id,
            token_dtype.itemsize,
            _MAGIC,
        )
    )
    return {"documents": len(offsets) - 1, "tokens": int(offsets[-1])}


def _read_shard(shard: TokenShard, shard_offset: int) -> Iterator[pa.RecordBatch]:
    start = 0
    while start < len(shard):
        offsets = shard.offsets(
            np.arange(start, min(start + _DOCUMENTS_PER_READ, len(shard)) + 1)
        )
        offsets = offsets[: np.searchsorted(offsets, offsets[0] + _TOKENS_PER_READ) + 1]
        token_ids = shard.tokens(offsets[0], offsets[-1]).astype("<u4")
        end = start + len(offsets) - 1
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids(np.arange(start, end)),
                "start": shard_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": split_bytes(token_ids, offsets - offsets[0]).cast(pa.binary()),
            }
        )
        start = end


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for a URI, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return FileSystem.from_uri(
        f"s3:{uri.removeprefix('s3a:')}" if uri.startswith("s3a:") else uri
    )
