"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from aidlens.llm.batches import (
    lengths_to_offsets,
    split_batches,
    get_bytes_and_offsets,
    release_memory,
    split_bytes,
)

_PORTION_BYTES = 4 * 2**20
_CALL_BYTES = 2**16
_REMEMBERED_BYTES = 32 * 2**20

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


class EncodedBatch(NamedTuple):
    """The concatenated token ids of a batch of documents, with the offsets that delimit each document."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class DocumentEncoder:
    """Encodes whole texts without adding special tokens, then appends ``end_id`` to each.

    The file at ``path`` is read once and serialized with the tasks, so executors do not need access to it.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        vocabulary = Tokenizer.from_str(self._definition).get_vocab()
        self.largest_id = max(end_id, *vocabulary.values())
        self._token_bytes = _token_bytes(json.loads(self._definition), vocabulary)

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode a task's batches of ``doc_id`` and non-null ``text``, preserving order."""
        yield from self._encode_portions(batches)
        release_memory()

    def _encode_portions(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[EncodedBatch]:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache = (
            None
            if self._token_bytes is None
            else _WordTokenCache(tokenizer, self._token_bytes)
        )
        for batch in split_batches(batches, _PORTION_BYTES):
            ids, offsets = (
                cache.encode(batch["text"])
                if cache
                else _encode(tokenizer, batch["text"])
            )
            release_memory()
            yield EncodedBatch(
                batch["doc_id"],
                np.insert(ids, offsets[1:], self.end_id),
                offsets + np.arange(len(offsets)),
            )


class _WordTokenCache:
    """Caches token ids per distinct word, producing the same ids as tokenizing whole texts.

    A byte-level tokenizer always starts a new token at the space or line feed before a word, and
    tokenizes each side of that boundary independently. Texts can therefore be split and joined there.
    """

    def __init__(self, tokenizer: Tokenizer, token_byte_lengths: np.ndarray):
        self._tokenizer = tokenizer
        self._token_bytes = token_byte_lengths
        # Added tokens are extracted first and, unlike words, do not include the preceding space.
        added_lead_bytes = [
            token.content.encode()[0]
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._begins_word = ~np.isin(
            np.arange(256), [*_WHITESPACE_LEAD_BYTES, *added_lead_bytes]
        )
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        split_mask = self._safe_cuts(data, text_offsets)
        split_mask[text_offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        num_cached = len(self._words)
        # Dictionary encoding orders values by first occurrence, so cached words keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._words, split_bytes(data, word_offsets)]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(self._words[num_cached:])]
        )
        ids, id_offsets = get_bytes_and_offsets(
            self._ids.take(dict_encoded.indices[num_cached:])
        )
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newest entries, since frequent words tend to appear first.
            self._words, self._ids = (
                self._words[: num_cached // 2],
                self._ids[: num_cached // 2],
            )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Concatenate words where safe to reduce tokenizer calls, then split the ids per word by byte length."""
        data, offsets = get_bytes_and_offsets(words)
        split_mask = ~self._safe_cuts(data, offsets)[offsets] | (
            np.diff(offsets // _CALL_BYTES, prepend=-1) > 0
        )
        ids, _ = _encode(
            self._tokenizer,
            split_bytes(data, offsets[split_mask]).cast(pa.large_string()),
        )
        return split_bytes(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask over ``data`` and its end, true at each space or line feed before a word in the same text."""
        split_mask = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        split_mask[spaces] = self._begins_word[data[spaces + 1]]
        split_mask[offsets - 1] = False
        return split_mask


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    # Disable tokenizer parallelism by default, since Spark allocates one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts.to_pylist()
    ]
    return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
        [len(sequence) for sequence in ids]
    )


def _token_bytes(config: dict, vocabulary: dict[str, int]) -> np.ndarray | None:
    """Return each token's byte length indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tok = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_byte_level = (
        (
            pre_tok.get("type"),
            pre_tok.get("add_prefix_space"),
            pre_tok.get("use_regex", True),
            model.get("type"),
        )
        == ("ByteLevel", False, True, "BPE")
        and not config["normalizer"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            character.isspace()
            for token in added_tokens
            for character in token["content"]
        )
        and vocabulary.keys() >= set(ByteLevel.alphabet())
    )
    if not is_plain_byte_level:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    lengths[[token["id"] for token in added_tokens]] = [
        len(token["content"].encode()) for token in added_tokens
    ]
    return lengths
