import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aidlens.llm import tokenizing
from aidlens.llm.queries import TOKENIZER
from aidlens.llm.tokenizing import DocumentEncoder, resolve_tokenizer_path

FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000'.é漢🙂7\x00",
    "the",
    "'s",
    "ll",
    "—",
    "<|endoftext|>",
]


def encode_all(encoder, batches):
    record_batches = [
        pa.record_batch(
            {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
        )
        for texts in batches
    ]
    return [
        ids[start:end].tolist()
        for _, ids, offsets in encoder.encode(record_batches)
        for start, end in zip(offsets, offsets[1:])
    ]


@pytest.mark.parametrize("remembered_bytes", [2000, 2**25])
def test_word_cache_matches_full_text_tokenization(
    tokenize, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", remembered_bytes)
    monkeypatch.setattr(tokenizing, "_PORTION_BYTES", 500)
    monkeypatch.setattr(tokenizing, "_CALL_BYTES", 100)
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(5000)]
    batches = [[""], texts, [], ["", ""], texts[:3], texts[:3]]
    encoded = encode_all(
        DocumentEncoder(resolve_tokenizer_path(TOKENIZER), end_id=9), batches
    )
    assert encoded == [tokenize(text) + [9] for batch in batches for text in batch]


def test_other_tokenizer_types_fall_back_to_full_text_tokenization():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = ["Two  Words\nand more", ""]
    expected = [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [1]
        for text in texts
    ]
    assert encode_all(DocumentEncoder(path, end_id=1), [texts]) == expected


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path(TOKENIZER)
