import math
import random
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from aidlens.llm import queries
from aidlens.llm.scoring import CorpusModel
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    split_on_whitespace,
    read_stored_rows,
)
from tests.support import assert_rows


def extract_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding ``depth`` bytes in reverse order, bit) for each bit of the text."""
    padded = b"\xfe" * depth + ascii_lower(text).encode() + b"\xff"
    for offset in range(depth, len(padded)):
        bits = f"{padded[offset]:08b}"
        yield from (
            (bits[:i], padded[offset - depth : offset][::-1], int(bits[i]))
            for i in range(8)
        )


def weighted_probability(events, depth):
    """Compute the probability of (context, bit) events using the standard context tree weighting (CTW) recursion."""
    kt_estimate = 1.0
    counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= (counts[bit] + 0.5) / (sum(counts) + 1)
        counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if depth == 0:
        return kt_estimate
    return (
        kt_estimate
        + math.prod(
            weighted_probability(child, depth - 1) for child in children.values()
        )
    ) / 2


def reference_unigram_scores(rows):
    tokenized_docs = [
        (doc_id, [*split_on_whitespace(ascii_lower(text)), None])
        for doc_id, text in rows
    ]
    is_held_out = {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id, _ in rows
    }
    counts = Counter(
        token
        for doc_id, doc_tokens in tokenized_docs
        if not is_held_out[doc_id]
        for token in doc_tokens
    )
    total = counts.total()
    for doc_id, doc_tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        yield doc_id, is_held_out[doc_id], len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), total, score


@pytest.mark.parametrize("depth", [2, 4])
def test_scores_equal_ratio_of_weighted_probabilities(spark, depth):
    train_texts = [
        "abracadabra " * 6,
        "Banana bandana",
        "Banana bandana",
        "é 漢",
        "",
        None,
    ]
    test_texts = [*train_texts, "ABRA cadabra nab", "never seen\x00"]
    events_by_prefix = defaultdict(list)
    for prefix, *event in (
        sample for text in train_texts for sample in extract_bit_contexts(text, depth)
    ):
        events_by_prefix[prefix].append(event)

    def score_bit(prefix, *event):
        history = events_by_prefix[prefix]
        return math.log10(
            weighted_probability([*history, event], depth)
            / weighted_probability(history, depth)
        )

    model = CorpusModel.fit(documents(spark, enumerate(train_texts)), depth)
    expected = [
        (
            doc_id,
            sum(score_bit(*sample) for sample in extract_bit_contexts(text, depth)),
        )
        for doc_id, text in enumerate(test_texts)
    ]
    assert_rows(
        model.score(documents(spark, enumerate(test_texts)), block_bytes=20).select(
            "doc_id", "score"
        ),
        expected,
    )


def test_unigram_baseline_matches_brute_force_on_sample_and_edge_case_rows(
    spark, small_dir, tmp_path
):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text") + EDGE_CASE_ROWS
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    scored = queries.lm_scores(spark, str(tmp_path)).toArrow()
    assert_rows(scored.select(range(6)), reference_unigram_scores(rows))
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())


def test_held_out_text_has_far_fewer_bits_per_byte_than_shuffled_text(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    # Synthetic negative examples: copies of the held-out texts with their characters shuffled.
    shuffled = [
        (-doc_id, "".join(random.Random(doc_id).sample(text, len(text))))
        for doc_id, text in rows[150:]
    ]
    scored = (
        CorpusModel.fit(documents(spark, rows[:150]))
        .score(documents(spark, rows[150:] + shuffled))
        .collect()
    )
    assert fmean(row.bits_per_byte for row in scored if row.doc_id > 0) < 3
    assert fmean(row.bits_per_byte for row in scored if row.doc_id < 0) > 6


def test_model_fit_on_empty_corpus_scores_eight_bits_per_byte(spark):
    model = CorpusModel.fit(documents(spark, []))
    assert_rows(
        model.score(documents(spark, [(1, "a b")])),
        [(1, 3, 0, 0.0, -32 * math.log10(2), 8.0)],
    )
    assert model.score(documents(spark, [])).collect() == []
