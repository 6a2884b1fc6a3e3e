"""Score documents by their likelihood under a language model trained on the corpus.

The model grows with the training data, so it is kept as a DataFrame and never broadcast. To avoid
shuffling every token, documents are hash-partitioned into blocks. Each block's distinct words and n-grams
are joined to the model, and the results are cogrouped with the block for scoring.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod

from aidlens.llm.batches import lengths_to_offsets, split_batches, sum_segments
from aidlens.llm.context_trees import ContextTreeModel, extract_byte_ngrams
from aidlens.llm.corpus import row_key, select_texts
from aidlens.operators.partitioning import core_count, repartition_small_input
from aidlens.workspace import materialize

_PORTION_BYTES = 2 * 2**20
_WORD_COUNT_BATCH_BYTES = 16 * 2**20
_SCORE_SUMS_SCHEMA = "doc_id long, n_bytes long, n_words long, known_words long, log_counts double, score double"


@dataclass(frozen=True)
class CorpusModel:
    """A byte-level context-tree weighting model, with a word unigram model as a baseline.

    Both models lowercase A-Z and treat null text as empty. The baseline tokenizes on ASCII whitespace
    and adds one end token per text. Duplicate rows are counted each time, and a model trained on an
    empty corpus assigns every bit a probability of 0.5.
    """

    trees: ContextTreeModel
    word_counts: DataFrame
    documents: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, documents: DataFrame, depth: int = 4) -> "CorpusModel":
        """Train on the full text of every document, using contexts of up to ``depth`` bytes."""
        texts = repartition_small_input(select_texts(documents).select("text"))
        num_docs = documents.count()
        partial_counts = texts.mapInArrow(_count_words, "word string, n long").where(
            "word != ''"
        )
        word_counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        )
        num_words, vocab_size = word_counts.agg(F.sum("n"), count("*")).first()
        return cls(
            ContextTreeModel.fit(texts, depth),
            word_counts,
            num_docs,
            (num_words or 0) + num_docs,
            vocab_size + (num_docs > 0),
        )

    def score(self, documents: DataFrame, block_bytes: int = 16 * 2**20) -> DataFrame:
        """Return ``doc_id`` and likelihood scores for every row, including rows with null or duplicate ids.

        ``score`` is the log10 probability of the text's bytes plus an end marker, and ``bits_per_byte`` is
        their average code length. ``base_score`` is the baseline's log10 probability with add-0.5
        smoothing, over ``n_tokens`` tokens of which ``n_known`` were seen in training.
        Each task processes about ``block_bytes`` of text at a time; larger blocks reduce shuffle volume.
        """
        texts = select_texts(documents)
        depth = self.trees.depth
        total_bytes = (
            texts.agg(F.sum(octet_length("text") + lit(16).cast("long"))).first()[0]
            or 0
        )
        num_blocks = max(
            core_count(documents.sparkSession), math.ceil(total_bytes / block_bytes)
        )
        blocks = texts.withColumn("block", pmod(row_key(), lit(num_blocks))).groupBy(
            "block"
        )

        words = blocks.applyInArrow(_distinct_words, "block long, word string")
        ngrams = materialize(
            blocks.applyInArrow(
                lambda block: _distinct_ngrams(block, depth), "block long, gram long"
            )
        )
        # Each word or n-gram appears at most once per block, so even the most frequent keys do not skew the joins.
        lookups = words.join(self.word_counts.hint("merge"), "word").unionByName(
            ngrams.join(self.trees.predict(ngrams).hint("merge"), "gram"),
            allowMissingColumns=True,
        )
        sums = blocks.cogroup(lookups.groupBy("block")).applyInArrow(
            lambda block, lookups: _score_block(block, lookups, depth),
            _SCORE_SUMS_SCHEMA,
        )
        log_normalizer = math.log10(self.tokens + 0.5 * (self.distinct_tokens + 1))
        num_tokens = col("n_words") + 1
        return sums.select(
            "doc_id",
            num_tokens.alias("n_tokens"),
            (col("known_words") + int(self.documents > 0)).alias("n_known"),
            (
                col("log_counts")
                + math.log10(self.documents + 0.5)
                - num_tokens * log_normalizer
            ).alias("base_score"),
            "score",
            (col("score") * -math.log2(10) / (col("n_bytes") + 1)).alias(
                "bits_per_byte"
            ),
        )


def _words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words. Leading or trailing whitespace yields an empty string."""
    return pc.ascii_split_whitespace(pc.ascii_lower(texts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _WORD_COUNT_BATCH_BYTES):
        yield pa.record_batch(
            _words(batch["text"]).flatten().value_counts().flatten(), ["word", "n"]
        )


def _distinct_words(block: pa.Table) -> pa.Table:
    words = pc.unique(pc.list_flatten(_words(block["text"])))
    return pa.table({"block": pa.repeat(block["block"][0], len(words)), "word": words})


def _distinct_ngrams(block: pa.Table, depth: int) -> pa.Table:
    batch_ngrams = [
        pd.unique(extract_byte_ngrams(batch["text"], depth))
        for batch in split_batches(block.to_batches(), _PORTION_BYTES)
    ]
    ngrams = np.sort(pd.unique(np.concatenate(batch_ngrams)))
    return pa.table(
        {"block": pa.repeat(block["block"][0], len(ngrams)), "gram": ngrams}
    )


def _score_block(block: pa.Table, lookups: pa.Table, depth: int) -> pa.Table:
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
            **_word_sums(block["text"], lookups.select(["word", "n"]).drop_null()),
            "score": _ngram_sums(
                block, lookups.select(["gram", "log10"]).drop_null(), depth
            ),
        }
    )


def _word_sums(texts: pa.ChunkedArray, word_counts: pa.Table) -> dict[str, np.ndarray]:
    tokenized = _words(texts)
    words = pc.list_flatten(tokenized)
    offsets = lengths_to_offsets(pc.list_value_length(tokenized).to_numpy())
    vocab_indices = (
        pc.index_in(words, word_counts["word"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    log_counts = np.log10(np.append(word_counts["n"].to_numpy(), 0) + 0.5)[
        vocab_indices
    ]
    log_counts[~is_nonempty] = 0
    return {
        "n_words": sum_segments(is_nonempty, offsets),
        "known_words": sum_segments(vocab_indices >= 0, offsets),
        "log_counts": sum_segments(log_counts, offsets),
    }


def _ngram_sums(block: pa.Table, predictions: pa.Table, depth: int) -> pa.ChunkedArray:
    ngram_index = pd.Index(predictions["gram"].to_numpy())
    log_probs = predictions["log10"].to_numpy()
    sums = []
    for batch in split_batches(block.to_batches(), _PORTION_BYTES):
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)
        sums.append(
            sum_segments(
                log_probs[
                    ngram_index.get_indexer(extract_byte_ngrams(batch["text"], depth))
                ],
                offsets,
            )
        )
    return pa.chunked_array(sums, pa.float64())
