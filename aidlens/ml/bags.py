"""Build a bag of words for each document as arrays, without shuffling one row per (document, term) pair.

Documents are grouped into blocks, and only each block's distinct terms are joined to the vocabulary. Even
the most frequent term contributes just one row per block, which also avoids skew in the join.
"""

import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, expr
from pyspark.sql.types import StructType

from aidlens.operators.joins import fits_broadcast
from aidlens.operators.partitioning import task_count, with_row_key

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ENTRIES_TYPE = "array<struct<feature: long, value: double>>"

# Floating-point sums vary slightly with row order; rounding gives identical texts identical weights.
WEIGHT_SCALE = 2**30

# Target number of terms per block. A document's other columns count as a fixed overhead of a few terms.
_BLOCK_TERMS = 2**19
_ROW_TERMS = 8
_MIN_TERMS_PER_TASK = 2**16
_SMALL_BATCH_BYTES = 16 * 2**20


class Bags(NamedTuple):
    """Sparse term counts in COO format: ``documents`` is the row count and ``owner`` each term's document index."""

    documents: int
    owner: np.ndarray
    feature: np.ndarray
    term_count: np.ndarray

    def lists(self, values: np.ndarray | pa.Array) -> pa.ListArray:
        """Group per-term values into one array per document."""
        return pa.ListArray.from_arrays(
            np.searchsorted(self.owner, np.arange(self.documents + 1)), values
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, values, self.documents).astype(float)

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """Return TF-IDF weights, L2-normalized per document."""
        tfidf = self.term_count * idf
        return tfidf / np.sqrt(self.sums(tfidf * tfidf))[self.owner]

    def entries(self, weights: np.ndarray) -> pa.ListArray:
        values = np.rint(weights * WEIGHT_SCALE) / WEIGHT_SCALE
        return self.lists(
            pa.StructArray.from_arrays([self.feature, values], ["feature", "value"])
        )


def map_bags(
    documents: DataFrame,
    passthrough_cols: Sequence[str],
    features: Column,
    vocabulary: DataFrame,
    compute_columns: Callable[[Bags, pa.Table], list],
    schema: str,
) -> DataFrame:
    """Return each document's ``passthrough_cols`` plus the computed columns declared in ``schema``.

    ``features`` is the array of a document's hashed terms; those missing from the vocabulary's ``feature``
    column are ignored. ``compute_columns`` receives a block's bags and the matching vocabulary row for each term.
    """
    keyed_df = with_row_key(
        documents.select(*passthrough_cols, features.alias("_features")), "_row"
    )
    num_docs, total_terms = keyed_df.selectExpr(
        "count(*)", f"coalesce(sum(size(_features) + {_ROW_TERMS}), 1)"
    ).first()
    blocks = keyed_df.select(
        *passthrough_cols,
        "_features",
        expr(f"_row div {_BLOCK_TERMS * num_docs // total_terms + 1} as _block"),
    )
    block_terms = blocks.select(
        col("_block").alias("_asking"), explode("_features").alias("feature")
    ).distinct()
    # Broadcast the terms of a small batch so the vocabulary is neither shuffled nor broadcast.
    is_small = fits_broadcast(keyed_df.select("_features"), _SMALL_BATCH_BYTES)
    matched_terms = vocabulary.join(
        block_terms.hint("broadcast" if is_small else "merge"), "feature"
    )
    output_schema = StructType(
        [*keyed_df.select(*passthrough_cols).schema, *StructType.fromDDL(schema)]
    )

    def process_block(block: pa.Table, terms: pa.Table) -> pa.Table:
        bags, vocab_rows = _build_bags(
            block["_features"].combine_chunks(),
            terms.drop_columns("_asking").sort_by("feature"),
        )
        return pa.table(
            [
                *block.select(passthrough_cols).columns,
                *compute_columns(bags, vocab_rows),
            ],
            output_schema.names,
        )

    num_partitions = min(
        task_count(documents.sparkSession), total_terms // _MIN_TERMS_PER_TASK + 2
    )
    by_block = blocks.repartition(num_partitions, "_block").groupBy("_block")
    return by_block.cogroup(
        matched_terms.repartition(num_partitions, "_asking").groupBy("_asking")
    ).applyInArrow(process_block, output_schema)


def tfidf_entries(
    features: Column, term_counts: Column, doc_counts: Column, documents: int
) -> Column:
    """Compute TF-IDF entries from arrays of terms, counts and document frequencies; ``documents`` is the corpus size."""

    @arrow_udf(ENTRIES_TYPE)
    def compute_tfidf(
        feature: pa.Array, term_count: pa.Array, doc_count: pa.Array
    ) -> pa.Array:
        doc_indices = np.repeat(np.arange(len(feature)), feature.value_lengths())
        doc_freq = doc_count.flatten().to_numpy()
        arrays = (
            doc_indices,
            feature.flatten().to_numpy(),
            term_count.flatten().to_numpy(),
        )
        in_vocab = doc_freq > 0
        bags = Bags(len(feature), *(array[in_vocab] for array in arrays))
        return bags.entries(
            bags.weights(np.log((1 + documents) / (1 + doc_freq[in_vocab])) + 1)
        )

    return compute_tfidf(features, term_counts, doc_counts)


def _build_bags(features: pa.ListArray, vocabulary: pa.Table) -> tuple[Bags, pa.Table]:
    vocab_indices = (
        pc.index_in(features.flatten(), vocabulary["feature"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    doc_indices = np.repeat(
        np.arange(len(features)), features.value_lengths().fill_null(0)
    )
    packed_keys, counts = np.unique(
        (doc_indices << 32 | vocab_indices)[vocab_indices >= 0], return_counts=True
    )
    vocab_rows = vocabulary.take(packed_keys & (2**32 - 1))
    return (
        Bags(
            len(features), packed_keys >> 32, vocab_rows["feature"].to_numpy(), counts
        ),
        vocab_rows,
    )
