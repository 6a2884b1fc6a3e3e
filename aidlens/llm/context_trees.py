"""A byte-level language model based on context-tree weighting (CTW).

Each byte is predicted bit by bit. A tree node represents the last ``d`` bytes together with the bits
of the current byte seen so far, and counts the zeros and ones that followed. Its weighted probability is
the mean of its own Krichevsky-Trofimov (KT) probability and the product of its children's weighted
probabilities, so the root mixes all depths. A prediction mixes the nodes on its path by their posterior weights.

The model is a table of n-gram counts. Each ``gram`` is a byte and the ``depth`` bytes before it, encoded as a
little-endian integer. Subtrees rooted at two-byte contexts are independent, so their weights are computed
on executors. Only the two levels above them, at most 257 * 255 nodes, are collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from aidlens.llm.batches import split_batches
from aidlens.operators.partitioning import core_count
from aidlens.workspace import materialize

# Sentinel bytes that never occur in UTF-8: start-of-text padding and the end-of-text marker.
_BEFORE, _END = b"\xfe", b"\xff"
_SUBTREE_DEPTH = 2
_MAX_DEPTH = 6
_PORTION_BYTES = 2 * 2**20
_GRAMS_PER_GROUP = 100_000


class _Level(NamedTuple):
    """The nodes at one depth, sorted ascending. A node id encodes its context bytes, a 1 bit, then the bits so far."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_weight: np.ndarray

    def above(self) -> "_Level":
        return _build_weighted_level(
            _parents(self.nodes), self.zeros, self.ones, self.log_weighted
        )


@dataclass(frozen=True)
class ContextTreeModel:
    """A fitted model: the training n-gram ``counts``, the number of subtree ``groups``, and the ``top`` two levels.

    Counts are not updated during scoring, so each text is scored independently.
    """

    depth: int
    counts: DataFrame
    groups: int
    top: tuple[_Level, _Level]

    @classmethod
    def fit(cls, texts: DataFrame, depth: int) -> "ContextTreeModel":
        """Fit on every byte of the non-null ``text`` column. A subtree holds at most ``256 ** (depth - 1)`` n-grams."""
        if not _SUBTREE_DEPTH <= depth <= _MAX_DEPTH:
            raise ValueError(
                f"The depth must be from {_SUBTREE_DEPTH} to {_MAX_DEPTH} bytes, not {depth}"
            )

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, _PORTION_BYTES):
                grams, frequencies = np.unique(
                    extract_byte_ngrams(batch["text"], depth), return_counts=True
                )
                yield pa.record_batch({"gram": grams, "n": frequencies})

        def compute_subtree_roots(counts: pa.Table) -> pa.Table:
            roots = [_subtree_levels(counts, depth, bit)[-1] for bit in range(8)]
            nodes, zeros, ones, log_weighted, _ = map(np.concatenate, zip(*roots))
            return pa.table(
                {
                    "parent": _parents(nodes),
                    "zeros": zeros,
                    "ones": ones,
                    "below": log_weighted,
                }
            )

        counts = materialize(
            texts.mapInArrow(count_ngrams, "gram long, n long")
            .groupBy("gram")
            .agg(F.sum("n").alias("n"))
        )
        num_groups = max(
            core_count(texts.sparkSession), math.ceil(counts.count() / _GRAMS_PER_GROUP)
        )
        grouped = counts.withColumn("group", _subtree_group(depth, num_groups)).groupBy(
            "group"
        )
        roots = grouped.applyInArrow(
            compute_subtree_roots,
            "parent long, zeros double, ones double, below double",
        )
        sums = roots.groupBy("parent").sum("zeros", "ones", "below").toArrow()
        depth_one_level = _build_weighted_level(
            *(column.to_numpy() for column in sums.columns)
        )
        return cls(
            depth, counts, num_groups, (depth_one_level, depth_one_level.above())
        )

    def predict(self, grams: DataFrame) -> DataFrame:
        """Return the ``log10`` probability of the last byte of each distinct ``gram``, even if unseen in training."""
        depth, top = self.depth, self.top

        def predict_group(counts: pa.Table, query_grams: pa.Table) -> pa.Table:
            grams = query_grams["gram"].to_numpy()
            log10 = np.zeros(len(query_grams))
            for bit in range(8):
                log10 += np.log10(
                    _mix_probabilities(
                        [*_subtree_levels(counts, depth, bit), *top],
                        *_leaves(grams, depth, bit),
                    )
                )
            return pa.table({"gram": grams, "log10": log10})

        counts, query_grams = (
            df.withColumn("group", _subtree_group(depth, self.groups)).groupBy("group")
            for df in (self.counts, grams.select("gram").distinct())
        )
        return counts.cogroup(query_grams).applyInArrow(
            predict_group, "gram long, log10 double"
        )


def extract_byte_ngrams(texts: pa.Array, depth: int) -> np.ndarray:
    """Return the n-gram ending at each byte and end-of-text marker, in order, with A-Z lowercased."""
    padded = b"".join(
        _BEFORE * depth + text.lower() + _END
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    windows = np.ndarray(len(padded) - depth, "<i8", padded + bytes(8), strides=1)
    return (windows & (256 ** (depth + 1) - 1))[
        np.frombuffer(padded, np.uint8, offset=depth) != ord(_BEFORE)
    ]


def _subtree_group(depth: int, num_groups: int) -> Column:
    """Hash-partition n-grams into groups, keeping each subtree in a single group."""
    subtree = shiftright("gram", 8 * (depth - _SUBTREE_DEPTH)) % 256**_SUBTREE_DEPTH
    return pmod(xxhash64(subtree), lit(num_groups))


def _leaves(grams: np.ndarray, depth: int, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node and bit value for ``bit`` of each n-gram's last byte (0 is the most significant)."""
    byte, context = np.divmod(grams, 256**depth)
    return context << 8 | (256 | byte) >> (8 - bit), byte >> (7 - bit) & 1


def _parents(nodes: np.ndarray) -> np.ndarray:
    """Return each node's parent by dropping the oldest context byte."""
    return nodes >> 16 << 8 | nodes & 255


def _subtree_levels(counts: pa.Table, depth: int, bit: int) -> list[_Level]:
    """Build the levels from the leaves up to the subtree roots for one bit position."""
    (nodes, bit_values), frequencies = (
        _leaves(counts["gram"].to_numpy(), depth, bit),
        counts["n"].to_numpy(),
    )
    levels = [
        _build_weighted_level(
            nodes, frequencies * (1 - bit_values), frequencies * bit_values
        )
    ]
    for _ in range(depth - _SUBTREE_DEPTH):
        levels.append(levels[-1].above())
    return levels


def _build_weighted_level(
    nodes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    child_log_probs: np.ndarray | None = None,
) -> _Level:
    """Build a level by summing each node's counts and, for non-leaves, its children's log weighted probabilities."""
    nodes, inverse = np.unique(nodes, return_inverse=True)
    zeros = np.bincount(inverse, zeros)
    ones = np.bincount(inverse, ones)
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )
    if child_log_probs is None:
        return _Level(nodes, zeros, ones, log_kt, np.ones(len(nodes)))
    log_total = np.logaddexp(log_kt, np.bincount(inverse, child_log_probs))
    return _Level(
        nodes, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
    )


def _mix_probabilities(
    levels: Sequence[_Level], nodes: np.ndarray, bit_values: np.ndarray
) -> np.ndarray:
    """Return the probability of each bit value, mixing estimates from leaf to root. Unseen nodes predict 0.5."""
    probabilities = np.full(len(nodes), 0.5)
    for level in levels:
        indices = np.searchsorted(level.nodes, nodes)
        seen = np.append(level.nodes, -1)[indices] == nodes
        zeros = level.zeros[indices[seen]]
        ones = level.ones[indices[seen]]
        weight = level.own_weight[indices[seen]]
        kt_estimate = (np.where(bit_values[seen], ones, zeros) + 0.5) / (
            zeros + ones + 1
        )
        probabilities[seen] = weight * kt_estimate + (1 - weight) * probabilities[seen]
        nodes = _parents(nodes)
    return probabilities


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct.tolist()), float)[inverse]
