"""Exact top-k maximum inner product search over integer vectors.

Candidates are scanned in descending norm order, and a query stops early once the product of the norms
falls below its k-th score. Both sides are rotated by the candidates' singular vectors, which concentrates
most of an inner product in the leading (head) components. That partial sum plus the product of the tail
norms is a Cauchy-Schwarz upper bound on the score; only pairs that it cannot prune are scored exactly.

Queries and candidates are cogrouped in blocks. The block with the largest candidate norms is searched
first, giving each query a score threshold that is used to prune the remaining blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    lit,
    sqrt,
    transform,
    when,
)

from aidlens.operators.joins import broadcast_if_small
from aidlens.operators.partitioning import top_n_per_group, with_global_row_number
from aidlens.workspace import materialize

_CANDIDATES_PER_STEP = 128
_COMPONENTS_PER_STEP = 2**20
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# Upper bounds are padded by this fraction of the norm product, which far exceeds their floating-point error.
_BOUND_TOLERANCE = 1e-9


class _Vectors(NamedTuple):
    ids: np.ndarray
    components: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    tail_lengths: np.ndarray


def quantize(embedding: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it to a long. Return null if any is null or non-finite."""
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class InnerProductSearch:
    """Finds the top ``k`` candidates for each query. Both inputs have a ``vec_id`` and an integer ``vector``.

    Partial sums use enough leading components to capture ``head_energy`` of the candidates' squared norm.
    That setting and the two block sizes only affect performance.
    """

    k: int = 5
    head_energy: float = 0.85
    queries_per_block: int = 4096
    candidates_per_block: int = 16_384

    def search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, breaking ties by smallest ``vec_id``.

        A query never matches its own id, and gets all candidates if there are fewer than ``k``. Rows with
        a null id, vector or component are dropped; duplicate rows are kept. Vectors of different dimensions
        are zero-padded, and scores that overflow 64 bits are clamped to the long range.
        """
        candidates = _assign_blocks_by_norm(
            candidates, self.candidates_per_block
        ).withColumnRenamed("block", "candidate_block")
        queries = _assign_blocks_by_norm(
            queries, self.queries_per_block
        ).withColumnRenamed("block", "query_block")
        rotation, head_dim = self._rotation(candidates)

        initial_probes = queries.withColumns(
            {"candidate_block": lit(0).cast("long"), "to_beat": lit(_LOWEST)}
        )
        matches = materialize(
            self._search_blocks(initial_probes, candidates, rotation, head_dim)
        )
        thresholds = matches.groupBy("position").agg(
            when(count("*") == self.k, F.min("score")).alias("to_beat")
        )
        block_norms = materialize(
            candidates.groupBy("candidate_block").agg(F.max("length").alias("longest"))
        )
        if (last_block := block_norms.count() - 1) > 0:
            probes = (
                queries.join(thresholds, "position", "left")
                .withColumn("to_beat", coalesce("to_beat", lit(_LOWEST)))
                .withColumn(
                    "candidate_block", expr(f"explode(sequence(1L, {last_block}L))")
                )
                .join(broadcast_if_small(block_norms), "candidate_block")
                .filter(
                    col("length") * col("longest") * (1 + _BOUND_TOLERANCE)
                    >= col("to_beat")
                )
            )
            matches = matches.union(
                self._search_blocks(probes, candidates, rotation, head_dim)
            )
        top_k = top_n_per_group(
            matches, "position", [desc("score"), "vec_id"], self.k, "rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _rotation(self, candidates: DataFrame) -> tuple[np.ndarray, int]:
        """Return the right singular vectors, computed from the d-by-d Gram matrix, and the head dimension."""
        size = candidates.agg(F.max(F.size("vector"))).first()[0] or 1

        def compute_partial_gram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((size, size))
            for batch in batches:
                rows = _to_matrix(batch["vector"], size).astype(float)
                gram += rows.T @ rows
            cells = np.flatnonzero(gram)
            yield pa.record_batch({"cell": cells, "product": gram.flat[cells]})

        partial_grams = candidates.select("vector").mapInArrow(
            compute_partial_gram, "cell long, product double"
        )
        cells, sums = partial_grams.groupBy("cell").sum("product").toArrow().columns
        gram = np.zeros((size, size))
        gram.flat[cells.to_numpy()] = sums.to_numpy()
        rotation, energies, _ = np.linalg.svd(gram)
        return (
            rotation,
            int(np.searchsorted(energies.cumsum(), self.head_energy * energies.sum()))
            + 1,
        )

    def _search_blocks(
        self,
        probes: DataFrame,
        candidates: DataFrame,
        rotation: np.ndarray,
        head_dim: int,
    ) -> DataFrame:
        """Return each query's top k per probed block. A block is replicated only to query blocks that probe it."""
        k = self.k
        keys = ("query_block", "candidate_block")
        replicated = candidates.join(
            broadcast_if_small(materialize(probes.select(*keys).distinct())),
            "candidate_block",
        )

        def search_block_pair(queries: pa.Table, block: pa.Table) -> pa.Table:
            block = block.sort_by([("length", "descending")])
            rows, vec_ids, scores = _find_top_k(
                k,
                _rotate_vectors(queries, rotation, head_dim),
                queries["to_beat"].to_numpy(),
                _rotate_vectors(block, rotation, head_dim),
            )
            matched_queries = queries.select(["position", "vec_id"]).take(rows)
            return pa.table(
                [*matched_queries.columns, vec_ids, scores],
                ["position", "query_id", "vec_id", "score"],
            )

        cogrouped = probes.groupBy(*keys).cogroup(replicated.groupBy(*keys))
        return cogrouped.applyInArrow(
            search_block_pair, "position long, query_id long, vec_id long, score long"
        )


def _find_top_k(
    k: int, queries: _Vectors, to_beat: np.ndarray, candidates: _Vectors
) -> np.ndarray:
    """Return each query's top-k matches as an array with three rows: query index, candidate id and score."""
    top_k = np.empty((3, 0), np.int64)
    to_beat = to_beat.copy()
    for start in range(0, len(candidates.ids), _CANDIDATES_PER_STEP):
        chunk = slice(start, start + _CANDIDATES_PER_STEP)
        norm_bounds = queries.lengths * candidates.lengths[start]
        thresholds = np.where(
            to_beat > _LOWEST, to_beat - _BOUND_TOLERANCE * norm_bounds, -np.inf
        )
        if not len(active := np.flatnonzero(norm_bounds >= thresholds)):
            break
        upper_bounds = queries.heads[active] @ candidates.heads[chunk].T
        upper_bounds += np.outer(
            queries.tail_lengths[active], candidates.tail_lengths[chunk]
        )
        rows, columns = np.nonzero(upper_bounds >= thresholds[active, None])
        rows, columns = active[rows], start + columns
        scores = _exact_scores(queries, rows, candidates, columns)
        is_eligible = (scores >= to_beat[rows]) & (
            queries.ids[rows] != candidates.ids[columns]
        )

        top_k = np.hstack(
            [top_k, np.stack([rows, candidates.ids[columns], scores])[:, is_eligible]]
        )
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        ranks = np.arange(1, top_k.shape[1] + 1) - np.searchsorted(top_k[0], top_k[0])
        to_beat[top_k[0, ranks == k]] = top_k[2, ranks == k]
        top_k = top_k[:, ranks <= k]
    return top_k


def _assign_blocks_by_norm(vectors: DataFrame, block_size: int) -> DataFrame:
    """Drop rows with nulls and add ``length`` (L2 norm), plus ``position`` and ``block`` by descending norm."""
    rows = vectors.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    valid_rows = materialize(rows.withColumn("length", norm)).dropna()
    numbered = with_global_row_number(
        valid_rows, [desc("length"), "vec_id"], "position"
    )
    return numbered.withColumn("block", expr(f"position div {block_size}"))


def _to_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``size``. Extra query dimensions would only multiply zeros."""
    vectors = pc.list_slice(vectors, 0, size)
    matrix = np.zeros((len(vectors), size), np.int64)
    matrix[np.arange(size) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _rotate_vectors(table: pa.Table, rotation: np.ndarray, head_dim: int) -> _Vectors:
    components = _to_matrix(table["vector"], len(rotation))
    heads, tails = np.hsplit(components.astype(float) @ rotation, [head_dim])
    norms = table["length"].to_numpy()
    return _Vectors(
        table["vec_id"].to_numpy(),
        components,
        norms,
        heads,
        np.linalg.norm(tails, axis=1),
    )


def _exact_scores(
    queries: _Vectors, rows: np.ndarray, candidates: _Vectors, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    chunk_size = max(_COMPONENTS_PER_STEP // queries.components.shape[1], 1)
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.einsum(
            "ij,ij->i",
            queries.components[rows[chunk]],
            candidates.components[columns[chunk]],
        )
    for pair in np.flatnonzero(
        queries.lengths[rows] * candidates.lengths[columns] > _HIGHEST / 2
    ):
        unclamped = queries.components[rows[pair]].astype(
            object
        ) @ candidates.components[columns[pair]].astype(object)
        scores[pair] = min(max(unclamped, _LOWEST), _HIGHEST)
    return scores
