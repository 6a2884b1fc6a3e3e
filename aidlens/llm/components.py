"""Connected components by iterative local contraction.

Each task runs union-find on its partition of the graph. Nodes that appear in several partitions link
their local roots, producing a smaller graph for the next iteration. Roots are chosen in pseudo-random
order, so even a long chain shrinks by a constant factor per iteration.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, collect_set, explode

from aidlens.operators.joins import skew_aware_join
from aidlens.workspace import materialize

# Multiplying by an odd number permutes the 64-bit integers.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def connected_components(links: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` in the ``left``-``right`` edge list with its ``component``, identified by a member node.

    Self-loops are ignored. No task holds much more than ``links_per_task`` edges,
    regardless of skew in node degree.
    """
    links = materialize(
        links.select("left", "right").filter("left != right").distinct()
    )
    contractions = []
    while link_count := links.count():
        symmetric_links = links.union(links.select("right", "left"))
        partitioned = symmetric_links.repartitionByRange(
            math.ceil(2 * link_count / links_per_task), "left", "right"
        )
        local_roots = partitioned.mapInArrow(_find_local_roots, "node long, root long")
        # A node has at most one root per task.
        roots = materialize(
            local_roots.groupBy("node").agg(collect_set("root").alias("roots"))
        )
        contractions.append(roots.select("node", array_min("roots").alias("component")))
        root_links = roots.select(
            array_min("roots").alias("left"), explode("roots").alias("right")
        )
        links = materialize(root_links.filter("left != right").distinct())

    labels = contractions.pop() if contractions else links.toDF("node", "component")
    for contraction in reversed(contractions):
        merged = skew_aware_join(
            contraction, labels.toDF("component", "merged"), ["component"], "left"
        )
        labels = materialize(
            merged.select("node", coalesce("merged", "component").alias("component"))
        )
    return labels


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each linked pair of indices in place. ``roots`` maps every index to the smallest in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if links := [np.column_stack([batch["left"], batch["right"]]) for batch in batches]:
        endpoints = np.concatenate(links).ravel()
        _, first_indices, inverse = np.unique(
            endpoints.view(np.uint64) * _HASH_MULTIPLIER,
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        roots = np.arange(len(first_indices))
        union_sets(roots, inverse[0::2], inverse[1::2])
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
