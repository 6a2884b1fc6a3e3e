"""One random forest per label over sparse features, with all labels' trees trained in the same Spark jobs.

MLlib fits one label at a time and densifies sparse rows, which is infeasible for a full vocabulary. Here,
each level of all trees takes one pass over the nonzero entries (see :mod:`aidlens.ml.splits`); counts for
documents without a feature are derived from the leaf totals. Only the selected split tests are collected
to the driver, so model size depends on the settings rather than the corpus size.

A test on one term splits off few documents, so binary trees over text degenerate into long chains that
would need one pass per level. A node can therefore hold several tests as a multiway split. A document goes
to the child of the first test it passes, or to a final default child if it passes none.

Bootstrap samples and candidate features are drawn by hashing. A label's forest depends on the seed and the
documents, but not on other labels, row order, partitioning or task retries.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    char,
    inline,
    lit,
    transform,
    xxhash64,
)

from aidlens.functions.labels import label_flags
from aidlens.functions.sampling import DEFAULT_SEED, uniform
from aidlens.ml.bags import ENTRIES_TYPE
from aidlens.ml.features import DOC, with_entries
from aidlens.ml.splits import (
    Placing,
    Ranges,
    Search,
    Shards,
    best_tests,
    flat_entries,
    plan_shards,
)
from aidlens.operators.partitioning import task_count
from aidlens.sources.inputs import constant_array, create_small_dataframe
from aidlens.workspace import materialize, release_shuffles, scratch_scope

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A node's test passes if the `feature` value exceeds `cut`. Its `name` encodes the label, tree and path from the root.
_NODE_TYPES = {
    "name": str,
    "feature": np.int64,
    "cut": float,
    "first_child": np.int64,
    "rows": np.int64,
    "positives": np.int64,
    "share": float,
}
_NODE_SCHEMA = "node long, name string, feature long, cut double, first_child long, rows long, positives long, share double"
_ALWAYS_PASS_THRESHOLD = -1.0

# Document frequency at which a feature's odds of being sampled at a node are halved.
_RARE_DOCUMENTS = 20
_POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
)
_WORDS_PER_BATCH = 2**20
_TRAVERSAL_BATCH_SIZE = 2**10

# Releasing shuffle files requires a garbage collection, which only pays off with at least this many entries.
_LARGE_ENTRY_COUNT = 2**22


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    A node needs ``min_split`` sampled rows to split and uses up to ``tests_per_node`` tests; one test gives
    standard binary trees. Each node samples a ``feature_share`` fraction of the common features. Rare features
    are eligible too, but are sampled less often because they seldom give the best split. Each feature has
    ``cuts`` thresholds: one for presence, and the rest spaced geometrically between its minimum and maximum.
    """

    trees: int = 7
    max_depth: int = 2
    tests_per_node: int = 24
    min_split: int = 3
    feature_share: float = 2 / 3
    cuts: int = 3
    seed: int = DEFAULT_SEED

    def chances(self, ranges: Ranges) -> np.ndarray:
        """Return each feature's probability of being sampled at a node."""
        odds = (
            ranges.documents / (ranges.documents + _RARE_DOCUMENTS) * self.feature_share
        )
        return odds / (odds + (1 - self.feature_share))

    def cut_points(self, ranges: Ranges) -> np.ndarray:
        """Return each feature's candidate split thresholds in ascending order."""
        exponents = np.arange(self.cuts) / self.cuts
        return (
            ranges.lowest[:, None]
            * (ranges.highest / ranges.lowest)[:, None] ** exponents
            * (exponents > 0)
        )


@dataclass(frozen=True)
class Forests:
    """Node table for ``labels`` forests of ``trees`` trees each. Roots come first, and siblings are contiguous."""

    nodes: pd.DataFrame
    labels: int
    trees: int

    def estimate(self, documents: DataFrame, entries: DataFrame) -> DataFrame:
        """Add ``_estimates``: for each label, the positive rate of the document's leaf, averaged over the trees."""
        traverse = _make_tree_traverser(self)
        positive_rates = self.nodes.share.to_numpy()
        num_labels = self.labels
        num_trees = self.trees

        @arrow_udf("array<double>")
        def predict_proba(batch: pa.Array) -> pa.Array:
            means = (
                positive_rates[traverse(batch)]
                .reshape(len(batch), num_labels, num_trees)
                .mean(axis=2)
            )
            return pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * num_labels, means.ravel()
            )

        return (
            with_entries(documents, entries)
            .withColumn("_estimates", predict_proba("_entries"))
            .drop("_entries")
        )

    def pruned(self, min_split: int) -> "Forests":
        """Return a pruned copy, equivalent to training with a larger ``min_split``."""
        first_child = self.nodes.first_child.where(self.nodes.rows >= min_split, 0)
        return replace(self, nodes=self.nodes.assign(first_child=first_child))

    def save(self, spark: SparkSession, path: str) -> dict:
        """Write the nodes to Parquet and return the metadata required by :meth:`load`."""
        spark.createDataFrame(
            pa.table(self.nodes.reset_index(names="node")), _NODE_SCHEMA
        ).write.parquet(path)
        return {"labels": self.labels, "trees": self.trees}

    @classmethod
    def load(cls, spark: SparkSession, path: str, labels: int, trees: int) -> "Forests":
        nodes = spark.read.schema(_NODE_SCHEMA).parquet(path).toArrow().sort_by("node")
        return cls(nodes.drop_columns("node").to_pandas(), labels, trees)


def fit_forests(
    documents: DataFrame,
    entries: DataFrame,
    labels: Sequence[str],
    settings: ForestSettings,
) -> Forests:
    """Fit one forest per label, reading the entries once. A label with a single class always predicts that class."""
    spark = documents.sparkSession
    tree_names = _tree_names(labels, settings)
    roots = Forests(
        _new_nodes(pd.DataFrame({"name": tree_names})), len(labels), settings.trees
    )
    if not tree_names:
        return roots
    if "_entries" not in documents.columns:
        documents = documents.repartition(task_count(spark), DOC)
    flags = label_flags("topics", labels).cast("array<byte>").alias("flags")
    train_df = with_bootstrap_counts(
        with_entries(documents, entries), labels, settings
    ).select(DOC, "_entries", "_times", flags)
    with scratch_scope(spark):
        return _grow_trees(roots, materialize(train_df), settings)


def with_bootstrap_counts(
    documents: DataFrame, labels: Sequence[str], settings: ForestSettings
) -> DataFrame:
    """Add ``_times``, the bootstrap counts as one byte per tree. An existing column is reused so fits can share it."""
    if "_times" in documents.columns:
        return documents
    tree_hashes = constant_array(
        _hash_names(documents.sparkSession, _tree_names(labels, settings)).tolist(),
        "long",
    )
    sample_counts = transform(
        tree_hashes, lambda tree_hash: char(bootstrap_count(tree_hash, settings.seed))
    )
    return documents.withColumn("_times", array_join(sample_counts, "").cast("binary"))


def _tree_names(labels: Sequence[str], settings: ForestSettings) -> list[str]:
    return [f"{label}/{tree}" for label in labels for tree in range(settings.trees)]


def _grow_trees(
    roots: Forests, train_df: DataFrame, settings: ForestSettings
) -> Forests:
    forests = _with_leaf_counts(roots, train_df)
    shards = plan_shards(train_df.select(inline("_entries")))
    # A tree with an empty bootstrap sample falls back to the pooled positive rate of the label's other trees.
    totals = forests.nodes.groupby(forests.nodes.index // settings.trees)[
        ["rows", "positives"]
    ].transform("sum")
    positive_rates = forests.nodes.share.where(
        forests.nodes.rows > 0, totals.positives / totals.rows.clip(lower=1)
    )
    forests = replace(forests, nodes=forests.nodes.assign(share=positive_rates))

    for depth in range(settings.max_depth):
        splittable_leaves = forests.nodes.query(
            f"first_child == 0 and 0 < positives < rows and rows >= {settings.min_split}"
        )
        if splittable_leaves.empty:
            break
        if shards.entries >= _LARGE_ENTRY_COUNT:
            release_shuffles(train_df.sparkSession)
        splits = (
            _find_best_splits(
                forests, train_df, splittable_leaves, depth, shards, settings
            )
            .toArrow()
            .to_pandas()
        )
        if not splits.empty:
            forests = _with_leaf_counts(
                _with_children(forests, splits), train_df, len(forests.nodes)
            )
    if shards.entries >= _LARGE_ENTRY_COUNT:
        release_shuffles(train_df.sparkSession)
    return forests


def bootstrap_count(tree_hash: Column, seed: int) -> Column:
    """Return a document's count in the tree's bootstrap sample, drawn from Poisson(1)."""

    def inverse_cdf(draw: Column) -> Column:
        case_expr = F
        for count, cumulative_prob in enumerate(_POISSON_CDF):
            case_expr = case_expr.when(draw < cumulative_prob, count)
        return case_expr.otherwise(len(_POISSON_CDF))

    # Wrap the draw in an array so the hash is evaluated once rather than in every WHEN branch.
    return transform(
        array(uniform(DOC, tree_hash, seed=seed, purpose="bootstrap")), inverse_cdf
    )[0]


def _hash_names(
    spark: SparkSession, names: Sequence[str], *extra_cols: Column
) -> np.ndarray:
    hashed_df = create_small_dataframe(spark, zip(names), "name string").select(
        "name", xxhash64("name", *extra_cols)
    )
    hash_by_name = dict(hashed_df.collect())
    return np.array([hash_by_name[name] for name in names], np.int64)


def _make_leaf_assigner(forests: Forests) -> Placing:
    traverse = _make_tree_traverser(forests)
    num_trees = forests.trees

    def assign_leaves(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sample_counts = np.frombuffer(
            b"".join(batch["_times"].to_pylist()), np.uint8
        ).reshape(len(batch), -1)
        flags = batch["flags"].flatten().fill_null(0).to_numpy().reshape(len(batch), -1)
        return (
            traverse(batch["_entries"]),
            sample_counts,
            np.repeat(flags, num_trees, axis=1),
        )

    return assign_leaves


def _with_leaf_counts(
    forests: Forests, train_df: DataFrame, start_node: int = 0
) -> Forests:
    """Update sample counts for leaves from ``start_node`` onward. Empty leaves keep their initial positive rate."""
    nodes = forests.nodes.copy()
    assign_leaves = _make_leaf_assigner(forests)
    num_nodes = len(forests.nodes)
    if not nodes.first_child.any():
        train_df = train_df.withColumn("_entries", array().cast(ENTRIES_TYPE))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(2 * num_nodes)
        for leaves, sample_counts, is_positive in map(assign_leaves, batches):
            histogram += np.bincount(
                (2 * leaves + is_positive).ravel(), sample_counts.ravel(), 2 * num_nodes
            )
        class_counts = histogram.astype(np.int64).reshape(num_nodes, 2)
        node_ids = start_node + np.flatnonzero(class_counts[start_node:].any(axis=1))
        yield pa.record_batch(
            {
                "node": node_ids,
                "rows": class_counts[node_ids].sum(axis=1),
                "positives": class_counts[node_ids, 1],
            }
        )

    totals_df = (
        train_df.mapInArrow(count_partition, "node long, rows long, positives long")
        .groupBy("node")
        .sum("rows", "positives")
    )
    leaf_ids, row_counts, positive_counts = (
        column.to_numpy() for column in totals_df.toArrow().columns
    )
    for name, values in {
        "rows": row_counts,
        "positives": positive_counts,
        "share": positive_counts / row_counts,
    }.items():
        nodes.loc[leaf_ids, name] = values
    return replace(forests, nodes=nodes)


def _find_best_splits(
    forests: Forests,
    train_df: DataFrame,
    leaves: pd.DataFrame,
    depth: int,
    shards: Shards,
    settings: ForestSettings,
) -> DataFrame:
    seeds = _hash_names(train_df.sparkSession, leaves.name, lit(settings.seed)) ^ depth
    leaf_stats = leaves[["rows", "positives"]].assign(
        tree=_plan_traversal(forests)[0][leaves.index], seed=seeds
    )
    search = Search(
        leaf_stats.reset_index(names="node").sort_values(
            ["tree", "node"], ignore_index=True
        ),
        forests.labels * forests.trees,
        settings.tests_per_node,
        settings.cuts,
        settings.chances,
        settings.cut_points,
    )
    return best_tests(search, train_df, _make_leaf_assigner(forests), shards)


def _with_children(forests: Forests, splits: pd.DataFrame) -> Forests:
    default_children = (
        splits.groupby("node", as_index=False)["rank"]
        .max()
        .eval("rank = rank + 1")
        .assign(feature=0, cut=_ALWAYS_PASS_THRESHOLD)
    )
    children = pd.concat([splits, default_children]).sort_values(
        ["node", "rank"], ignore_index=True
    )
    parents = forests.nodes.loc[children.node].reset_index(drop=True)
    child_nodes = children.assign(
        name=parents.name + "/" + children["rank"].astype(str), share=parents.share
    )
    nodes = pd.concat([forests.nodes, _new_nodes(child_nodes)], ignore_index=True)
    first_children = children.drop_duplicates("node")
    nodes.loc[first_children.node, "first_child"] = (
        len(forests.nodes) + first_children.index
    )
    return replace(forests, nodes=nodes)


def _new_nodes(partial_nodes: pd.DataFrame) -> pd.DataFrame:
    return partial_nodes.reindex(columns=list(_NODE_TYPES), fill_value=0).astype(
        _NODE_TYPES
    )


def _plan_traversal(
    forests: Forests,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return each node's tree ID and the ``(parents, children)`` traversal steps, ordered by depth, then sibling rank."""
    thresholds = forests.nodes.cut.to_numpy()
    first_child = forests.nodes.first_child.to_numpy()
    tree_ids = np.arange(len(thresholds))
    steps = []
    level_nodes = np.arange(forests.labels * forests.trees)
    while len(parents := level_nodes[first_child[level_nodes] > 0]):
        children, level_start = first_child[parents], len(steps)
        while len(parents):
            steps.append((parents, children))
            tree_ids[children], has_next_sibling = (
                tree_ids[parents],
                thresholds[children] != _ALWAYS_PASS_THRESHOLD,
            )
            parents, children = (
                parents[has_next_sibling],
                children[has_next_sibling] + 1,
            )
        level_nodes = np.concatenate([children for _, children in steps[level_start:]])
    return tree_ids, steps


def _make_tree_traverser(forests: Forests) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that maps each document's entries to its leaf ID in every tree.

    Bitsets track which documents pass each test and which are at each node, so one operation advances 64 documents.
    """
    (tree_ids, steps), num_roots = (
        _plan_traversal(forests),
        forests.labels * forests.trees,
    )
    by_test = forests.nodes.groupby(["feature", "cut"])
    node_to_test = by_test.ngroup().to_numpy()
    tests = by_test.size().reset_index()
    test_features = tests.feature.to_numpy()
    thresholds = tests.cut.to_numpy()
    chunk_size = min(
        64 * (_WORDS_PER_BATCH // (len(tree_ids) + 1) + 1), _TRAVERSAL_BATCH_SIZE
    )

    def traverse_chunk(documents: pa.Array) -> np.ndarray:
        (doc_indices, features, values), num_words = flat_entries(documents), math.ceil(
            len(documents) / 64
        )
        test_bitsets, node_bitsets = (
            np.zeros((count, num_words), np.uint64)
            for count in (len(thresholds), len(tree_ids))
        )
        test_bitsets[thresholds == _ALWAYS_PASS_THRESHOLD] = node_bitsets[
            :num_roots
        ] = ~np.uint64(0)
        entry_idx = np.arange(len(doc_indices))
        test_idx = np.searchsorted(test_features, features)
        while (
            has_test := (test_idx < len(thresholds))
            & (test_features.take(test_idx, mode="clip") == features[entry_idx])
        ).any():
            entry_idx = entry_idx[has_test]
            test_idx = test_idx[has_test]
            bits = (values[entry_idx] > thresholds[test_idx]).astype(np.uint64) << (
                doc_indices[entry_idx] % 64
            ).astype(np.uint64)
            np.bitwise_or.at(
                test_bitsets.ravel(),
                test_idx * num_words + doc_indices[entry_idx] // 64,
                bits,
            )
            test_idx += 1
        for parents, children in steps:
            parent_bits = node_bitsets.take(parents, axis=0)
            child_bits = parent_bits & test_bitsets.take(node_to_test[children], axis=0)
            node_bitsets[children], node_bitsets[parents] = (
                child_bits,
                parent_bits ^ child_bits,
            )
        nonzero_words = np.flatnonzero(node_bitsets.ravel() != 0)
        (node_ids, word_idx), bits = np.divmod(
            nonzero_words, num_words
        ), node_bitsets.ravel()[nonzero_words].astype("<u8").view(np.uint8)
        set_bits = np.flatnonzero(np.unpackbits(bits, bitorder="little").view(bool))
        leaf_ids = np.empty((num_roots, 64 * num_words), np.int64)
        leaf_ids.ravel()[
            ((tree_ids[node_ids] * num_words + word_idx) * 64)[set_bits >> 6]
            + (set_bits & 63)
        ] = node_ids[set_bits >> 6]
        return leaf_ids.T[: len(documents)]

    def traverse(batch: pa.Array) -> np.ndarray:
        leaf_ids = np.tile(np.arange(num_roots), (len(batch), 1))
        for start in range(0, len(batch) if steps else 0, chunk_size):
            leaf_ids[start : start + chunk_size] = traverse_chunk(
                batch[start : start + chunk_size]
            )
        return leaf_ids

    return traverse
