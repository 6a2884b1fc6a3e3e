"""Linear classifiers with coefficients stored in a DataFrame, and aggregation-based naive Bayes and centroid fits."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, exp, get, lit, transform

from aidlens.functions.labels import label_flags, sum_by_label
from aidlens.ml.features import DOC
from aidlens.operators.joins import lookup_join
from aidlens.sources.inputs import constant_array
from aidlens.workspace import materialize

# Log odds used for a label that applies to every document; negated for a label that applies to none.
SATURATED_MARGIN = 1000.0


@dataclass(frozen=True)
class LinearModels:
    """One linear model per label. ``table`` has a ``coefficients`` array per feature, aligned with ``intercepts``."""

    table: DataFrame
    intercepts: Sequence[float]

    def estimate(self, documents: DataFrame, features: DataFrame) -> DataFrame:
        """Add ``_estimates``, an array with the sigmoid of the document's margin for each label."""
        dot_products = sum_by_label("coefficients", self.intercepts, "value").alias(
            "_sums"
        )
        margins = (
            lookup_join(features, self.table, "feature").groupBy(DOC).agg(dot_products)
        )
        estimates = transform(
            constant_array(self.intercepts, "double"),
            lambda intercept, index: 1
            / (1 + exp(-intercept - coalesce(get("_sums", index), lit(0.0)))),
        )
        return (
            documents.join(margins.hint("merge"), DOC, "left")
            .withColumn("_estimates", estimates)
            .drop("_sums")
        )

    def save(self, spark: SparkSession, path: str) -> dict:
        """Write the coefficients to Parquet and return the extra arguments needed by :meth:`load`."""
        self.table.write.parquet(path)
        return {"intercepts": list(self.intercepts)}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, intercepts: Sequence[float]
    ) -> "LinearModels":
        return cls(
            spark.read.schema("feature long, coefficients array<double>").parquet(path),
            intercepts,
        )


class _ClassStats(NamedTuple):
    """A label's positive and negative document counts, and SQL expressions for a feature's sum over each class."""

    positives: int
    negatives: int
    inside: str
    outside: str

    @property
    def are_mixed(self) -> bool:
        return self.positives > 0 and self.negatives > 0

    @property
    def log_odds(self) -> float:
        if self.are_mixed:
            return math.log(self.positives / self.negatives)
        return SATURATED_MARGIN if self.positives else -SATURATED_MARGIN


type ClassSums = tuple[DataFrame, list[_ClassStats]]


def fit_naive_bayes(
    documents: DataFrame,
    features: DataFrame,
    labels: Sequence[str],
    balanced: bool = False,
    summed: ClassSums | None = None,
) -> LinearModels:
    """Fit one-vs-rest multinomial naive Bayes for each label, with uniform class priors if ``balanced``.

    Each class distribution is smoothed by averaging it with the corpus distribution. Unlike additive
    smoothing, this does not overwhelm a rare label's counts as the vocabulary grows.
    """
    sums, class_stats = summed or class_sums(documents, features, labels)
    total, *masses = _collect_totals(
        sums, ["overall", *(stats.inside for stats in class_stats)]
    )
    coefficients = [
        (
            f"ln(({stats.inside} / {mass}D + overall / {total}D) / ({stats.outside} / {total - mass}D + overall / {total}D))"
            if stats.are_mixed and 0 < mass < total
            else "0"
        )
        for stats, mass in zip(class_stats, masses)
    ]
    return _build_models(
        sums,
        coefficients,
        [
            0.0 if balanced and stats.are_mixed else stats.log_odds
            for stats in class_stats
        ],
    )


def fit_centroids(
    documents: DataFrame,
    features: DataFrame,
    labels: Sequence[str],
    summed: ClassSums | None = None,
) -> LinearModels:
    """Fit a one-vs-rest nearest-centroid classifier for each label.

    Margins are scaled to 2 at the positive centroid and -2 at the negative centroid.
    """
    sums, class_stats = summed or class_sums(documents, features, labels)
    means = [
        (
            f"{stats.inside} / {stats.positives or 1}",
            f"{stats.outside} / {stats.negatives or 1}",
        )
        for stats in class_stats
    ]
    totals = _collect_totals(
        sums,
        [
            expr
            for a, b in means
            for expr in (f"pow({a} - {b}, 2)", f"pow({a}, 2) - pow({b}, 2)")
        ],
    )
    coefficients, intercepts = [], []
    for stats, (a, b), sq_distance, sq_norm_diff in zip(
        class_stats, means, totals[0::2], totals[1::2]
    ):
        centroids_differ = stats.are_mixed and sq_distance > 0
        coefficients.append(
            f"4 * ({a} - {b}) / {sq_distance}D" if centroids_differ else "0"
        )
        intercepts.append(
            -2 * sq_norm_diff / sq_distance if centroids_differ else stats.log_odds
        )
    return _build_models(sums, coefficients, intercepts)


def class_sums(
    documents: DataFrame, features: DataFrame, labels: Sequence[str]
) -> ClassSums:
    """Compute sufficient statistics for naive Bayes and centroid fits. Pass them as ``summed`` to reuse them."""
    doc_labels = documents.select(DOC, label_flags("topics", labels).alias("flags"))
    doc_count, positive_counts = doc_labels.agg(
        count("*"), sum_by_label("flags", labels)
    ).first()
    by_feature = features.join(doc_labels.hint("merge"), DOC).groupBy("feature")
    sums = by_feature.agg(
        F.sum("value").alias("overall"),
        sum_by_label("flags", labels, "value").alias("inside"),
    )
    return materialize(sums), [
        _ClassStats(
            positives,
            doc_count - positives,
            f"inside[{index}]",
            f"(overall - inside[{index}])",
        )
        for index, positives in enumerate(positive_counts)
    ]


def _collect_totals(sums: DataFrame, exprs: Sequence[str]) -> list[float]:
    sum_exprs = [f"coalesce(sum(double({expr})), 0D)" for expr in exprs]
    return list(sums.selectExpr(*sum_exprs).first()) if sum_exprs else []


def _build_models(
    sums: DataFrame, coefficients: Sequence[str], intercepts: Sequence[float]
) -> LinearModels:
    """Build the models. Coefficients are a projection of the materialized sums, so they are not materialized again."""
    return LinearModels(
        sums.select("feature", _double_array(coefficients).alias("coefficients")),
        intercepts,
    )


def _double_array(exprs: Sequence[str]) -> Column:
    return F.expr(f"cast(array({', '.join(exprs)}) as array<double>)")
