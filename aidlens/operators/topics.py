"""Label statistics and training set preparation for the cleaned message table."""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, map_from_arrays, posexplode

from aidlens.functions.labels import (
    label_array,
    label_flags,
    positive_labels,
    sum_by_label,
)
from aidlens.operators.messages import TEXT_COLUMNS
from aidlens.sources.inputs import create_small_dataframe
from aidlens.workspace import materialize

# `related` should be 0 or 1. Rows where it equals INVALID_DIGIT cannot be used for training.
RELEVANCE_LABEL = "related"
INVALID_DIGIT = 2


class TrainingSet(NamedTuple):
    """Valid rows with their positive labels in a ``topics`` array, and the labels with at least one positive."""

    rows: DataFrame
    labels: list[str]


def label_columns(messages: DataFrame) -> list[str]:
    """Return the label columns of a cleaned message table: everything except ``id`` and the text columns."""
    return [name for name in messages.columns if name not in ("id", *TEXT_COLUMNS)]


def is_valid() -> Column:
    return ~col(RELEVANCE_LABEL).eqNullSafe(INVALID_DIGIT)


def filter_valid_rows(messages: DataFrame) -> DataFrame:
    """Keep the rows that are valid for training and add their positive labels as a ``topics`` array."""
    return messages.filter(is_valid()).withColumn(
        "topics", positive_labels(label_columns(messages))
    )


def prepare_training_set(messages: DataFrame) -> TrainingSet:
    """Drop invalid rows, then drop labels with no remaining positive examples."""
    valid_df = materialize(filter_valid_rows(messages).drop("original"))
    used_labels = {label for label, _ in count_positives(valid_df).collect()}
    labels = label_columns(messages)
    return TrainingSet(
        valid_df.drop(*set(labels) - used_labels),
        [label for label in labels if label in used_labels],
    )


def count_positives(df: DataFrame) -> DataFrame:
    """Count the rows for each label that occurs in ``topics``."""
    return (
        df.select(explode("topics").alias("label"))
        .groupBy("label")
        .agg(F.count("*").alias("positives"))
    )


def genre_totals(messages: DataFrame) -> DataFrame:
    """Count non-null messages and sum each label column per genre. Also supports streaming DataFrames."""
    sums = [
        expr(f"coalesce(sum(`{label}`), 0) as `{label}`")
        for label in label_columns(messages)
    ]
    return (
        messages.filter("genre is not null")
        .groupBy("genre")
        .agg(F.count("message").alias("message_count"), *sums)
    )


def genre_overview(messages: DataFrame) -> DataFrame:
    """Unpivot :func:`genre_totals` to one row per genre and label, for use in a stacked bar chart."""
    labels = label_columns(messages)
    sums = posexplode(array(*labels)).alias("place", "label_sum")
    return (
        genre_totals(messages)
        .select("genre", "message_count", sums)
        .select("genre", *_label_and_position(labels), "message_count", "label_sum")
    )


def hourly_volume(scored: DataFrame, time_col: str, labels: Sequence[str]) -> DataFrame:
    """Count total rows and ``predicted`` positives per label and hour of the ``timestamp_ntz`` column ``time_col``."""
    # `date_trunc` would convert through the session time zone and shift hours around DST transitions.
    hour_start = expr(
        f"timestampadd(hour, hour(`{time_col}`), cast(date(`{time_col}`) as timestamp_ntz))"
    )
    flagged = scored.select(
        hour_start.alias("hour_start"), label_flags("predicted", labels).alias("flags")
    )
    hourly = flagged.groupBy("hour_start").agg(
        F.count("*").alias("requests"), sum_by_label("flags", labels).alias("counts")
    )
    by_label = explode(map_from_arrays(label_array(labels), "counts")).alias(
        "label", "flagged"
    )
    return hourly.select("hour_start", "requests", by_label).select(
        "hour_start", "label", "requests", "flagged"
    )


def compute_label_totals(messages: DataFrame) -> DataFrame:
    """Compute each label's sum over all rows and over valid rows, and its position in the model, in one pass."""
    labels = label_columns(messages)

    def sum_if(condition: str) -> Column:
        sums_sql = ", ".join(
            f"coalesce(sum(`{label}`) filter (where {condition}), 0)"
            for label in labels
        )
        return expr(f"array({sums_sql})")

    totals = messages.withColumn("_valid", is_valid()).agg(
        sum_if("true").alias("every"), sum_if("_valid").alias("valid")
    )
    return totals.select(
        "valid", posexplode("every").alias("place", "total_all")
    ).select(
        *_label_and_position(labels),
        "total_all",
        expr("valid[place] as total_valid"),
        expr("valid[place] > 0 as kept"),
        expr(
            "if(valid[place] > 0, size(array_remove(slice(valid, 1, place + 1), 0L)), null) as model_position"
        ),
    )


def correlate_labels(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute the co-occurrence count in ``topics`` and the Pearson correlation for each pair of labels."""
    topics = materialize(df.select("topics"))
    total = topics.count()
    flagged = topics.withColumn("flags", label_flags("topics", labels)).withColumn(
        "label", explode("topics")
    )
    pair_counts = defaultdict(int)
    for a, counts in (
        flagged.groupBy("label").agg(sum_by_label("flags", labels)).collect()
    ):
        pair_counts.update(((a, b), count) for b, count in zip(labels, counts))

    def pair_stats(rows_a: int, rows_b: int, rows_both: int) -> tuple:
        denom_sq = rows_a * (total - rows_a) * rows_b * (total - rows_b)
        return (
            rows_a,
            rows_b,
            rows_both,
            (
                (total * rows_both - rows_a * rows_b) / math.sqrt(denom_sq)
                if denom_sq
                else None
            ),
        )

    return create_small_dataframe(
        df.sparkSession,
        [
            (a, b, *pair_stats(pair_counts[a, a], pair_counts[b, b], pair_counts[a, b]))
            for a, b in combinations(labels, 2)
        ],
        "label_a string, label_b string, rows_a long, rows_b long, rows_both long, correlation double",
    )


def _label_and_position(labels: Sequence[str]) -> list[Column]:
    index = col("place")
    return [
        label_array(labels)[index].alias("label"),
        (index + 1).alias("label_position"),
    ]
