"""Build the clean message table from raw messages and packed labels, and run data quality checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    posexplode,
    size,
    split,
    when,
)

from aidlens.functions.labels import (
    SEPARATOR,
    digit_columns,
    first_invalid_position,
    is_well_formed,
    label_array,
    extract_label_digits,
)
from aidlens.functions.values import marker_as_null
from aidlens.operators.joins import skew_aware_join
from aidlens.schemas import LABELS
from aidlens.workspace import materialize

TEXT_COLUMNS = ("message", "original", "genre")


def nullify_missing_markers(messages: DataFrame) -> DataFrame:
    """Select the message columns, replacing missing-value markers such as ``NA`` with null."""
    return messages.select(
        "id", *[marker_as_null(col(name)).alias(name) for name in TEXT_COLUMNS]
    )


def label_versions(categories: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Return the distinct well-formed annotations as ``(id, digits)``, one fifteenth of their packed size."""
    well_formed = categories.filter(is_well_formed(col("categories"), labels))
    return well_formed.select(
        "id", extract_label_digits("categories", labels).alias("digits")
    ).distinct()


def attach_labels(
    messages: DataFrame, versions: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Join deduplicated messages to the materialized :func:`label_versions` on id, adding one column per label."""
    key_counts = messages.selectExpr("id", "1 as rows")
    joined = skew_aware_join(
        nullify_missing_markers(messages).distinct(),
        versions,
        ["id"],
        key_counts=key_counts,
    )
    return joined.select("id", *TEXT_COLUMNS, *digit_columns("digits", labels))


def clean_messages(
    messages: DataFrame, categories: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Build the clean message table, with one row per distinct pair of message and well-formed annotation.

    Both sides are deduplicated before the join, so duplicates do not fan out and the result needs no
    further deduplication.
    """
    return attach_labels(
        messages, materialize(label_versions(categories, labels)), labels
    )


def malformed_categories(
    categories: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Return the annotations rejected by :func:`clean_messages`, each with the first applicable reason."""
    packed = col("categories")
    items = split(packed, SEPARATOR)
    item_count = when(packed != "", size(items)).otherwise(0)
    is_complete = item_count == len(labels)
    return categories.filter(~is_well_formed(packed, labels)).select(
        "id",
        "categories",
        when(item_count == 0, "missing")
        .when(is_complete, "bad_item")
        .otherwise("item_count")
        .alias("reason"),
        item_count.alias("item_count"),
        when(is_complete, first_invalid_position(items, labels)).alias("bad_position"),
    )


def discover_labels(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Infer label names from the annotation with the lowest message id, and count the rows that agree.

    Intended for exports whose labels are not known in advance. A low count means the first row is unrepresentative.
    """
    message_ids = materialize(messages.select("id").distinct())
    candidates = skew_aware_join(
        categories.filter(col("categories") != ""), message_ids, ["id"], "left_semi"
    )
    value_counts = materialize(
        candidates.groupBy("categories").agg(
            F.min("id").alias("id"), count("*").alias("rows")
        )
    )

    def explode_labels(packed_df: DataFrame) -> DataFrame:
        items = packed_df.select(
            "rows", posexplode(split("categories", SEPARATOR)).alias("place", "item")
        )
        return items.selectExpr(
            "place + 1 as label_position",
            "left(item, length(item) - 2) as label",
            "rows",
        )

    inferred_labels = explode_labels(
        value_counts.orderBy("id", "categories").limit(1)
    ).drop("rows")
    agreement = (
        explode_labels(value_counts)
        .groupBy("label_position", "label")
        .agg(F.sum("rows").alias("agreeing_rows"))
    )
    return agreement.join(inferred_labels, ["label_position", "label"])


def audit_join_keys(messages: DataFrame, categories: DataFrame) -> DataFrame:
    """Find the ids that joining messages to categories would drop or duplicate, without running the join."""
    ids = messages.selectExpr("id", "true as is_message").union(
        categories.selectExpr("id", "false")
    )
    counts = ids.groupBy("id").agg(
        expr("count_if(is_message) as message_rows"),
        expr("count_if(not is_message) as category_rows"),
    )
    message_rows = col("message_rows")
    category_rows = col("category_rows")
    problem = (
        when(message_rows == 0, "no_message")
        .when(category_rows == 0, "no_categories")
        .otherwise("multiplied")
    )
    audited = counts.withColumns(
        {"joined_rows": message_rows * category_rows, "problem": problem}
    )
    return audited.filter("joined_rows != 1")


def conflicting_labels(
    categories: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Return one row per id and label with conflicting annotations.

    Only the few ids with multiple versions are exploded to one row per label.
    """
    versions = materialize(label_versions(categories, labels))
    conflicting_ids = materialize(
        versions.groupBy("id").count().filter("count > 1").select("id")
    )
    digits = skew_aware_join(versions, conflicting_ids, ["id"], "left_semi").select(
        "id", posexplode(split("digits", "").cast("array<int>")).alias("place", "digit")
    )
    label_stats = digits.groupBy(
        "id", label_array(labels)[col("place")].alias("label")
    ).agg(
        count("*").alias("versions"),
        count_if(col("digit") > 0).alias("positive_versions"),
        F.min("digit").alias("lowest_digit"),
        F.max("digit").alias("highest_digit"),
    )
    return label_stats.filter("lowest_digit < highest_digit")
