"""Streaming jobs that incrementally update the cleaned message table and its overview."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from aidlens.functions.values import row_digest
from aidlens.operators.joins import skew_aware_join
from aidlens.operators.messages import (
    attach_labels,
    clean_messages,
    label_versions,
    malformed_categories,
    nullify_missing_markers,
)
from aidlens.operators.topics import genre_overview
from aidlens.plans.message_etl import message_table, rejected_categories
from aidlens.schemas import LABELS, MESSAGE_CATEGORIES, MESSAGES
from aidlens.sources.store import KEY_BUCKETS, StoredTable, hash_bucket
from aidlens.streaming.runner import Arrivals, start_foreach_batch, deduplicate_locally
from aidlens.workspace import materialize

_ID_RANGES = 32


def overview_table(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(spark, f"{target}/overview")


def start_message_etl(
    spark: SparkSession,
    annotations: Arrivals,
    messages_path: str,
    target: str,
    labels: Sequence[str] = LABELS,
    buckets: int = KEY_BUCKETS,
) -> StreamingQuery:
    """Stream annotations and append the cleaned rows that are not yet in ``<target>/messages``.

    Rows are deduplicated against the target table itself, so this job can take over from the batch
    job. The table is hashed by id into ``buckets`` buckets, and each micro-batch reads only those for its ids.
    """
    _require_labels(labels)
    table = StoredTable(
        spark, message_table(spark, target).path, hash_bucket("id", buckets)
    )
    rejected_table = rejected_categories(spark, target)
    table.adopt()

    def process_batch(categories_df: DataFrame, batch_id: int) -> None:
        ids_df = materialize(categories_df.select("id").distinct())
        id_range_predicate = _build_id_range_predicate(ids_df)

        def filter_by_ids(df: DataFrame) -> DataFrame:
            return skew_aware_join(
                df.filter(id_range_predicate), ids_df, ["id"], "left_semi"
            )

        new_df = clean_messages(
            filter_by_ids(spark.read.schema(MESSAGES).parquet(messages_path)),
            categories_df,
            labels,
        )
        if table.exists():
            new_df = new_df.subtract(filter_by_ids(table.read(table.slices_of(ids_df))))
        rejected_table.append(
            malformed_categories(categories_df, labels), batch_id=batch_id
        )
        table.append(new_df, batch_id=batch_id)

    stream_df = annotations.read(spark, MESSAGE_CATEGORIES)
    return start_foreach_batch(
        stream_df, annotations, f"{table.path}/checkpoint", process_batch
    )


def start_corpus_overview(
    spark: SparkSession,
    messages: Arrivals,
    categories_path: str,
    target: str,
    labels: Sequence[str] = LABELS,
) -> StreamingQuery:
    """Stream messages and update their counts by genre and topic in ``<target>/overview``.

    Duplicate messages are counted once. The deduplication state stores a digest of each message, not its text.
    The annotations are read once, when the job starts.
    """
    _require_labels(labels)
    table = overview_table(spark, target)
    versions_df = materialize(
        label_versions(
            spark.read.schema(MESSAGE_CATEGORIES).parquet(categories_path), labels
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = genre_overview(attach_labels(batch_df, versions_df, labels)).drop(
            "label_position"
        )
        sums = [F.sum(name).alias(name) for name in ("message_count", "label_sum")]
        table.replace(
            table.read_like(counts_df)
            .unionByName(counts_df)
            .groupBy("genre", "label")
            .agg(*sums),
            batch_id,
        )

    stream_df = deduplicate_locally(
        nullify_missing_markers(messages.read(spark, MESSAGES))
    )
    deduplicated_df = (
        stream_df.withColumn("digest", row_digest(stream_df.columns))
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    return start_foreach_batch(
        deduplicated_df, messages, f"{table.path}/checkpoint", process_batch
    )


def _require_labels(labels: Sequence[str]) -> None:
    if not labels:
        raise ValueError("A stream cannot discover its labels; name them")


def _build_id_range_predicate(ids_df: DataFrame) -> str:
    """Build a SQL predicate covering all ids with a few narrow ranges, so that predicate pushdown can skip files."""
    min_id, max_id = ids_df.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return "false"
    grouped_ids = ids_df.dropna().groupBy(
        expr(f"id div {(max_id - min_id) // _ID_RANGES + 1}")
    )
    ranges = grouped_ids.agg(F.min("id"), F.max("id")).collect()
    return " or ".join(f"id between {low} and {high}" for _, low, high in ranges)
