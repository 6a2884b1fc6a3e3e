"""Shared helpers for corpus operators: selecting document texts and joining results back to the documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from aidlens.operators.joins import broadcast_if_small

# Broadcast results up to this measured size when a join would otherwise shuffle all lines or all token ids.
FINDINGS_BROADCAST_BYTES = 32 * 2**20


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return documents.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def row_key() -> Column:
    """Build a document join key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return xxhash64(col("doc_id").cast("long"), coalesce("text", lit(""))).alias(
        "row_key"
    )


def join_findings(
    documents: DataFrame,
    results: DataFrame,
    how: str,
    broadcast_limit: int | None = None,
) -> DataFrame:
    """Join materialized results to documents on :func:`row_key`, nesting each input row in a ``document`` struct."""
    keyed = documents.select(struct("*").alias("document"), row_key())
    return keyed.join(broadcast_if_small(results, broadcast_limit), "row_key", how)


def without(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Anti-join documents against the materialized ``results`` on :func:`row_key`, keeping all document columns."""
    return join_findings(documents, results.select("row_key"), "left_anti").select(
        "document.*"
    )


def held_out(folds: int) -> Column:
    """Flag about one in ``folds`` documents as holdout, using a CRC32 of the id that other tools can reproduce."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(1)
