"""Repartitioning helpers, and row numbering that avoids shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from aidlens.sources.inputs import estimate_size_bytes, create_small_dataframe
from aidlens.workspace import materialize

# `monotonically_increasing_id` is the partition ID followed by this many bits of row number.
_ROW_NUMBER_BITS = 33
_COPIES_PER_TASK = 100_000
_ROW_GROUP_BYTES = 128 * 2**20


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def task_count(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages that adaptive query execution must not coalesce."""
    return max(
        core_count(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input read from a few small files across all cores, ahead of expensive per-row work."""
    num_cores = core_count(df.sparkSession)
    has_few_splits = (
        estimate_size_bytes(df) < num_cores * _ROW_GROUP_BYTES
        and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores) if has_few_splits else df


def with_row_key(rows: DataFrame, name: str) -> DataFrame:
    """Add a surrogate key, unique even for duplicate rows. It is materialized so that retries cannot change it."""
    return materialize(rows.withColumn(name, monotonically_increasing_id()))


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers, ordered by ``order_by``.

    Each sorted range partition is numbered independently, then offset by the row count of the preceding partitions.
    """
    keyed = with_row_key(rows.orderBy(*order_by), "_key").withColumn(
        "_range", shiftright("_key", _ROW_NUMBER_BITS)
    )
    sizes = sorted(keyed.groupBy("_range").count().collect())
    offsets = accumulate((size for _, size in sizes), initial=start)
    shifts = create_small_dataframe(
        rows.sparkSession,
        [
            (partition, offset - (partition << _ROW_NUMBER_BITS))
            for (partition, _), offset in zip(sizes, offsets)
        ],
        "_range long, _shift long",
    )
    return keyed.join(broadcast(shifts), "_range").select(
        *rows.columns, expr("_key + _shift").alias(name)
    )


def top_n_per_group(
    rows: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Return the top ``count`` rows per group, ranked from 1.

    Spark pushes the rank limit below the shuffle, so each task emits at most ``count`` rows per
    group. This optimization applies only up to the session's window group limit threshold.
    """
    limit = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if count > limit:
        raise ValueError(
            f"Raise spark.sql.optimizer.windowGroupLimitThreshold from {limit} to {count}"
        )
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return rows.withColumn(name, rank).filter(col(name) <= count)


def with_duplicate_index(rows: DataFrame, name: str) -> DataFrame:
    """Add a zero-based index within each set of duplicate rows.

    Duplicates are counted and then regenerated in chunks, so a row repeated a billion times is spread over
    many tasks, whereas a window would sort them all in one. Only chunks after the first are shuffled again.
    """
    chunk_size = f"{_COPIES_PER_TASK}L"
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    chunk_starts = expr(f"explode(sequence({chunk_size}, _copies - 1, {chunk_size}))")
    extra_chunks = counts.filter(f"_copies > {chunk_size}").withColumn(
        "_first", chunk_starts
    )
    repartitioned = extra_chunks.repartition(
        core_count(rows.sparkSession), *rows.columns, "_first"
    )
    indices = expr(
        f"explode(sequence(_first, least(_first + {chunk_size}, _copies) - 1))"
    )
    return (
        counts.withColumn("_first", expr("0L"))
        .union(repartitioned)
        .select(*rows.columns, indices.alias(name))
    )
