"""Joins that keep partitions balanced when join keys are skewed.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
and no downstream operator requires its partitioning. That excludes the most common join in this
project: a table joined to its own aggregate on the same key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BooleanType, DateType, NumericType, StructField

from aidlens.sources.inputs import constant_array, estimate_size_bytes
from aidlens.workspace import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20

# Target a quarter of the average partition size per salt, since several salts may hash to the same partition.
_SALT_SHARE = 0.25
_BUCKETS_PER_PARTITION = 32
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
_FIXED_WIDTH = (NumericType, BooleanType, DateType)


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` fits within ``limit`` (see :func:`fits_broadcast`), or else a salted join.

    Both strategies may scan ``lookup`` an extra time, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup, limit):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how, key_counts)


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` to a stored table that may be much larger, such as a request batch to a vocabulary.

    A table too large to broadcast is first filtered to the keys in ``rows``, so a small batch never shuffles it.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key)
    key_counts = materialize(rows.groupBy(key).agg(count("*").alias("rows")))
    filtered_lookup = materialize(
        lookup.join(broadcast_if_small(key_counts.select(key)), key, "left_semi")
    )
    return skew_aware_join(rows, filtered_lookup, [key], key_counts=key_counts)


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise let Spark choose the join strategy."""
    return broadcast(df) if fits_broadcast(df, limit) else df


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """Return whether ``df`` fits in ``limit`` bytes (default: the session's broadcast threshold if set, or 64 MB).

    If the file size already exceeds the limit, the data is not scanned. Otherwise it is measured, since
    files are compressed. Always returns False if the session disables broadcast joins.
    """
    spark = df.sparkSession
    threshold = BROADCAST_LIMIT_BYTES
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None):
        threshold = (
            spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
        )
    limit = threshold if limit is None else limit
    if threshold < 0 or estimate_size_bytes(df) > limit:
        return False
    size_bytes = df.agg(F.sum(sum(map(_max_value_bytes, df.schema), lit(16)))).first()[
        0
    ]
    return (size_bytes or 0) <= limit


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys so that no key sends a task much more than the average row count.

    Rows are first counted per hash bucket of the join key, which keeps the result small at any key cardinality.
    Each oversized bucket is spread across as many salts as it needs, and only that bucket's rows on
    the other side are replicated per salt. Inner joins salt both sides; other join types need all of
    a row's matches in one partition, so they salt only ``rows``. Where it is cheaper than counting
    the input, pass ``key_counts``: the join keys with an approximate count in a ``rows`` column.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"A salted join must be one of {_JOIN_TYPES}, not {how!r}")
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * _BUCKETS_PER_PARTITION
    bucket = pmod(xxhash64(*[col(key).cast("string") for key in keys]), num_buckets)
    counts = (
        rows.select(*keys, lit(1).alias("rows")) if key_counts is None else key_counts
    )
    counts = counts.select(lit("left").alias("side"), bucket.alias("bucket"), "rows")
    if how == "inner":
        counts = counts.union(lookup.select(lit("right"), bucket, lit(1)))
    sizes = counts.groupBy("side", "bucket").sum("rows").collect()
    rows_per_salt = max(
        1, _SALT_SHARE * sum(size for *_, size in sizes) / num_partitions
    )

    sides = {"left": rows, "right": lookup}
    salt_cols = []
    for side, other in (("left", "right"), ("right", "left")):
        salts_by_bucket = {
            index: math.ceil(size / rows_per_salt)
            for bucket_side, index, size in sizes
            if bucket_side == side and size > rows_per_salt
        }
        if salts_by_bucket:
            salt_cols.append(f"_{side}_salt")
            salt_count = constant_array(
                [salts_by_bucket.get(index, 1) for index in range(num_buckets)], "int"
            )[bucket]
            # Hashing the partition ID spreads duplicate rows. Unlike a random salt, it does not depend on row order.
            row_hash = F.hash(spark_partition_id(), *sides[side].columns)
            sides[side] = sides[side].withColumn(
                salt_cols[-1], pmod(row_hash, salt_count)
            )
            sides[other] = sides[other].withColumn(
                salt_cols[-1], explode(sequence(lit(0), salt_count - 1))
            )
    return (
        sides["left"]
        .join(sides["right"].hint("merge"), [*keys, *salt_cols], how)
        .drop(*salt_cols)
    )


def _max_value_bytes(column: StructField) -> Column:
    """Return an upper bound on a value's size in a broadcast row, in bytes."""
    if isinstance(column.dataType, _FIXED_WIDTH):
        return lit(8)
    if isinstance(column.dataType, ArrayType) and isinstance(
        column.dataType.elementType, _FIXED_WIDTH
    ):
        return expr(f"24L + 9L * coalesce(array_size(`{column.name}`), 0)")
    return expr(f"16L + coalesce(octet_length(cast(`{column.name}` as string)), 0)")
