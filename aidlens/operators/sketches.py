"""Approximate aggregations using fixed-size sketches, where exact results would need a large shuffle."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from aidlens.functions.values import is_finite, sum_or_zero
from aidlens.workspace import materialize

# 2^15 registers give a standard error of 0.6%.
_HLL_PRECISION = 15

# Per-task sketches are first merged into this many groups, so that no single task receives them all.
_MERGE_GROUPS = 512


def estimate_vocabulary_sizes(ngrams: DataFrame, ngram_max: int) -> DataFrame:
    """Count ``occurrences`` and estimate ``distinct_terms`` per n-gram range from ``(gram_size, term)`` rows."""
    sketches = ngrams.groupBy("gram_size", spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("occurrences"),
        hll_sketch_agg("term", _HLL_PRECISION).alias("sketch"),
    )

    def merge_range(max_size: int) -> Column:
        in_range = col("gram_size") <= max_size
        return struct(
            lit(max_size).alias("ngram_max"),
            sum_or_zero(when(in_range, col("occurrences"))).alias("occurrences"),
            hll_sketch_estimate(hll_union_agg(when(in_range, col("sketch")))).alias(
                "distinct_terms"
            ),
        )

    return sketches.agg(
        array(*map(merge_range, range(1, ngram_max + 1))).alias("ranges")
    ).select(inline("ranges"))


def frequent_terms(documents: DataFrame, terms: Column, support: float) -> DataFrame:
    """Find heavy hitters: all terms with relative frequency at least ``support``, and none below ``0.75 * support``.

    Each batch emits only terms whose local frequency exceeds ``support / 4``, so at most
    ``4 / support`` terms. Any term is undercounted by at most ``support / 4`` of the batch's occurrences,
    which bounds the error of every ``estimated_count`` without shuffling the vocabulary.
    """
    max_error = support / 4

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences = batch["terms"].flatten()
            unique_terms, counts = occurrences.value_counts().flatten()
            term_counts = pa.record_batch({"term": unique_terms, "count": counts})
            yield term_counts.filter(pc.greater(counts, max_error * len(occurrences)))
            # A sentinel row with a null term holds the batch total.
            yield pa.record_batch(
                {"term": [None], "count": [len(occurrences)]}, schema=term_counts.schema
            )

    summaries = documents.select(terms.alias("terms")).mapInArrow(
        summarize, "term string, count long"
    )
    sums = materialize(
        summaries.groupBy("term").agg(F.sum("count").alias("estimated_count"))
    )
    total = sums.filter("term is null").agg(sum_or_zero("estimated_count")).first()[0]
    frequent = sums.filter(
        col("term").isNotNull()
        & (col("estimated_count") >= (support - max_error) * total)
    )
    return frequent.withColumn("total_terms", lit(total).cast("long"))


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of each group's finite values, with a relative rank error of at most ``1 / accuracy``."""
    estimates = percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], accuracy
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), estimates)
    grouped = (
        df.filter(is_finite(col(value_col)))
        .groupBy(*keys)
        .agg(count("*").alias("value_count"), by_percentile.alias("by_percent"))
    )
    exploded = grouped.select(
        *keys, "value_count", explode("by_percent").alias("percent", "estimate")
    )
    return exploded.select(*keys, "percent", "value_count", "estimate")
