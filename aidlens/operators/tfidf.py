"""Bag-of-words counts and TF-IDF weights, with the vocabulary stored as a DataFrame.

A bigram vocabulary grows almost as fast as its corpus, so it is never collected or capped.
Features are long-format rows of ``(document, term, value)``; ``terms`` is any array expression, and
``key`` names the columns that identify a document.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    posexplode_outer,
    rint,
    sort_array,
    sqrt,
    transform,
    xxhash64,
)

from aidlens.functions.labels import label_array
from aidlens.functions.text import ngrams
from aidlens.operators.joins import skew_aware_join, lookup_join
from aidlens.operators.partitioning import top_n_per_group, with_global_row_number
from aidlens.operators.topics import count_positives
from aidlens.sources.inputs import constant_array, create_small_dataframe
from aidlens.workspace import materialize

NUM_HASH_FEATURES = 2**20

# Scores are rounded to eight decimals, so that summation order cannot affect tie-breaking.
_SCORE_SCALE = 10**8

# First-pass pruning threshold. Labels with too few terms reaching it get a second pass. Only affects performance.
_LIKELY_SCORE = 0.002


def explode_ngrams(
    documents: DataFrame, key: Sequence[str], tokens: Column, ngram_max: int
) -> DataFrame:
    """Return one row per n-gram, with its ``term``, ``gram_size`` and 1-based starting ``token_position``."""
    by_size = posexplode(
        array(*[ngrams(tokens, size) for size in range(1, ngram_max + 1)])
    )
    return (
        documents.select(*key, by_size.alias("size_place", "grams"))
        .select(*key, "size_place", posexplode("grams").alias("place", "term"))
        .selectExpr(
            *key, "size_place + 1 as gram_size", "place + 1 as token_position", "term"
        )
    )


def distinct_terms(documents: DataFrame, terms: Column) -> DataFrame:
    """Return the distinct terms in the corpus."""
    return document_frequencies(documents, terms).select("term")


def build_bag_of_words(
    documents: DataFrame, key: Sequence[str], terms: Column
) -> DataFrame:
    """Return each document's distinct terms with their ``term_count``.

    Counts come from run-length encoding each document's sorted terms, which avoids a shuffle.
    """
    run_ends = "array_remove(transform(terms, (term, place) -> if(term <=> get(terms, place + 1), 0, place + 1)), 0)"
    runs = documents.select(*key, sort_array(terms).alias("terms")).withColumn(
        "ends", expr(run_ends)
    )
    # Without `outer`, Spark would infer a filter for empty documents that tokenizes every document a second time.
    return (
        runs.select("*", posexplode_outer("ends").alias("run", "last"))
        .filter("last is not null")
        .selectExpr(
            *key,
            "get(terms, last - 1) as term",
            "last - coalesce(get(ends, run - 1), 0L) as term_count",
        )
    )


def term_frequencies(documents: DataFrame, terms: Column) -> DataFrame:
    """Return each term's document frequency (``doc_count``) and total occurrences (``total_count``)."""
    by_term = build_bag_of_words(documents, [], terms).groupBy("term")
    return by_term.agg(
        F.count("*").alias("doc_count"), F.sum("term_count").alias("total_count")
    )


def document_frequencies(documents: DataFrame, terms: Column) -> DataFrame:
    """Count the documents that contain each term (``doc_count``)."""
    doc_terms = documents.select(explode(array_distinct(terms)).alias("term"))
    return doc_terms.groupBy("term").agg(F.count("*").alias("doc_count"))


def smooth_idf(doc_count: Column, documents: int) -> Column:
    """Compute the smoothed IDF, ``ln((1 + n) / (1 + df)) + 1``. A term found in every document has an IDF of 1."""
    return log((1 + documents) / (1 + doc_count)) + 1


def fit_idf(documents: DataFrame, terms: Column) -> DataFrame:
    """Return the vocabulary as ``(term, doc_count, idf)``. Empty documents count toward the corpus size."""
    return document_frequencies(documents, terms).withColumn(
        "idf", smooth_idf(col("doc_count"), documents.count())
    )


def fit_vocabulary(documents: DataFrame, terms: Column) -> DataFrame:
    """Build the materialized ``(term, idf)`` table used by :func:`weigh_terms`."""
    return materialize(fit_idf(documents, terms).drop("doc_count"))


def count_vocabulary_terms(
    documents: DataFrame, key: Sequence[str], terms: Column, vocabulary: DataFrame
) -> DataFrame:
    """Join :func:`build_bag_of_words` counts to a materialized vocabulary, dropping out-of-vocabulary terms."""
    return lookup_join(build_bag_of_words(documents, key, terms), vocabulary, "term")


def weigh_terms(
    documents: DataFrame, key: Sequence[str], terms: Column, vocabulary: DataFrame
) -> DataFrame:
    """Return :func:`count_vocabulary_terms` plus ``weight``: count times ``idf``, L2-normalized per document."""
    return _add_l2_normalized_weights(
        count_vocabulary_terms(documents, key, terms, vocabulary), key
    )


def fit_transform_tfidf(
    documents: DataFrame, key: Sequence[str], terms: Column
) -> DataFrame:
    """Fit a vocabulary on ``documents`` and compute their TF-IDF weights as in :func:`weigh_terms`."""
    return weigh_own_terms(
        documents, key, terms, materialize(fit_idf(documents, terms))
    ).drop("doc_count")


def weigh_own_terms(
    documents: DataFrame, key: Sequence[str], terms: Column, vocabulary: DataFrame
) -> DataFrame:
    """Like :func:`weigh_terms`, but reuse the documents' own materialized :func:`fit_idf` to identify hot keys."""
    counts = build_bag_of_words(documents, key, terms)
    frequencies = vocabulary.selectExpr("term", "doc_count as rows")
    return _add_l2_normalized_weights(
        skew_aware_join(counts, vocabulary, ["term"], key_counts=frequencies), key
    )


def _add_l2_normalized_weights(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    tfidf = col("term_count") * col("idf")
    l2_norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(*key)))
    return counts.withColumn("weight", tfidf / l2_norm).drop("idf")


def vocabulary_coverage(
    documents: DataFrame, key: Sequence[str], terms: Column, vocabulary: DataFrame
) -> DataFrame:
    """Count total (``term_count``) and in-vocabulary (``known``) terms per document, including empty documents."""
    occurrences = documents.select(*key, explode_outer(terms).alias("term"))
    joined = skew_aware_join(
        occurrences,
        vocabulary.select("term", lit(True).alias("known")),
        ["term"],
        "left",
    )
    return joined.groupBy(*key).agg(
        F.count("term").alias("term_count"), F.count("known").alias("known")
    )


def select_distinctive_terms(
    documents: DataFrame, terms: Column, count: int
) -> DataFrame:
    """Return each label's top ``count`` terms, by mean weight in its documents minus mean weight in the rest.

    ``documents`` must be materialized, with a unique ``doc`` key and a ``topics`` array.

    Weights are at most 1, so a term's score is bounded by its document count divided by the label's. This
    bound prunes most of the vocabulary before aggregation without changing the result.
    """
    spark = documents.sparkSession
    num_docs = documents.count()
    label_counts = dict(count_positives(documents).collect())
    weights = weigh_own_terms(
        documents, ["doc"], terms, materialize(fit_idf(documents, terms))
    )

    def rank_candidates(min_scores: Mapping[str, float]) -> DataFrame:
        """Return the top terms among those that could reach each label's minimum score. Index 0 means all documents."""
        min_doc_counts = [
            min_score * label_counts[label] for label, min_score in min_scores.items()
        ]
        min_doc_counts.insert(0, min(min_doc_counts, default=0.0))
        indices = transform(
            "topics", lambda topic: array_position(label_array(list(min_scores)), topic)
        )
        doc_labels = documents.select(
            "doc", array_union(coalesce(indices, array()), lit([0])).alias("places")
        )
        weight_sums = (
            weights.filter(col("doc_count") >= min_doc_counts[0])
            .join(doc_labels.hint("merge"), "doc")
            .withColumn("place", explode("places"))
            .filter(
                col("doc_count")
                >= constant_array(min_doc_counts, "double")[col("place")]
            )
            .groupBy("term", "place")
            .agg(F.sum("weight").alias("inside"), F.count("*").alias("positive_docs"))
        )
        label_rows = [
            (index, label, label_counts[label])
            for index, label in enumerate(min_scores, start=1)
        ]
        score_sql = f"inside / size - coalesce(try_divide(overall - inside, {num_docs} - size), 0)"
        scored = (
            weight_sums.withColumn(
                "overall", min_by("inside", "place").over(Window.partitionBy("term"))
            )
            .join(
                broadcast(
                    create_small_dataframe(
                        spark, label_rows, "place long, label string, size long"
                    )
                ),
                "place",
            )
            .withColumn("score", rint(expr(score_sql) * _SCORE_SCALE) / _SCORE_SCALE)
        )
        ranked = top_n_per_group(
            scored, "label", [desc("score"), "term"], count, "term_rank"
        )
        return ranked.select("label", "term_rank", "term", "score", "positive_docs")

    top_terms = materialize(rank_candidates(dict.fromkeys(label_counts, _LIKELY_SCORE)))
    nth_scores = dict(
        top_terms.filter(col("term_rank") == count).select("label", "score").collect()
    )
    cutoffs = {
        label: nth_scores.get(label, 0.0) - 1 / _SCORE_SCALE
        for label, n in label_counts.items()
        if n * _LIKELY_SCORE > 1
    }
    if retry_cutoffs := {
        label: cutoff for label, cutoff in cutoffs.items() if cutoff < _LIKELY_SCORE
    }:
        return top_terms.filter(~col("label").isin(*retry_cutoffs)).union(
            rank_candidates(retry_cutoffs)
        )
    return top_terms


def hash_feature_index(term: Column, num_features: int = NUM_HASH_FEATURES) -> Column:
    """Hash a term to an index in a fixed-width feature space. Collisions are possible."""
    return pmod(xxhash64(term), num_features).cast("int")


def union_features(branches: Mapping[str, DataFrame]) -> DataFrame:
    """Index the terms of several vocabularies in one feature space, ordered by branch and then by term.

    Adds ``branch`` and ``feature_index``. Columns missing from a vocabulary are filled with nulls.
    """
    tagged = [
        vocabulary.withColumns({"branch": lit(name), "_order": lit(order)})
        for order, (name, vocabulary) in enumerate(branches.items())
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
    return with_global_row_number(combined, ["_order", "term"], "feature_index").drop(
        "_order"
    )
