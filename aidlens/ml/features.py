"""Feature extraction for the topic classifiers.

*Documents* are a materialized table with a unique ``_doc`` key, a ``tokens`` array, an optional ``genre``,
and a ``topics`` array for training. *Entries* are their sparse features in long format: one
``(_doc, feature, value)`` row per positive value. Each vocabulary term and each genre is a feature,
identified by a 64-bit hash.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    log1p,
    rint,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from aidlens.functions.text import ngrams_up_to
from aidlens.ml.bags import ENTRIES_TYPE, WEIGHT_SCALE, Bags, map_bags, tfidf_entries
from aidlens.operators.tfidf import fit_idf, smooth_idf, weigh_own_terms, weigh_terms
from aidlens.workspace import materialize

DOC = "_doc"
BRANCHES = ("text", "genre", "length")

# Genre and length are scaled to roughly the TF-IDF weight of one term in a short message.
_GENRE_VALUE = 0.2
_LENGTH_SCALE = 0.05


@dataclass(frozen=True)
class Features:
    """Extracts the selected ``branches``: TF-IDF from the fitted ``(term, idf)`` vocabulary, genre, and log length.

    ``counted`` is the vocabulary with each term's ``doc_count``, and is only available after :meth:`fit`.
    """

    branches: Sequence[str]
    ngram_max: int
    vocabulary: DataFrame
    counted: DataFrame | None = None

    @classmethod
    def fit(
        cls, documents: DataFrame, branches: Sequence[str], ngram_max: int
    ) -> "Features":
        _check_branches(branches)
        term_stats = materialize(
            fit_idf(documents, ngrams_up_to(col("tokens"), ngram_max))
        )
        return cls(branches, ngram_max, term_stats.drop("doc_count"), term_stats)

    def term_weights(self, documents: DataFrame, own: bool = False) -> DataFrame:
        """Return each document's in-vocabulary terms with their L2-normalized ``weight``.

        Set ``own`` for the documents these features were fitted on, to avoid recounting their terms.
        """
        weight_fn, vocabulary = (
            (weigh_own_terms, self.counted) if own else (weigh_terms, self.vocabulary)
        )
        return weight_fn(
            documents, [DOC], ngrams_up_to(col("tokens"), self.ngram_max), vocabulary
        )

    def entries(self, documents: DataFrame, own: bool = False) -> DataFrame:
        """Union the entries of the selected branches. A null or missing ``genre`` produces no genre entry."""
        return reduce(
            DataFrame.union,
            (self.branch(documents, name, own) for name in self.branches),
        )

    def branch(self, documents: DataFrame, name: str, own: bool = False) -> DataFrame:
        """Return the entries for one feature branch."""
        if name != "text":
            return _stateless_branch_entries(documents, name)
        return self.term_weights(documents, own).select(
            DOC, _hash_feature(name, col("term")), _quantize_value(col("weight"))
        )

    def gathered(self, documents: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return one row per document with its key, ``passthrough_cols`` and an ``_entries`` array.

        Also includes ``known_terms``, the number of in-vocabulary terms, and their ``weight_sum``.
        """

        def compute_tfidf(bags: Bags, vocab_rows: pa.Table) -> list:
            weights = bags.weights(vocab_rows["idf"].to_numpy())
            entries = bags.entries(weights)
            return [entries, entries.value_lengths(), bags.sums(weights)]

        vocabulary = self.vocabulary.select(_hash_feature("text", col("term")), "idf")
        prepared_df = _with_stateless_entries(documents, self.branches)
        columns = [DOC, *passthrough_cols, "_plain"]
        schema = f"_entries {ENTRIES_TYPE}, known_terms int, weight_sum double"
        tfidf_df = map_bags(
            prepared_df,
            columns,
            _text_features(self.ngram_max),
            vocabulary,
            compute_tfidf,
            schema,
        )
        return tfidf_df.withColumn(
            "_entries", _all_entries(col("_entries"), self.branches)
        ).drop("_plain")


class CrossValidationFeatures:
    """Fits features with each ``fold`` held out in turn, using a single term join for all folds.

    Each term's out-of-fold document frequencies are computed up front and materialized with the documents
    containing it, so the weights for any fold can be derived without another shuffle.
    """

    def __init__(
        self, documents: DataFrame, branches: Sequence[str], ngram_max: int, folds: int
    ):
        _check_branches(branches)
        self._branches = branches
        self._ngram_max = ngram_max
        self._sizes = dict(documents.groupBy("fold").count().collect())
        terms = ngrams_up_to(col("tokens"), ngram_max)
        out_of_fold_counts = [
            count_if(col("fold") != fold).alias(_doc_frequency_column(fold))
            for fold in range(folds)
        ]
        doc_terms = documents.select(
            "fold", explode(array_distinct(terms)).alias("term")
        )
        self._counts = materialize(
            doc_terms.groupBy("term").agg(
                count("*").alias(_doc_frequency_column(None)), *out_of_fold_counts
            )
        )

        doc_freq_cols = self._counts.columns[1:]

        def build_count_arrays(bags: Bags, vocab_rows: pa.Table) -> list:
            doc_freqs = [vocab_rows[name].to_numpy() for name in doc_freq_cols]
            return [
                bags.lists(values)
                for values in (bags.feature, bags.term_count, *doc_freqs)
            ]

        self._kept = documents.drop("tokens").columns
        prepared_df = _with_stateless_entries(documents, branches)
        columns = [*self._kept, "_plain"]
        vocabulary = self._counts.select(
            _hash_feature("text", col("term")), *doc_freq_cols
        )
        schema = ", ".join(
            f"{name} array<long>" for name in ("feature", "term_count", *doc_freq_cols)
        )
        counts_df = map_bags(
            prepared_df,
            columns,
            _text_features(ngram_max),
            vocabulary,
            build_count_arrays,
            schema,
        )
        self._documents = materialize(counts_df)

    def without(self, fold: int | None) -> tuple[Features, DataFrame]:
        """Return features fitted without ``fold`` (on all folds if None), and all documents with the resulting ``_entries``."""
        train_size = sum(
            fold_size for fold_id, fold_size in self._sizes.items() if fold_id != fold
        )
        doc_freq = col(_doc_frequency_column(fold))
        vocabulary = self._counts.filter(doc_freq > 0).select(
            "term", smooth_idf(doc_freq, train_size).alias("idf")
        )
        entries = _all_entries(
            tfidf_entries(col("feature"), col("term_count"), doc_freq, train_size),
            self._branches,
        )
        vectorized_df = self._documents.select(*self._kept, entries.alias("_entries"))
        return Features(self._branches, self._ngram_max, vocabulary), vectorized_df


def _doc_frequency_column(fold: int | None) -> str:
    return "_holders" if fold is None else f"_holders_outside_{fold}"


def _check_branches(branches: Sequence[str]) -> None:
    if not branches or not set(branches) <= set(BRANCHES):
        raise ValueError(f"Choose feature branches among {BRANCHES}, not {branches}")


def _stateless_branch_entries(documents: DataFrame, branch: str) -> DataFrame:
    """Return the entries for a branch that needs no fitting."""
    has_entry, *entry = _stateless_entry(documents, branch)
    return documents.filter(has_entry).select(DOC, *entry)


def _stateless_entry(
    documents: DataFrame, branch: str
) -> tuple[Column, Column, Column]:
    """Return the ``(has_entry, feature, value)`` expressions for a stateless branch."""
    if branch == "genre":
        key = col("genre") if "genre" in documents.columns else lit(None)
        return (
            key.isNotNull(),
            _hash_feature(branch, key),
            _quantize_value(lit(_GENRE_VALUE)),
        )
    return (
        size("tokens") > 0,
        _hash_feature(branch, lit("")),
        _quantize_value(log1p(size("tokens")) * _LENGTH_SCALE),
    )


def _with_stateless_entries(documents: DataFrame, branches: Sequence[str]) -> DataFrame:
    """Add the entries of all non-text branches as the array column ``_plain``."""
    branch_exprs = [
        _stateless_entry(documents, name) for name in branches if name != "text"
    ]
    entries = array(
        [when(has_entry, struct(*entry)) for has_entry, *entry in branch_exprs]
    ).cast(ENTRIES_TYPE)
    return documents.withColumn("_plain", array_compact(entries))


def _all_entries(text_entries: Column, branches: Sequence[str]) -> Column:
    if "text" not in branches:
        return col("_plain")
    return concat(text_entries, "_plain") if len(branches) > 1 else text_entries


def _text_features(ngram_max: int) -> Column:
    return transform(
        ngrams_up_to(col("tokens"), ngram_max), lambda term: _hash_feature("text", term)
    )


def _hash_feature(branch: str, key: Column) -> Column:
    return xxhash64(lit(branch), key).alias("feature")


def _quantize_value(value: Column) -> Column:
    return (rint(value * WEIGHT_SCALE) / WEIGHT_SCALE).alias("value")


def collect_entries(
    documents: DataFrame, entries: DataFrame, entry_expr: Column
) -> DataFrame:
    """Collect ``entry_expr`` over each document's entries into an ``_entries`` array column, empty if there are none."""
    entries_by_doc = entries.groupBy(DOC).agg(
        collect_list(entry_expr).alias("_entries")
    )
    # Force a sort-merge join: Spark underestimates the size of exploded rows and might broadcast them.
    return documents.join(entries_by_doc.hint("merge"), DOC, "left").withColumn(
        "_entries", coalesce("_entries", array())
    )


def with_entries(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Add feature-value pairs as ``_entries`` using :func:`collect_entries`, unless the column already exists."""
    return (
        documents
        if "_entries" in documents.columns
        else collect_entries(documents, entries, struct("feature", "value"))
    )


def explode_entries(documents: DataFrame) -> DataFrame:
    """Explode the ``_entries`` array into long format, one row per entry."""
    return documents.select(DOC, inline("_entries"))
