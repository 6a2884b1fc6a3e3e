"""Hashed, fixed-width TF-IDF features for downstream tools, for when the vocabulary is too large to store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, transform

from aidlens.functions.text import ngrams_up_to
from aidlens.operators.lemmas import Lemmatizer
from aidlens.operators.partitioning import repartition_small_input, with_row_key
from aidlens.operators.tfidf import (
    document_frequencies,
    fit_vocabulary,
    hash_feature_index,
    weigh_terms,
)
from aidlens.schemas import NOUN_LEMMAS
from aidlens.sources.catalog import read_table
from aidlens.sources.store import StoredTable

_NGRAM_MAX = 2


def run_feature_hashing(
    spark: SparkSession, table: str, lemmas_path: str, target: str
) -> DataFrame:
    """Overwrite the table at ``target`` with each message's hashed unigram and bigram TF-IDF weights.

    Returns each term's feature index (``slot``). A ``slot_idf`` below the IDF implied by the term's own
    ``doc_count`` indicates a hash collision.
    """
    lemmatizer = Lemmatizer(spark.read.schema(NOUN_LEMMAS).parquet(lemmas_path))
    messages = repartition_small_input(read_table(spark, table).select("id", "message"))
    documents = with_row_key(lemmatizer.tokenize(messages, "message"), "doc")
    terms = ngrams_up_to(col("tokens"), _NGRAM_MAX)
    feature_indices = transform(terms, lambda term: hash_feature_index(term))
    vocabulary = fit_vocabulary(documents, feature_indices)
    weights = weigh_terms(documents, ["doc", "id"], feature_indices, vocabulary)
    StoredTable(spark, target).replace(
        weights.selectExpr("doc", "id", "term as slot", "weight")
    )
    hashed_terms = document_frequencies(documents, terms).withColumn(
        "slot", hash_feature_index(col("term"))
    )
    idf_by_slot = vocabulary.selectExpr("term as slot", "idf as slot_idf")
    return hashed_terms.join(idf_by_slot, "slot").select(
        "term", "doc_count", "slot", "slot_idf"
    )
