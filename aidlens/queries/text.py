"""Tokenization, vocabulary and TF-IDF queries for stored messages and incoming requests.

A *term* is a lemmatized unigram or bigram. Every row of ``messages`` is a document, including
duplicates; a request counts as one document even if it was delivered more than once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    col,
    expr,
    size,
    zip_with,
)

from aidlens.functions import text
from aidlens.operators import sketches
from aidlens.operators import tfidf as weighting
from aidlens.operators.joins import skew_aware_join
from aidlens.operators.lemmas import Lemmatizer, Tokenizer
from aidlens.operators.partitioning import (
    repartition_small_input,
    with_global_row_number,
    with_row_key,
)
from aidlens.operators.topics import filter_valid_rows
from aidlens.plans.hashing import run_feature_hashing
from aidlens.plans.scoring import read_requests
from aidlens.queries.messages import CLEAN_CTES, clean_table
from aidlens.sources.inputs import input_path, read_input
from aidlens.workspace import materialize, scratch_folder

NGRAM_MAX = 2
TOP_TERMS = 10
FREQUENT_TERM_FRACTION = 0.001


def _lemmatizer(spark: SparkSession, data_dir: str) -> Lemmatizer:
    return Lemmatizer(read_input(spark, data_dir, "noun_lemmas"))


def _texts(spark: SparkSession, data_dir: str, *others: str) -> DataFrame:
    return repartition_small_input(
        read_input(spark, data_dir, "messages").select("id", *others, "message")
    )


def _corpus(spark: SparkSession, data_dir: str, *others: str) -> DataFrame:
    return _lemmatizer(spark, data_dir).tokenize(
        _texts(spark, data_dir, *others), "message"
    )


def _corpus_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lemmatizer = _lemmatizer(spark, data_dir)
    requests = read_requests(spark, input_path(data_dir, "incoming_messages"))
    return lemmatizer.tokenize(_texts(spark, data_dir), "message"), lemmatizer.tokenize(
        requests, "query_text"
    )


def _terms() -> Column:
    return text.ngrams_up_to(col("tokens"), NGRAM_MAX)


def _token_summary(name: str) -> list[Column]:
    return [array_join("tokens", " ").alias(name), size("tokens").alias("token_count")]


def _document_ctes(name: str, source: str) -> str:
    """Build CTEs for the documents in ``source`` and their ``_tokens``, ``_terms``, ``_counts`` and ``_idf``."""
    return f"""
    {name} AS MATERIALIZED (
        SELECT row_number() OVER () AS doc, *, flatten(list_transform(
            regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9]+'),
            lambda word: CASE WHEN word IN {text.FUSED_WORDS} THEN [word[:3], word[4:]] ELSE [word] END
        )) AS words
        FROM ({source})
    ), {name}_tokens AS (
        SELECT doc, id, place, form, coalesce(lemma, form) AS token
        FROM (SELECT doc, id, unnest(words) AS form, generate_subscripts(words, 1)::INT AS place FROM {name})
        LEFT JOIN ({SHORTEST_LEMMAS_SQL}) USING (form)
    ), {name}_terms AS (
        SELECT doc, id, 1 AS gram_size, place, token AS term FROM {name}_tokens
        UNION ALL
        SELECT doc, id, 2, place, token || ' ' || lead(token) OVER (PARTITION BY doc ORDER BY place) AS pair
        FROM {name}_tokens QUALIFY pair IS NOT NULL
    ), {name}_counts AS (
        SELECT doc, id, gram_size, term, count(*) AS term_count FROM {name}_terms GROUP BY ALL
    ), {name}_idf AS (
        SELECT term, count(*) AS doc_count, ln((1 + (SELECT count(*) FROM {name})) / (1 + count(*))) + 1 AS idf
        FROM {name}_counts GROUP BY term
    )"""


SHORTEST_LEMMAS_SQL = "SELECT form, first(lemma ORDER BY length(lemma), lemma) AS lemma FROM noun_lemmas GROUP BY form"
CORPUS_CTES = _document_ctes(
    "corpus", "SELECT id, genre, message AS text FROM messages"
)
REQUEST_CTES = _document_ctes(
    "request",
    "SELECT DISTINCT request_id AS id, received_at, query_text AS text FROM incoming_messages",
)
_NORMALIZED_TFIDF_SQL = (
    "term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY doc))"
)


def tokenize_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each message into the normalized lowercase tokens used as training input."""
    tokenized = _texts(spark, data_dir).withColumn(
        "tokens", text.normalized_tokens(col("message"))
    )
    return tokenized.select("id", *_token_summary("tokens"))


TOKENIZE_NORMALIZED_SQL = f"""
WITH {CORPUS_CTES}
SELECT id, coalesce(array_to_string(words, ' '), '') AS tokens, len(words)::INT AS token_count FROM corpus
"""


def tokenize_keep_punct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and lemmatize each request, preserving punctuation and words in non-Latin scripts."""
    requests = read_requests(spark, input_path(data_dir, "incoming_messages"))
    tokenized = _lemmatizer(spark, data_dir).tokenize(
        requests, "query_text", Tokenizer.KEEP_PUNCTUATION
    )
    return tokenized.select("request_id", *_token_summary("tokens"))


TOKENIZE_KEEP_PUNCT_SQL = rf"""
WITH requests AS (
    SELECT DISTINCT request_id,
           regexp_extract_all(coalesce(query_text, ''), '[\pL\pM\pN]+|[^\pZ\x09-\x0d\x85]') AS forms
    FROM incoming_messages
), joined AS (
    SELECT request_id, string_agg(lower(coalesce(lemma, form)), ' ' ORDER BY place) AS tokens
    FROM (SELECT request_id, unnest(forms) AS form, generate_subscripts(forms, 1) AS place FROM requests)
    LEFT JOIN ({SHORTEST_LEMMAS_SQL}) USING (form)
    GROUP BY request_id
)
SELECT request_id, coalesce(tokens, '') AS tokens, len(forms)::INT AS token_count
FROM requests LEFT JOIN joined USING (request_id)
"""


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each message and count the tokens changed by the dictionary lookup."""
    words = _texts(spark, data_dir).select(
        "id", text.normalized_tokens(col("message")).alias("words")
    )
    changed_count = size(
        array_remove(
            zip_with("words", "tokens", lambda word, token: word == token), True
        )
    )
    lemmas = _lemmatizer(spark, data_dir).apply(words, "words", "tokens")
    return lemmas.select(
        "id", *_token_summary("lemmas"), changed_count.alias("changed_count")
    )


LEMMATIZE_SQL = f"""
WITH {CORPUS_CTES}
SELECT id, coalesce(string_agg(token, ' ' ORDER BY place), '') AS lemmas, count(token)::INT AS token_count,
       count(*) FILTER (token != form)::INT AS changed_count
FROM corpus LEFT JOIN corpus_tokens USING (doc, id) GROUP BY doc, id
"""


def ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's unigrams and bigrams with their positions."""
    return weighting.explode_ngrams(
        _corpus(spark, data_dir), ["id"], col("tokens"), NGRAM_MAX
    )


NGRAMS_SQL = f"WITH {CORPUS_CTES} SELECT id, gram_size, place AS token_position, term FROM corpus_terms"


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus vocabulary, indexed in sorted order, with document and total frequencies."""
    indexed = with_global_row_number(
        weighting.term_frequencies(_corpus(spark, data_dir), _terms()),
        ["term"],
        "term_index",
    )
    return indexed.select("term", "term_index", "doc_count", "total_count")


VOCABULARY_SQL = f"""
WITH {CORPUS_CTES}
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, count(DISTINCT doc) AS doc_count,
       count(*) AS total_count
FROM corpus_terms GROUP BY term
"""


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse document frequency (IDF) of each term."""
    return weighting.fit_idf(_corpus(spark, data_dir), _terms())


IDF_WEIGHTS_SQL = f"WITH {CORPUS_CTES} SELECT * FROM corpus_idf"


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms in each request, ignoring those outside the corpus vocabulary."""
    corpus, requests = _corpus_and_requests(spark, data_dir)
    vocab = materialize(weighting.distinct_terms(corpus, _terms()))
    return weighting.count_vocabulary_terms(
        requests, ["request_id"], _terms(), vocab
    ).select("request_id", "term", "term_count")


TERM_COUNTS_SQL = f"""
WITH {CORPUS_CTES}, {REQUEST_CTES}
SELECT id AS request_id, term, term_count FROM request_counts SEMI JOIN corpus_idf USING (term)
"""


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each message."""
    documents = with_row_key(_corpus(spark, data_dir), "doc")
    return weighting.fit_transform_tfidf(documents, ["doc", "id"], _terms()).select(
        "id", "term", "term_count", "weight"
    )


TFIDF_SQL = f"""
WITH {CORPUS_CTES} SELECT id, term, term_count, {_NORMALIZED_TFIDF_SQL} AS weight FROM corpus_counts JOIN corpus_idf USING (term)
"""


def tfidf_new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each request, using a vocabulary and IDF fitted only on the stored corpus."""
    corpus, requests = _corpus_and_requests(spark, data_dir)
    vocab = weighting.fit_vocabulary(corpus, _terms())
    return weighting.weigh_terms(requests, ["request_id"], _terms(), vocab).select(
        "request_id", "term", "weight"
    )


TFIDF_NEW_MESSAGES_SQL = f"""
WITH {CORPUS_CTES}, {REQUEST_CTES}
SELECT id AS request_id, term, {_NORMALIZED_TFIDF_SQL} AS weight FROM request_counts JOIN corpus_idf USING (term)
"""


def feature_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each message's unigram TF-IDF weights and one-hot encoded genre in one indexed feature space."""
    documents = with_row_key(_corpus(spark, data_dir, "genre"), "doc")
    tokens = col("tokens")
    genre = array_compact(array("genre"))
    vocab = weighting.union_features(
        {
            "text": weighting.fit_idf(documents, tokens).drop("doc_count"),
            "genre": weighting.distinct_terms(documents, genre),
        }
    )
    text_df = weighting.weigh_terms(
        documents, ["doc", "id"], tokens, vocab.filter("branch = 'text'")
    )
    genre_df = skew_aware_join(
        documents.selectExpr("id", "genre as term"),
        vocab.filter("branch = 'genre'"),
        ["term"],
    )
    common_cols = ("id", "feature_index", "branch", "term as feature_name")
    return text_df.selectExpr(*common_cols, "weight as feature_value").union(
        genre_df.selectExpr(*common_cols, "1.0D")
    )


FEATURE_UNION_SQL = f"""
WITH {CORPUS_CTES}, features AS (
    SELECT id, 'text' AS branch, term AS feature_name, {_NORMALIZED_TFIDF_SQL} AS feature_value
    FROM corpus_counts JOIN corpus_idf USING (term) WHERE gram_size = 1
    UNION ALL
    SELECT id, 'genre', genre, 1 FROM corpus WHERE genre IS NOT NULL
)
SELECT id, dense_rank() OVER (ORDER BY branch = 'genre', feature_name) - 1 AS feature_index, * EXCLUDE (id)
FROM features
"""


def unseen_token_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily out-of-vocabulary token rate of requests; an increase signals a need to retrain."""
    corpus, requests = _corpus_and_requests(spark, data_dir)
    vocab = materialize(weighting.distinct_terms(corpus, col("tokens")))
    dated_requests = requests.withColumn(
        "received_day", col("received_at").cast("date")
    )
    coverage = weighting.vocabulary_coverage(
        dated_requests, ["request_id", "received_day"], col("tokens"), vocab
    )
    return coverage.groupBy("received_day").agg(
        expr("count(*) as requests"),
        expr("sum(term_count) as token_count"),
        expr("sum(term_count - known) as unseen_count"),
        expr("try_divide(sum(term_count - known), sum(term_count)) as unseen_share"),
        expr("count_if(known = 0) as blind_requests"),
    )


UNSEEN_TOKEN_RATES_SQL = f"""
WITH {CORPUS_CTES}, {REQUEST_CTES}, per_request AS (
    SELECT received_at::DATE AS received_day, count(token) AS tokens,
           count(token) FILTER (token NOT IN (SELECT token FROM corpus_tokens)) AS unseen
    FROM request LEFT JOIN request_tokens USING (doc) GROUP BY doc, received_at
)
SELECT received_day, count(*) AS requests, sum(tokens)::BIGINT AS token_count, sum(unseen)::BIGINT AS unseen_count,
       unseen_count / nullif(token_count, 0) AS unseen_share, count(*) FILTER (tokens = unseen) AS blind_requests
FROM per_request GROUP BY received_day
"""


def label_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten terms that best distinguish each topic's messages from the rest."""
    valid_messages = filter_valid_rows(clean_table(spark, data_dir)).select(
        "message", "topics"
    )
    documents = with_row_key(
        _lemmatizer(spark, data_dir).tokenize(valid_messages, "message"), "doc"
    )
    return weighting.select_distinctive_terms(documents, _terms(), TOP_TERMS)


LABEL_TOP_TERMS_SQL = f"""
WITH {CLEAN_CTES},
{_document_ctes("valid", "SELECT row_key AS id, message AS text FROM clean WHERE is_valid")},
weights AS MATERIALIZED (
    SELECT id AS row_key, term, {_NORMALIZED_TFIDF_SQL} AS weight FROM valid_counts JOIN valid_idf USING (term)
), inside AS (
    SELECT label, term, sum(weight) AS inside_sum, count(*) AS positive_docs
    FROM weights JOIN training_cells USING (row_key) WHERE digit > 0 GROUP BY ALL
), scores AS (
    SELECT label, term, positive_docs,
           round(inside_sum / positives - coalesce((total - inside_sum) / nullif(negatives, 0), 0), 8) AS score
    FROM inside
    JOIN (SELECT term, sum(weight) AS total FROM weights GROUP BY term) USING (term)
    JOIN (
        SELECT label, count(*) FILTER (digit > 0) AS positives, count(*) FILTER (digit = 0) AS negatives
        FROM training_cells GROUP BY label
    ) USING (label)
)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY score DESC, term)::INT AS term_rank,
       term, score, positive_docs
FROM scores QUALIFY term_rank <= {TOP_TERMS}
"""


def hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each message's TF-IDF weights using feature hashing, and return each term's hash bucket.

    A ``slot_idf`` below the IDF implied by the term's own ``doc_count`` indicates a hash collision.
    """
    input_paths = [input_path(data_dir, name) for name in ("messages", "noun_lemmas")]
    return run_feature_hashing(
        spark, *input_paths, scratch_folder(spark, "hashed-features")
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size for unigrams only and for unigrams plus bigrams."""
    ngrams_df = weighting.explode_ngrams(
        _corpus(spark, data_dir), [], col("tokens"), NGRAM_MAX
    )
    return sketches.estimate_vocabulary_sizes(ngrams_df, NGRAM_MAX)


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that each account for approximately 0.1% or more of the corpus."""
    return sketches.frequent_terms(
        _corpus(spark, data_dir), _terms(), FREQUENT_TERM_FRACTION
    )


QUERIES = (
    tokenize_normalized,
    tokenize_keep_punct,
    lemmatize,
    ngrams,
    vocabulary,
    idf_weights,
    term_counts,
    tfidf,
    tfidf_new_messages,
    feature_union,
    unseen_token_rates,
    label_top_terms,
    hashed_features,
    approx_vocabulary_size,
    approx_frequent_terms,
)
