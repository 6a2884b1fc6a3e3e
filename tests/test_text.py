import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, split

from aidlens.functions.labels import display_name
from aidlens.functions.text import FUSED_WORDS, ngrams, normalized_tokens
from aidlens.functions.values import validate_identifiers
from aidlens.operators import sketches, tfidf
from aidlens.operators.lemmas import Lemmatizer, Tokenizer
from aidlens.queries import measures, text
from aidlens.session import temporary_settings
from aidlens.sources.inputs import create_small_dataframe
from aidlens.sources.store import StoredTable
from tests.support import assert_rows, physical_plan, rows_of, run_sql

TRICKY_TEXT = st.lists(
    st.sampled_from([*FUSED_WORDS, " ", "A", "7"]) | st.text(max_size=2)
).map("".join)


def make_text_df(spark, values):
    return create_small_dataframe(spark, enumerate(values), "id int, text string")


def collect_ordered_by_id(df, column):
    return [value for _, value in sorted(df.select("id", column).collect())]


@pytest.fixture(params=[100, 0], ids=["inline", "joined"])
def lemmatizer(spark, request):
    entries = map(
        str.split,
        ["tents tent", "tent ten", "axes axis", "axes axe", "axes axé", "cafés Café"],
    )
    return Lemmatizer(
        create_small_dataframe(spark, entries, "form string, lemma string"),
        inline_limit=request.param,
    )


def test_normalized_tokens(spark):
    df = make_text_df(
        spark,
        [
            "We CANNOT, can't: H2O",
            "Él a_b",
            "cannots xgonna wanna",
            "?!",
            None,
            "\u212aİT",
        ],
    )
    assert collect_ordered_by_id(df, normalized_tokens(col("text"))) == [
        ["we", "can", "not", "can", "t", "h2o"],
        ["l", "a", "b"],
        ["cannots", "xgonna", "wan", "na"],
        [],
        [],
        ["ki", "t"],
    ]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(TRICKY_TEXT, min_size=30))
def test_normalized_tokens_match_python_reference(spark, values):
    def tokenize_in_python(value):
        words = re.sub("[^a-z0-9]", " ", value.lower()).split()
        return [
            token
            for word in words
            for token in ([word[:3], word[3:]] if word in FUSED_WORDS else [word])
        ]

    assert collect_ordered_by_id(
        make_text_df(spark, values), normalized_tokens(col("text"))
    ) == list(map(tokenize_in_python, values))


def test_lemmatizer_selects_shortest_lemma_in_single_pass(spark, lemmatizer):
    tokenized_df = lemmatizer.tokenize(
        make_text_df(spark, ["Tents, tent and axes", "", "tents tents"]), "text"
    )
    assert collect_ordered_by_id(tokenized_df, "tokens") == [
        ["tent", "ten", "and", "axe"],
        [],
        ["tent", "tent"],
    ]


def test_keep_punctuation_uses_case_sensitive_lemma_lookup(spark, lemmatizer):
    df = make_text_df(spark, ["Tents\u00a0tents can't", "cafés…ВОДА 🙏🙏 e\u0301"])
    assert collect_ordered_by_id(
        lemmatizer.tokenize(df, "text", Tokenizer.KEEP_PUNCTUATION), "tokens"
    ) == [
        ["tents", "tent", "can", "'", "t"],
        ["café", "…", "вода", "🙏", "🙏", "e\u0301"],
    ]


def test_small_lemma_dictionary_avoids_shuffle(spark):
    lemmatizer = Lemmatizer(
        create_small_dataframe(spark, [("1", "one")], "form string, lemma string")
    )
    assert "Exchange" not in physical_plan(
        lemmatizer.tokenize(spark.range(9).selectExpr("string(id) as text"), "text")
    )


def test_ngrams_of_short_documents(spark):
    tokens = normalized_tokens(col("text"))
    df = make_text_df(spark, ["", "a", "a b c d"])
    assert collect_ordered_by_id(df, ngrams(tokens, 2)) == [
        [],
        [],
        ["a b", "b c", "c d"],
    ]
    assert collect_ordered_by_id(df, ngrams(tokens, 3)) == [[], [], ["a b c", "b c d"]]


def test_tfidf_matches_hand_computed_values(spark):
    documents = make_text_df(spark, ["a b", "a", "a c"])
    tokens = split("text", " ")
    weights = tfidf.weigh_terms(
        documents, ["id"], tokens, tfidf.fit_idf(documents, tokens)
    )
    expected = [
        (0, "a", 0.5085),
        (0, "b", 0.8610),
        (1, "a", 1.0),
        (2, "a", 0.5085),
        (2, "c", 0.8610),
    ]
    assert_rows(weights.select("id", "term", "weight"), expected, tolerance=1e-4)


def test_label_name_formatting_and_validation(spark):
    assert collect_ordered_by_id(
        make_text_df(spark, ["plea_for_help"]), display_name(col("text"))
    ) == ["Plea For Help"]
    with pytest.raises(ValueError, match="it's"):
        validate_identifiers(["fine", "it's"])


def test_terms_in_same_hash_bucket_share_idf_and_weight(
    spark, medium_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(text, "scratch_folder", lambda *_: str(tmp_path))
    result = text.hashed_features(spark, medium_dir).toArrow()
    slot_by_term = dict(rows_of(result.select(["term", "slot"])))
    doc_terms = rows_of(
        run_sql(
            f"WITH {text.CORPUS_CTES} SELECT doc, term FROM corpus_counts", medium_dir
        )
    )
    ((num_documents,),) = rows_of(run_sql("SELECT count(*) FROM messages", medium_dir))
    term_doc_freq = Counter(term for _, term in doc_terms)
    slot_doc_freq = Counter(
        slot for _, slot in {(doc, slot_by_term[term]) for doc, term in doc_terms}
    )

    idf = {
        slot: math.log((1 + num_documents) / (1 + count)) + 1
        for slot, count in slot_doc_freq.items()
    }
    assert_rows(
        result,
        [
            (term, count, slot_by_term[term], idf[slot_by_term[term]])
            for term, count in term_doc_freq.items()
        ],
    )
    assert 0.95 * len(term_doc_freq) < len(slot_doc_freq) < len(term_doc_freq)
    assert 0 <= min(slot_doc_freq) and max(slot_doc_freq) < tfidf.NUM_HASH_FEATURES

    term_counts = run_sql(
        f"WITH {text.CORPUS_CTES} SELECT doc, term, term_count FROM corpus_counts",
        medium_dir,
    ).to_pandas()
    slot_counts = (
        term_counts.groupby(["doc", term_counts.term.map(slot_by_term)])
        .term_count.sum()
        .reset_index()
    )
    raw_weights = slot_counts.term_count * slot_counts.term.map(idf)
    expected = (
        (
            raw_weights
            / (raw_weights**2).groupby(slot_counts.doc).transform("sum") ** 0.5
        )
        .groupby(slot_counts.term)
        .sum()
    )
    stored_weights = (
        StoredTable(spark, str(tmp_path)).read().groupBy("slot").sum("weight")
    )
    assert_rows(stored_weights, expected.items())


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_approx_vocabulary_size_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = sorted(text.approx_vocabulary_size(spark, data_dir).collect())
    assert [row.ngram_max for row in estimates] == [1, 2]
    for ngram_max, occurrences, distinct_terms in estimates:
        exact_sql = f"SELECT count(*), count(DISTINCT term) FROM ({text.NGRAMS_SQL}) WHERE gram_size <= {ngram_max}"
        assert rows_of(run_sql(exact_sql, data_dir)) == [
            (occurrences, pytest.approx(distinct_terms, rel=0.02))
        ]


def test_finds_frequent_term_when_cardinality_exceeds_sketch_capacity(spark):
    documents = spark.range(0, 20_000, 1, 4).selectExpr(
        "array(if(id % 50 = 49, 'often', string(id))) as terms"
    )
    assert_rows(
        sketches.frequent_terms(documents, col("terms"), 0.02), [("often", 400, 20_000)]
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_approx_frequent_terms_are_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts = Counter(
        dict(
            rows_of(
                run_sql(
                    f"SELECT term, total_count FROM ({text.VOCABULARY_SQL})", data_dir
                )
            )
        )
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        estimates = text.approx_frequent_terms(spark, data_dir).collect()
    threshold = text.FREQUENT_TERM_FRACTION * exact_counts.total()
    assert {row.term for row in estimates} >= {
        term for term, count in exact_counts.items() if count >= threshold
    }
    for term, estimate, total in estimates:
        assert total == exact_counts.total()
        assert (
            0.75 * threshold
            <= estimate
            <= exact_counts[term]
            <= estimate + 0.25 * threshold
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_quantiles_are_within_rank_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT geographiclevel, measureid, list(data_value) FROM health_measures WHERE isfinite(data_value) GROUP BY ALL
    """
    values_by_group = {
        (level, measure): values
        for level, measure, values in rows_of(run_sql(sql, data_dir))
    }
    estimates = measures.approx_measure_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(measures.QUANTILE_PERCENTS) * len(values_by_group)
    for level, measure, percentile, count, estimate in estimates:
        values = values_by_group[level, measure]
        assert count == len(values) and estimate in values
        assert (
            100 * sum(value < estimate for value in values) <= (percentile + 1) * count
        )
        assert (
            100 * sum(value <= estimate for value in values) >= (percentile - 1) * count
        )
