import math

import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import pandas_udf

from aidlens.ml import bags, features
from aidlens.ml.classifier import Learner, TopicClassifier, load_model, publish_model
from aidlens.ml.features import (
    BRANCHES,
    Features,
    CrossValidationFeatures,
    explode_entries,
)
from aidlens.operators.lemmas import Lemmatizer
from aidlens.session import temporary_settings
from aidlens.sources.inputs import create_small_dataframe
from tests.support import assert_rows, rows_of, work_done

FAST_PARAMS = {"numTrees": 5, "maxDepth": 1, "featureShare": 1.0}


@pytest.fixture(scope="module")
def lemmatizer(spark):
    return Lemmatizer(
        create_small_dataframe(spark, [("dogs", "dog")], "form string, lemma string")
    )


def collect_predictions(model, spark, texts):
    scored_df = model.transform(
        create_small_dataframe(spark, enumerate(texts), "number int, message string")
    )
    return [row.predicted for row in scored_df.orderBy("number").collect()]


def make_labelled_df(spark, examples):
    rows = [(i, *example) for i, example in enumerate(examples)]
    return create_small_dataframe(
        spark, rows, "id long, message string, topics array<string>"
    )


def test_features_match_tfidf_weights_for_all_terms(spark):
    token_lists = [["a", "b"], ["a", "b", "b", "rare"], ["a"], []]
    documents_df = create_small_dataframe(
        spark, enumerate(token_lists), "_doc long, tokens array<string>"
    )
    entries_df = Features.fit(documents_df, ["text"], ngram_max=1).entries(documents_df)
    idf_a, idf_b, idf_rare = (
        math.log(5 / (1 + doc_freq)) + 1 for doc_freq in (3, 2, 1)
    )
    raw_tfidf = [(idf_a, idf_b), (idf_a, 2 * idf_b, idf_rare), (idf_a,)]
    expected = [
        (doc_id, weight / math.hypot(*vector))
        for doc_id, vector in enumerate(raw_tfidf)
        for weight in vector
    ]
    assert_rows(entries_df.drop("feature"), expected)


@pytest.mark.parametrize(
    "learner",
    [Learner.RANDOM_FOREST, Learner.BALANCED_NAIVE_BAYES, Learner.LOGISTIC_REGRESSION],
)
def test_loaded_model_uses_all_genres_when_column_is_present(
    spark, lemmatizer, tmp_path, learner
):
    train_df = spark.range(480).selectExpr(
        "'same text' as message",
        "string(id % 24) as genre",
        "if(id % 2 = 0, array('even'), array()) as topics",
    )
    params = {
        **FAST_PARAMS,
        "testsPerNode": 24,
        "learner": learner.value,
        "branches": ["text", "genre", "length"],
    }
    publish_model(
        TopicClassifier(["even"], lemmatizer, **params).fit(train_df), str(tmp_path)
    )
    model = load_model(spark, str(tmp_path))
    assert (model.getOrDefault("learner"), model.training_rows) == (learner, 480)
    assert all(
        row.predicted == row.topics for row in model.transform(train_df).collect()
    )
    assert (
        len(
            {
                tuple(labels)
                for labels in collect_predictions(
                    model, spark, ["same text", "Same text!"]
                )
            }
        )
        == 1
    )


def test_custom_tokenizer_is_saved_with_model(spark, lemmatizer, tmp_path):
    @pandas_udf("array<string>")
    def tokenize_chars(texts: pd.Series) -> pd.Series:
        return texts.map(list)

    train_df = make_labelled_df(
        spark, [("axb", ["crossed"]), ("ab", []), ("cx", ["crossed"]), (None, [])] * 10
    )
    classifier = TopicClassifier(
        ["crossed"], lemmatizer, tokenize_chars, ngramMax=1, **FAST_PARAMS
    )
    publish_model(classifier.fit(train_df), str(tmp_path))
    assert collect_predictions(
        load_model(spark, str(tmp_path)), spark, ["box", "bob"]
    ) == [["crossed"], []]


def test_pipeline_save_and_load_preserves_tokenizer(spark, lemmatizer, tmp_path):
    train_df = make_labelled_df(spark, [("help !", ["urgent"]), ("help .", [])] * 20)
    classifier = TopicClassifier(
        ["urgent"], lemmatizer, tokenizer="keep_punctuation", **FAST_PARAMS
    )
    Pipeline(stages=[classifier]).fit(train_df).save(str(tmp_path / "pipeline"))
    assert collect_predictions(
        PipelineModel.load(str(tmp_path / "pipeline")), spark, ["Help!", "Help."]
    ) == [["urgent"], []]


def test_forest_fit_does_not_materialize_exploded_terms(
    spark, lemmatizer, no_broadcasts
):
    train_df = make_labelled_df(
        spark, [(" ".join(f"word{i}" for i in range(50)), ["news"])] * 200
    )
    with work_done(spark) as metrics:
        TopicClassifier(["news"], lemmatizer, **FAST_PARAMS).fit(train_df)
    assert metrics["written_rows"] < 1000


@pytest.mark.parametrize("branches", [["text"], ["genre"], BRANCHES])
def test_cross_validation_features_match_fit_on_training_folds(spark, branches):
    texts = ["a b", "a b b rare", "a", "", "only here", "b a b"]
    rows = [
        (doc_id, text.split(), [None, "news"][doc_id % 2], doc_id % 3)
        for doc_id, text in enumerate(texts)
    ]
    documents_df = create_small_dataframe(
        spark, rows, "_doc long, tokens array<string>, genre string, fold int"
    )
    cv_features = CrossValidationFeatures(documents_df, branches, ngram_max=2, folds=3)
    for fold, train_df in [(1, documents_df.where("fold != 1")), (None, documents_df)]:
        (fitted, weighted_df), expected = cv_features.without(fold), Features.fit(
            train_df, branches, ngram_max=2
        )
        assert_rows(fitted.vocabulary, rows_of(expected.vocabulary), tolerance=0)
        assert_rows(
            explode_entries(weighted_df),
            rows_of(expected.entries(documents_df)),
            tolerance=0,
        )


def make_long_texts(spark, count=400):
    """Build labelled texts, each with 50 words from a small shared vocabulary plus one unique word."""
    texts = [
        " ".join(f"word{i % 60}" for i in range(start, start + 50))
        for start in range(count)
    ]
    return make_labelled_df(
        spark, [(f"{text} own{i}", ["news"] * (i % 2)) for i, text in enumerate(texts)]
    )


def test_forest_fit_does_not_shuffle_exploded_terms(spark, lemmatizer, no_broadcasts):
    with work_done(spark) as metrics:
        TopicClassifier(["news"], lemmatizer, **FAST_PARAMS).fit(
            make_long_texts(spark, 1000)
        )
    assert metrics["shuffled_rows"] < 1000 * 50


@pytest.mark.parametrize("branches", [["text"], ["genre"], BRANCHES])
def test_blockwise_entries_match_long_format_entries(spark, monkeypatch, branches):
    monkeypatch.setattr(bags, "_BLOCK_TERMS", 20)
    texts = ["a b", "a b b rare", "", "", "never seen", "unheard", "b a b new"]
    rows = [
        (doc_id, text.split(), [None, "news"][doc_id % 2])
        for doc_id, text in enumerate(texts)
    ]
    documents_df = create_small_dataframe(
        spark, rows, "_doc long, tokens array<string>, genre string"
    ).coalesce(1)
    fitted = Features.fit(documents_df.where("_doc < 3"), branches, ngram_max=2)
    vectors_df = fitted.gathered(documents_df)
    assert vectors_df.count() == len(texts)
    assert_rows(
        explode_entries(vectors_df), rows_of(fitted.entries(documents_df)), tolerance=0
    )


@pytest.fixture(scope="module")
def wordy_model(spark, lemmatizer):
    return TopicClassifier(["news"], lemmatizer, **FAST_PARAMS).fit(
        make_long_texts(spark)
    )


def test_transform_does_not_shuffle_exploded_terms(spark, wordy_model, no_broadcasts):
    with work_done(spark) as metrics:
        scored_rows = wordy_model.transform(make_long_texts(spark, 1000)).collect()
    assert (
        sorted(row.id for row in scored_rows) == list(range(1000))
        and metrics["shuffled_rows"] < 1000 * 50
    )


def test_small_batch_does_not_shuffle_vocabulary(spark, wordy_model):
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    ), work_done(spark) as metrics:
        assert len(wordy_model.transform(make_long_texts(spark, 1)).collect()) == 1
    assert metrics["shuffled_rows"] < wordy_model.features.vocabulary.count() / 2


def test_cross_validation_features_do_not_shuffle_exploded_terms(spark, no_broadcasts):
    documents_df = make_long_texts(spark, 1000).selectExpr(
        "id as _doc", "split(message, ' ') as tokens", "int(id % 5) as fold"
    )
    with work_done(spark) as metrics:
        CrossValidationFeatures(documents_df, ["text"], ngram_max=2, folds=5)
    assert metrics["shuffled_rows"] < 1000 * 50


def test_assigning_document_ids_shuffles_training_rows_once(spark, lemmatizer):
    with work_done(spark) as metrics:
        documents_df = TopicClassifier(["news"], lemmatizer).documents(
            make_long_texts(spark, 400)
        )
    assert (
        metrics["shuffled_rows"]
        == documents_df.select("_doc").distinct().count()
        == 400
    )


def test_predict_materializes_one_row_per_document(spark, wordy_model):
    with work_done(spark) as metrics:
        predictions = wordy_model.predict(
            make_long_texts(spark, 100), "message", "id"
        ).collect()
    assert metrics["written_rows"] == 100
    assert sorted(predictions) == sorted(
        wordy_model.transform(make_long_texts(spark, 100))
        .select("id", "predicted")
        .collect()
    )
