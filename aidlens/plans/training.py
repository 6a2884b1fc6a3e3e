"""Pipelines that train and publish a topic classifier from the stored message table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from aidlens.functions.sampling import DEFAULT_SEED, is_held_out
from aidlens.ml.classifier import (
    TopicClassifier,
    TopicModel,
    load_report,
    publish_model,
)
from aidlens.ml.comparison import CONTENDERS, compare_classifiers
from aidlens.ml.tuning import TARGET_RECALL, search_grid, tune_thresholds
from aidlens.operators.lemmas import Lemmatizer
from aidlens.operators.metrics import average_report, exact_match_share, report_by_label
from aidlens.operators.topics import TrainingSet, count_positives, prepare_training_set
from aidlens.schemas import NOUN_LEMMAS
from aidlens.sources.catalog import read_table
from aidlens.sources.inputs import create_small_dataframe
from aidlens.workspace import materialize

TEST_FRACTION = 0.2


def is_test_row(seed: int = DEFAULT_SEED) -> Column:
    """Return a predicate that assigns a random 20% of message ids to the test set."""
    return is_held_out("id", share=TEST_FRACTION, seed=seed)


def read_training_set(spark: SparkSession, table: str) -> TrainingSet:
    """Load the training set from the clean message table, given by path or catalog name."""
    return prepare_training_set(read_table(spark, table))


def build_classifier(
    dataset: TrainingSet, lemmas_path: str | None, **params
) -> TopicClassifier:
    """Build a classifier for the dataset's labels, using the Parquet lemma dictionary at ``lemmas_path`` if given."""
    spark = dataset.rows.sparkSession
    if lemmas_path is None:
        lemmas_df = create_small_dataframe(spark, [], NOUN_LEMMAS.toDDL())
    else:
        lemmas_df = spark.read.schema(NOUN_LEMMAS).parquet(lemmas_path)
    return TopicClassifier(dataset.labels, Lemmatizer(lemmas_df), **params)


def fit_and_publish(
    dataset: TrainingSet, lemmas_path: str | None, model_path: str, **params
) -> TopicModel:
    """Fit on all rows with fixed hyperparameters and publish the model, e.g. for serving after tuning."""
    model = build_classifier(dataset, lemmas_path, **params).fit(dataset.rows)
    publish_model(model, model_path)
    return model


def run_training(
    spark: SparkSession, table: str, lemmas_path: str, model_path: str, **params
) -> DataFrame:
    """Tune and fit on 80% of the messages, evaluate on the rest, and publish the model.

    The ``search``, ``labels`` and ``averages`` reports are published with the model. Returns the ``labels`` report.
    """
    dataset = read_training_set(spark, table)
    classifier = build_classifier(dataset, lemmas_path, **params)
    held_out = is_test_row(classifier.getOrDefault("seed"))
    search = search_grid(classifier, dataset.rows.filter(~held_out))

    test_df = dataset.rows.filter(held_out).select("message", "topics")
    predictions_df = materialize(
        search.model.transform(test_df).select("topics", "predicted")
    )
    exact_match = exact_match_share(predictions_df).first()
    report_df = report_by_label(predictions_df, dataset.labels)
    run_metadata = {
        "test_rows": lit(exact_match.row_count).cast("long"),
        "subset_accuracy": lit(exact_match.accuracy or 0.0),
        "ngram_max": lit(search.best.ngram_max),
        "min_split": lit(search.best.min_split),
    }
    reports = {
        "search": search.trials,
        "labels": count_positives(dataset.rows)
        .join(report_df, "label")
        .withColumns(run_metadata),
        "averages": average_report(predictions_df, report_df),
    }
    publish_model(search.model, model_path, reports)
    return load_report(spark, model_path, "labels")


def run_model_selection(
    spark: SparkSession,
    table: str,
    lemmas_path: str,
    model_path: str,
    learners: Sequence[str] = CONTENDERS,
    **params,
) -> DataFrame:
    """Rank learners and feature sets by held-out recall, refit the best on all messages, and publish the model.

    Returns the ``comparison`` report, which is published with the model.
    """
    dataset = read_training_set(spark, table)
    classifier = build_classifier(dataset, lemmas_path, **params)
    split_df = dataset.rows.withColumn(
        "held_out", is_test_row(classifier.getOrDefault("seed"))
    )
    ranking_df, best_classifier = compare_classifiers(classifier, split_df, learners)
    publish_model(
        best_classifier.fit(dataset.rows), model_path, {"comparison": ranking_df}
    )
    return ranking_df


def run_recall_tuning(
    spark: SparkSession,
    table: str,
    lemmas_path: str,
    model_path: str,
    target_recall: float = TARGET_RECALL,
    **params,
) -> DataFrame:
    """Fit on 80% of the messages, lower each label's decision threshold using the rest, and publish the tuned model.

    Returns the ``thresholds`` report, which is published with the model.
    """
    dataset = read_training_set(spark, table)
    classifier = build_classifier(dataset, lemmas_path, **params)
    held_out = is_test_row(classifier.getOrDefault("seed"))
    model = classifier.fit(dataset.rows.filter(~held_out))
    predictions_df = model.transform(
        dataset.rows.filter(held_out).select("message", "topics")
    )
    thresholds_df = tune_thresholds(predictions_df, dataset.labels, target_recall)
    report_df = materialize(count_positives(dataset.rows).join(thresholds_df, "label"))
    thresholds = dict(report_df.select("label", "threshold").collect())
    publish_model(
        model.with_thresholds(thresholds), model_path, {"thresholds": report_df}
    )
    return report_df
