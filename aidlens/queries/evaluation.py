"""Data splits and classification reports for the training set.

The reports evaluate a keyword baseline, which predicts a topic when the first word of its name occurs
in the message. It requires no training, and a trained model must outperform it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from aidlens.functions.sampling import assign_fold
from aidlens.ml.tuning import FOLDS
from aidlens.operators import metrics, statistics, topics
from aidlens.plans.training import is_test_row
from aidlens.queries.messages import CLEAN_CTES, clean_table


def _rows_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        clean_table(spark, data_dir)
        .filter(topics.is_valid())
        .groupBy("id")
        .agg(count("*").alias("row_count"))
    )


def _keyword_predictions(spark: SparkSession, data_dir: str) -> topics.TrainingSet:
    training_df, labels = topics.prepare_training_set(clean_table(spark, data_dir))
    return topics.TrainingSet(
        metrics.predict_by_keyword(training_df, "message", labels), labels
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message id to the train or test set using a reproducible random 80/20 split."""
    return _rows_per_id(spark, data_dir).withColumn(
        "side", when(is_test_row(), "test").otherwise("train")
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a cross-validation fold to each message id outside the test set."""
    return _rows_per_id(spark, data_dir).withColumn(
        "fold", when(~is_test_row(), assign_fold("id", folds=FOLDS))
    )


def label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for each label."""
    return metrics.report_by_label(*_keyword_predictions(spark, data_dir))


_METRICS_SQL = """
    count(*) FILTER (actual) AS support, count(*) FILTER (predicted) AS predicted_positives,
    count(*) FILTER (actual AND predicted) AS true_positives,
    coalesce(true_positives / nullif(predicted_positives, 0), 0) AS precision,
    coalesce(true_positives / nullif(support, 0), 0) AS recall,
    coalesce(2 * true_positives / nullif(support + predicted_positives, 0), 0) AS f1
"""

_PREDICTION_CTES = f"""
{CLEAN_CTES},
flags AS MATERIALIZED (
    SELECT row_key, label, digit > 0 AS actual, list_contains(words, split_part(label, '_', 1)) AS predicted
    FROM training_cells
    JOIN (SELECT row_key, regexp_extract_all(lower(coalesce(message, '')), '[a-z0-9]+') AS words FROM clean)
    USING (row_key)
),
report AS (SELECT label, {_METRICS_SQL} FROM flags GROUP BY label)
"""

LABEL_REPORT_SQL = f"WITH {_PREDICTION_CTES} SELECT * FROM report"


def report_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the micro, macro, weighted and per-sample averages of the classification metrics."""
    predictions_df, labels = _keyword_predictions(spark, data_dir)
    return metrics.average_report(
        predictions_df, metrics.report_by_label(predictions_df, labels)
    )


REPORT_AVERAGES_SQL = f"""
WITH {_PREDICTION_CTES}, parts AS (
    SELECT 'micro' AS average, 1 AS weight, {_METRICS_SQL} FROM flags
    UNION ALL BY NAME SELECT 'macro' AS average, 1 AS weight, * FROM report
    UNION ALL BY NAME SELECT 'weighted' AS average, support AS weight, * FROM report
    UNION ALL BY NAME SELECT 'samples' AS average, 1 AS weight, {_METRICS_SQL} FROM flags GROUP BY row_key
)
SELECT average, coalesce(sum(weight * precision) / sum(weight), 0) AS precision,
       coalesce(sum(weight * recall) / sum(weight), 0) AS recall, coalesce(sum(weight * f1) / sum(weight), 0) AS f1,
       coalesce(sum(support), 0)::BIGINT AS support
FROM (SELECT unnest(['micro', 'macro', 'weighted', 'samples']) AS average) LEFT JOIN parts USING (average)
GROUP BY average
"""


def subset_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of messages whose predicted labels exactly match the true labels."""
    return metrics.exact_match_share(_keyword_predictions(spark, data_dir).rows)


SUBSET_ACCURACY_SQL = f"""
WITH {_PREDICTION_CTES}
SELECT count(*) AS row_count,
       count(*) FILTER (row_key NOT IN (SELECT row_key FROM flags WHERE actual != predicted)) AS exact_rows,
       exact_rows / nullif(row_count, 0) AS accuracy
FROM clean WHERE is_valid
"""


def support_recall_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate label support with recall. A positive value means rare labels tend to have lower recall."""
    correlation_df = statistics.correlations(
        label_report(spark, data_dir), ["support"], ["recall"]
    )
    return correlation_df.select(
        col("pair_rows").cast("int").alias("label_count"), "correlation"
    )


SUPPORT_RECALL_CORR_SQL = f"""
WITH {_PREDICTION_CTES}
SELECT count(*)::INT AS label_count, nullif(corr(support, recall), 'NaN') AS correlation FROM report
"""


QUERIES = (
    train_test_split,
    kfold_assign,
    label_report,
    report_averages,
    subset_accuracy,
    support_recall_corr,
)
