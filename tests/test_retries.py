"""Check that results are unchanged when tasks fail partway through and are retried."""

import numpy as np
from pyspark import TaskContext

from aidlens.ml.forest import ForestSettings, fit_forests
from aidlens.operators.joins import salted_join
from aidlens.operators.partitioning import with_global_row_number, with_row_key
from aidlens.sources.store import StoredTable
from tests.support import assert_rows, rows_of


def inject_task_failures(df):
    """Return the same rows, making each task fail once after its first batch and reverse each batch on retry."""

    def fail_then_reverse(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch
                raise ConnectionError("lost on purpose")
            yield batch.take(np.arange(len(batch))[::-1])

    return df.mapInArrow(fail_then_reverse, df.schema)


def test_retried_write_does_not_lose_or_duplicate_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(inject_task_failures(spark.range(0, 100, 1, 2)))
    assert_rows(table.read(), zip(range(100)))


def test_row_keys_stay_unique_and_row_numbers_contiguous_after_retries(spark):
    df = inject_task_failures(spark.range(0, 100, 1, 2))
    assert with_row_key(df, "key").select("key").distinct().count() == 100
    assert_rows(
        with_global_row_number(df, ["id"], "position"), zip(range(100), range(100))
    )


def test_salted_join_preserves_rows_after_retries(spark):
    df = spark.range(0, 300, 1, 2).selectExpr("least(id, 9) as id")
    lookup_df = spark.range(10)
    assert_rows(salted_join(inject_task_failures(df), lookup_df, ["id"]), rows_of(df))


def test_forest_training_is_deterministic_across_retries(spark):
    documents = spark.range(0, 200, 1, 2).selectExpr(
        "id as _doc", "if(id % 3 = 1 or id % 7 = 0, array('flood'), array()) as topics"
    )
    features = documents.selectExpr(
        "_doc", "_doc % 3 as feature", "_doc / 700 + 0.01D as value"
    )
    baseline, retried = (
        fit_forests(*inputs, ["flood"], ForestSettings(max_depth=1))
        for inputs in [
            (documents, features),
            (inject_task_failures(documents), inject_task_failures(features)),
        ]
    )
    assert baseline.nodes.equals(retried.nodes)
