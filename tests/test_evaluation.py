import math
from collections import Counter

import pytest

from aidlens.functions.sampling import assign_fold, is_held_out
from aidlens.queries import evaluation
from aidlens.queries.messages import TRAINING_SET_SQL
from aidlens.sources.inputs import create_small_dataframe
from tests.support import rows_of, run_sql


@pytest.fixture
def scored(spark):
    rows = [(["a", "b"], ["a"]), (["a"], ["a"]), ([], []), (["b"], ["b", "a"])]
    return create_small_dataframe(
        spark, rows, "topics array<string>, predicted array<string>"
    )


def is_within_sampling_tolerance(count, fraction, total):
    return abs(count - fraction * total) <= 1.6 * math.sqrt(total) + 1


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_holdout_and_fold_assignments_are_uniform(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    splits = sorted(evaluation.train_test_split(spark, data_dir).collect())
    folds = sorted(evaluation.kfold_assign(spark, data_dir).collect())
    counts_by_id = sorted(
        rows_of(
            run_sql(
                f"SELECT id, count(*) FROM ({TRAINING_SET_SQL}) GROUP BY id", data_dir
            )
        )
    )
    assert [row[:2] for row in splits] == [row[:2] for row in folds] == counts_by_id

    held_out = [row.side == "test" for row in splits]
    assert held_out == [row.fold is None for row in folds]
    midpoint = len(held_out) // 2
    assert all(
        is_within_sampling_tolerance(sum(subset), 0.2, len(subset))
        for subset in (held_out, held_out[:midpoint], held_out[midpoint:])
    )
    fold_sizes = Counter(row.fold for row in folds if row.fold is not None)
    assert all(
        is_within_sampling_tolerance(fold_sizes[fold], 0.2, fold_sizes.total())
        for fold in range(5)
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def collect_assignments(num_partitions, seed):
        assignment_cols = [
            is_held_out("id", share=0.3, seed=seed),
            assign_fold("id", folds=5, seed=seed),
        ]
        return sorted(
            spark.range(500)
            .repartition(num_partitions)
            .select("id", *assignment_cols)
            .collect()
        )

    assert (
        collect_assignments(1, seed=1)
        == collect_assignments(7, seed=1)
        != collect_assignments(7, seed=2)
    )
