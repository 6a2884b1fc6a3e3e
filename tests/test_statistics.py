import math

import numpy as np
import pandas as pd

from aidlens.operators import statistics
from aidlens.sources.inputs import create_small_dataframe
from tests.support import assert_rows


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.normal(1e6, 1, (300, 3)).cumsum(axis=1), columns=list("abc"))
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    df = create_small_dataframe(
        spark, pdf.itertuples(index=False), "a double, b double, c double"
    ).repartition(5)
    expected = [
        (a, b, len(pdf[[a, b]].dropna()), pdf[a].corr(pdf[b]))
        for a in "abc"
        for b in "abc"
    ]
    assert_rows(statistics.correlations(df, "abc", "abc"), expected)


def test_correlation_is_null_for_constant_or_all_null_column(spark):
    df = spark.range(0, 100, 1, 7).selectExpr(
        "id", "0.1D as constant", "double(null) as absent"
    )
    assert_rows(
        statistics.correlations(df, ["id"], ["constant", "absent"]),
        [("id", "constant", 100, None), ("id", "absent", 0, None)],
    )


def test_histograms_match_numpy(spark):
    columns = {
        "edges": [*range(11), None],
        "constant": [1.0] * 11 + [math.nan],
        "gaps": [0.0] * 11 + [5.0],
        "absent": [None] * 12,
    }
    df = create_small_dataframe(
        spark,
        zip(*columns.values()),
        "edges long, constant double, gaps double, absent double",
    )
    expected = []
    for name in ("edges", "constant", "gaps"):
        counts, edges = np.histogram(pd.Series(columns[name]).dropna())
        expected += [
            (name, bin_index, edges[bin_index], edges[bin_index + 1], count)
            for bin_index, count in enumerate(counts)
        ]
    assert_rows(statistics.compute_histograms(df, list(columns)), expected)


def test_get_first_rows_sorts_nulls_last_and_keeps_duplicates(spark):
    df = create_small_dataframe(
        spark,
        [("b", None), (None, 0), ("b", 2), ("Z", 9), ("b", 2)],
        "name string, size int",
    )
    expected = [(1, "Z", 9), (2, "b", 2), (3, "b", 2), (4, "b", None)]
    assert_rows(statistics.get_first_rows(df, ["name", "size"], 4), expected)
