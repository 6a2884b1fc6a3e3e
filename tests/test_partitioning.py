import pytest
from pyspark.sql.functions import col, desc

from aidlens.operators import partitioning
from aidlens.session import temporary_settings
from aidlens.sources.inputs import create_small_dataframe
from tests.support import assert_rows, physical_plan


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(1000).selectExpr("string(id * 7919 % 1000) as name")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = partitioning.with_global_row_number(
            df, ["name"], "position", start=1
        )
    assert len(numbered_df.inputFiles()) > 1
    assert_rows(
        numbered_df,
        [
            (name, row_number)
            for row_number, name in enumerate(sorted(map(str, range(1000))), start=1)
        ],
    )


def test_duplicate_index_is_contiguous_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "_COPIES_PER_TASK", 3)
    df = create_small_dataframe(
        spark, [("a",)] * 7 + [(None,)] * 3 + [("b",)], "name string"
    )
    expected = [
        (name, index)
        for name, count in [("a", 7), (None, 3), ("b", 1)]
        for index in range(count)
    ]
    assert_rows(partitioning.with_duplicate_index(df, "copy"), expected)


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    top_df = partitioning.top_n_per_group(df, "group", [desc("id")], 2, "rank")
    assert_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "row_number(), 2, Partial" in physical_plan(top_df)
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        partitioning.top_n_per_group(df, "group", ["id"], 5000, "rank")
