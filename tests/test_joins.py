import pytest
from pyspark.sql.functions import lit, spark_partition_id

from aidlens.operators import joins
from aidlens.operators.messages import clean_messages
from aidlens.session import temporary_settings
from tests.support import assert_rows, encode_categories, physical_plan, rows_of


def get_partition_sizes(df):
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows are identical and some join keys are null."""
    return spark.range(0, 8000, 1, 16).selectExpr(
        "case when id % 2 = 0 then 7 when id % 101 != 0 then id % 500 end as key",
        "if(id % 2 = 0, 0, id) as value",
    )


@pytest.fixture
def lookup(spark):
    return spark.range(450).selectExpr("int(id % 400) as key", "id as detail")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    assert_rows(
        joins.salted_join(skewed, lookup, ["key"], how),
        rows_of(skewed.join(lookup, "key", how)),
    )


def test_salted_join_spreads_left_hot_key_across_partitions(skewed, lookup):
    sizes = get_partition_sizes(joins.salted_join(skewed, lookup, ["key"], "left_semi"))
    assert max(sizes) < 0.3 * sum(sizes)


def test_salted_join_spreads_right_hot_key_across_partitions(skewed, lookup):
    joined_df = joins.salted_join(lookup, skewed, ["key"])
    assert_rows(joined_df, rows_of(lookup.join(skewed, "key")))
    sizes = get_partition_sizes(joined_df)
    assert max(sizes) < 0.3 * sum(sizes)


def test_salted_join_emits_each_pair_once_when_both_sides_are_skewed(spark):
    left, right = (
        spark.range(60).selectExpr("least(id, 9) as key", f"id as {name}")
        for name in ("left", "right")
    )
    assert_rows(
        joins.salted_join(left, right, ["key"]), rows_of(left.join(right, "key"))
    )


def test_fits_broadcast_skips_large_table_scan_and_respects_lower_threshold(
    spark, lookup
):
    assert not joins.fits_broadcast(
        spark.range(10**12).selectExpr("int(raise_error('it was read')) as key")
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not joins.fits_broadcast(lookup)


def test_lookup_join_with_small_input_does_not_shuffle_large_table(spark):
    large_df = spark.range(10**5).selectExpr("id as key", "id * 2 as detail")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        joined_df = joins.lookup_join(
            spark.range(-1, 3).selectExpr("least(id, 1) as key"), large_df, "key"
        )
        assert "100000" not in physical_plan(joined_df)
        assert_rows(joined_df, [(0, 0), (1, 2), (1, 2)])


def test_lookup_is_broadcast_only_within_size_limit(skewed, lookup, monkeypatch):
    assert "SortMergeJoin" not in physical_plan(
        joins.skew_aware_join(skewed, lookup, ["key"])
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    assert "SortMergeJoin" in physical_plan(
        joins.skew_aware_join(skewed, lookup, ["key"])
    )


def test_fits_broadcast_measures_bytes_not_rows(spark):
    assert not joins.fits_broadcast(
        spark.range(70).selectExpr("repeat(string(id % 10), 1000000) as text")
    )


def test_salted_join_rejects_unsupported_join_type(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(skewed, lookup, ["key"], "full")


def test_clean_messages_spreads_skewed_id_across_partitions(spark, no_broadcasts):
    messages = spark.range(0, 8000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) as id",
        "string(id) as message",
        "'' as original",
        "'news' as genre",
    )
    categories = spark.range(8000).withColumn(
        "categories", lit(encode_categories(related=1))
    )
    sizes = get_partition_sizes(clean_messages(messages, categories))
    assert sum(sizes) == 8000 and max(sizes) < 0.3 * 8000
