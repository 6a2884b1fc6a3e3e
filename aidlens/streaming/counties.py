"""Streaming job that updates each county's day-100 outcomes as daily reports arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, date_add, explode
from pyspark.sql.streaming import StreamingQuery

from aidlens.operators import series
from aidlens.operators.series import COUNTY, GROWTH_DAYS, OUTCOME_DAY
from aidlens.plans.case_feed import WEEK_PARTITION_EXPR, unreadable_reports
from aidlens.schemas import CASE_REPORTS, CITIES
from aidlens.sources.store import KEY_BUCKETS, StoredTable, hash_bucket
from aidlens.streaming.runner import Arrivals, start_foreach_batch
from aidlens.workspace import materialize

# A county's outcomes can only be changed by a report for its first-case date or one of these snapshot days.
_SNAPSHOT_DAYS = (OUTCOME_DAY - GROWTH_DAYS, OUTCOME_DAY)


def county_outcome_table(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(spark, f"{target}/county_outcomes")


def start_county_outcomes(
    spark: SparkSession,
    feed: Arrivals,
    cities_path: str,
    target: str,
    buckets: int = KEY_BUCKETS,
) -> StreamingQuery:
    """Start a stream that incrementally maintains ``<target>/county_outcomes`` over all reports received.

    A late-arriving report with an earlier first case shifts both snapshot dates, so any past date may
    be needed again. The history is therefore kept in a table rather than in per-county streaming state,
    which could grow too large for a hot key. Each micro-batch recomputes only the affected counties,
    reading only their hash buckets and the weekly partitions that contain their snapshot dates. Every
    step is idempotent.
    """
    bucket_expr = hash_bucket(COUNTY, buckets)
    outcomes = StoredTable(spark, county_outcome_table(spark, target).path, bucket_expr)
    first_dates = StoredTable(spark, f"{target}/first_dates", bucket_expr)
    history = StoredTable(spark, f"{target}/report_history", WEEK_PARTITION_EXPR)
    populations = materialize(
        series.county_populations(spark.read.schema(CITIES).parquet(cities_path))
    )
    outcomes.adopt()
    first_dates.adopt()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reports = series.county_reports(batch_df).select(*series.COUNT_COLUMNS)
        unreadable_reports(spark, target).append(
            series.invalid_date_rows(batch_df), batch_id=batch_id
        )
        history.append(reports, batch_id=batch_id)

        batch_buckets = first_dates.slices_of(reports)
        batch_dates = series.first_case_dates(reports)
        stored_dates = first_dates.read_like(
            batch_dates, batch_buckets
        ).withColumnRenamed("first_date", "known_date")
        new_dates = batch_dates.join(stored_dates, COUNTY, "left").filter(
            "known_date is null or first_date < known_date"
        )
        first_date_updates = materialize(new_dates.select(COUNTY, "first_date"))
        _replace_counties(first_dates, first_date_updates, first_date_updates)

        snapshot_reports = series.snapshots(
            reports, first_dates.read(batch_buckets), (0, *_SNAPSHOT_DAYS)
        )
        affected_counties = materialize(
            snapshot_reports.select(COUNTY, "first_date").distinct()
        )
        date_col = explode(
            array([date_add("first_date", day) for day in _SNAPSHOT_DAYS])
        ).alias("report_date")
        history_df = history.read(history.slices_of(affected_counties.select(date_col)))
        _replace_counties(
            outcomes,
            affected_counties,
            series.county_outcomes(history_df, populations, affected_counties),
        )

    return start_foreach_batch(
        feed.read(spark, CASE_REPORTS),
        feed,
        f"{outcomes.path}/checkpoint",
        process_batch,
    )


def _replace_counties(
    table: StoredTable, counties: DataFrame, updates_df: DataFrame
) -> None:
    partitions = table.slices_of(counties)
    unchanged_df = table.read_like(updates_df, partitions).join(
        counties.select(COUNTY), COUNTY, "left_anti"
    )
    table.replace_slices(unchanged_df.unionByName(updates_df), partitions)
