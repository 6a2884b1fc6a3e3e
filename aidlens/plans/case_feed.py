"""Full and incremental loads of the daily case feed."""

from pyspark.sql import DataFrame, SparkSession

from aidlens.operators.series import (
    COUNTY,
    county_reports,
    valid_date_rows,
    domestic_rows,
    latest_reports,
    invalid_date_rows,
)
from aidlens.schemas import CASE_REPORTS
from aidlens.sources.csv import read_csv
from aidlens.sources.files import content_digest
from aidlens.sources.store import StoredTable
from aidlens.workspace import materialize

REPORT_KEY = ("data_source_name", COUNTY, "report_date")

WEEK_PARTITION_EXPR = "floor(unix_date(report_date) / 7)"

_REQUIRED_COLUMNS = (
    "county_fips_number",
    "report_date",
    "people_positive_cases_count",
    "people_death_count",
    "country_short_name",
)


def unreadable_reports(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(spark, f"{target}/unreadable_reports")


def stage_case_feed(
    spark: SparkSession, cases_csv: str, stray_quotes: bool, *extra_columns: str
) -> DataFrame:
    """Materialize the feed's domestic rows in a staging table, so that reusing them does not re-parse the CSV."""
    feed = read_csv(
        spark,
        cases_csv,
        CASE_REPORTS,
        stray_quotes,
        required=(*_REQUIRED_COLUMNS, *extra_columns),
    )
    return materialize(domestic_rows(feed))


def ingest_case_feed(
    spark: SparkSession, cases_csv: str, target: str, stray_quotes: bool = False
) -> StoredTable:
    """Overwrite ``<target>/reports`` with the feed's typed domestic rows.

    Rows with invalid dates go to ``<target>/unreadable_reports``, which is also overwritten.
    """
    feed = stage_case_feed(spark, cases_csv, stray_quotes, "published_at")
    unreadable_reports(spark, target).replace(invalid_date_rows(feed))
    table = StoredTable(spark, f"{target}/reports")
    columns = (
        "county_fips_number",
        "report_date",
        "people_positive_cases_count",
        "people_death_count",
        "published_at",
    )
    table.replace(valid_date_rows(feed).select(*columns))
    return table


def merge_delivery(
    spark: SparkSession, delivery_csv: str, target: str, stray_quotes: bool = False
) -> StoredTable:
    """Upsert one delivery into ``<target>/current_reports``, keeping the latest report per source, county and day.

    Only the affected weekly partitions are read and rewritten. The merge is idempotent, and deliveries
    may arrive in any order. Rows with invalid dates are appended to ``<target>/unreadable_reports``
    once per delivery, which is identified by its content hash rather than its path.
    """
    feed = stage_case_feed(
        spark, delivery_csv, stray_quotes, "published_at", "data_source_name"
    )
    unreadable_reports(spark, target).append(
        invalid_date_rows(feed), content_digest(feed)
    )

    table = StoredTable(spark, f"{target}/current_reports", WEEK_PARTITION_EXPR)
    incoming = county_reports(feed)
    affected_weeks = table.slices_of(incoming)
    candidates = table.read_like(incoming, affected_weeks).unionByName(incoming)
    # No rebalance needed: deduplication has already partitioned the rows evenly by key.
    table.replace_slices(
        latest_reports(candidates, REPORT_KEY), affected_weeks, rebalance=False
    )
    return table
