"""ETL pipeline that builds the outcome table from the case feed, health measures and city reference data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aidlens.operators.joins import skew_aware_join
from aidlens.operators.measures import (
    PLACE_COLUMNS,
    USED_HEALTH_COLUMNS,
    city_level_rows,
    city_profiles,
    measure_lookup,
    measure_names,
)
from aidlens.operators.series import (
    COUNTY,
    county_outcomes,
    county_populations,
    county_reports,
    invalid_date_rows,
)
from aidlens.plans.case_feed import stage_case_feed, unreadable_reports
from aidlens.schemas import CITIES, HEALTH_MEASURES, MEASURES, OUTCOMES
from aidlens.session import run_concurrently
from aidlens.sources.csv import read_csv, read_through_copy
from aidlens.sources.store import StoredTable
from aidlens.workspace import materialize


def outcome_table(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(spark, f"{target}/outcomes")


def lookup_table(spark: SparkSession, target: str) -> StoredTable:
    return StoredTable(spark, f"{target}/measure_lookup")


def build_city_outcomes(
    cases_df: DataFrame,
    health_df: DataFrame,
    cities_df: DataFrame,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Join each city's health measures to its county's outcomes at day 100."""
    tasks = [
        lambda: city_profiles(health_df, cities_df, measures),
        lambda: materialize(
            county_outcomes(county_reports(cases_df), county_populations(cities_df))
        ),
    ]
    profiles_df, outcomes_df = run_concurrently(cases_df.sparkSession, tasks)
    return skew_aware_join(profiles_df, outcomes_df, [COUNTY]).select(
        *profiles_df.columns, "first_date", *OUTCOMES
    )


def run_regional_etl(
    spark: SparkSession,
    cases_csv: str,
    health_csv: str,
    cities_csv: str,
    target: str,
    measures: Sequence[str] = MEASURES,
    stray_quotes: bool = False,
) -> StoredTable:
    """Build ``<target>/outcomes`` and ``<target>/measure_lookup`` from the three CSV inputs.

    Both tables are fully overwritten, as is ``<target>/unreadable_reports``. The health measures
    rarely change, so they are read from a cache at ``<target>/health_copy``, created on the first
    run. If ``measures`` is empty, every city-level measure gets a column.
    """
    staging_tasks = [
        lambda: stage_case_feed(spark, cases_csv, stray_quotes),
        lambda: stage_health_measures(
            spark, health_csv, stray_quotes, f"{target}/health_copy"
        ),
        lambda: stage_cities(spark, cities_csv, stray_quotes),
    ]
    cases_df, health_df, cities_df = run_concurrently(spark, staging_tasks)
    unreadable_reports(spark, target).replace(invalid_date_rows(cases_df))
    return store_outcomes(cases_df, health_df, cities_df, target, measures)


def store_outcomes(
    cases_df: DataFrame,
    health_df: DataFrame,
    cities_df: DataFrame,
    target: str,
    measures: Sequence[str] = MEASURES,
) -> StoredTable:
    """Overwrite ``<target>/outcomes`` and ``<target>/measure_lookup`` from already loaded DataFrames."""
    lookup = lookup_table(cases_df.sparkSession, target)
    outcomes = outcome_table(cases_df.sparkSession, target)
    lookup.replace(measure_lookup(health_df))
    outcomes.replace(
        build_city_outcomes(
            cases_df, health_df, cities_df, measures or measure_names(lookup.read())
        )
    )
    return outcomes


def stage_health_measures(
    spark: SparkSession, source: str, stray_quotes: bool, cache: str | None = None
) -> DataFrame:
    """Stage the city-level health measures in a scratch table, reading through the ``cache`` path if given."""
    read_args = (HEALTH_MEASURES, stray_quotes, USED_HEALTH_COLUMNS)
    if cache:
        health_df = read_through_copy(
            spark, source, cache, *read_args, compression="gzip"
        ).rows
    else:
        health_df = read_csv(spark, source, *read_args)
    return materialize(city_level_rows(health_df))


def stage_cities(spark: SparkSession, cities_csv: str, stray_quotes: bool) -> DataFrame:
    """Stage the required columns of the city reference data in a scratch table."""
    pruned_schema = StructType(
        [CITIES[name] for name in (*PLACE_COLUMNS, "county_name", "population")]
    )
    return materialize(read_csv(spark, cities_csv, pruned_schema, stray_quotes))
