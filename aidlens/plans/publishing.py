"""Publish the three catalog tables used by training and the study from the five CSV inputs."""

from pyspark.sql import SparkSession

from aidlens.operators.measures import measure_lookup
from aidlens.operators.messages import clean_messages, malformed_categories
from aidlens.operators.series import invalid_date_rows
from aidlens.plans.case_feed import stage_case_feed
from aidlens.plans.message_etl import land_message_exports
from aidlens.plans.regional_etl import (
    build_city_outcomes,
    stage_cities,
    stage_health_measures,
)
from aidlens.session import run_concurrently
from aidlens.sources.catalog import replace_tables


def publish_tables(
    spark: SparkSession,
    messages_csv: str,
    categories_csv: str,
    cases_csv: str,
    health_csv: str,
    cities_csv: str,
    messages_name: str,
    outcomes_name: str,
    lookup_name: str,
    folder: str | None = None,
    stray_quotes: bool = False,
) -> None:
    """Create or replace the cleaned message table, the outcome table and the measure lookup in the catalog.

    Malformed annotations and reports are quarantined in ``<messages_name>_rejected`` and
    ``<outcomes_name>_unreadable``. Data files are written under ``folder``, which defaults to the warehouse
    directory. If any step fails, all existing tables are left unchanged.
    """
    staging_tasks = [
        lambda: land_message_exports(spark, messages_csv, categories_csv, stray_quotes),
        lambda: stage_case_feed(spark, cases_csv, stray_quotes),
        lambda: stage_health_measures(spark, health_csv, stray_quotes),
        lambda: stage_cities(spark, cities_csv, stray_quotes),
    ]
    (messages, categories), feed, health, cities = run_concurrently(
        spark, staging_tasks
    )
    tables = {
        messages_name: clean_messages(messages, categories),
        f"{messages_name}_rejected": malformed_categories(categories),
        outcomes_name: build_city_outcomes(feed, health, cities),
        f"{outcomes_name}_unreadable": invalid_date_rows(feed),
        lookup_name: measure_lookup(health),
    }
    replace_tables(spark, tables, folder)
