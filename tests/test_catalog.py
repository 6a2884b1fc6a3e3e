import pytest

from aidlens.plans.publishing import publish_tables
from aidlens.plans.training import read_training_set
from aidlens.queries import measures, messages, outcomes
from tests.odd_tables import LABEL_KEYWORDS, MALFORMED_DATES, odd_tables
from tests.support import assert_matches_sql, write_export

INPUTS = ("messages", "message_categories", "case_reports", "health_measures", "cities")
HEADERS = {
    "DATA_YEAR": "Year",
    "GEO_SOURCE": "source",
    "TIME_ZONE": "timezone",
    "PUBLISHED_AT": "unused",
}


def test_publishes_csv_files_with_source_headers_as_catalog_tables(
    spark, odd_dir, tmp_path
):
    files = [
        write_export(tmp_path / f"{name}.csv", name, odd_tables()[name], HEADERS)
        for name in INPUTS
    ]
    publish_tables(spark, *files, "clean", "places", "lookup")
    assert_matches_sql(spark.table("clean"), messages.CLEAN_MESSAGES_SQL, odd_dir)
    assert_matches_sql(
        spark.table("clean_rejected"), messages.VALIDATE_CATEGORIES_SQL, odd_dir
    )
    assert_matches_sql(spark.table("places"), outcomes.OUTCOME_ROWS_SQL, odd_dir)
    assert_matches_sql(spark.table("lookup"), measures.DISTINCT_LOOKUP_SQL, odd_dir)
    assert spark.table("places_unreadable").count() == len(MALFORMED_DATES) + 1
    assert read_training_set(spark, "clean").labels == list(LABEL_KEYWORDS)
