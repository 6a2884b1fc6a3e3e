"""Check that each stream matches the batch result after a failure between writing and committing a micro-batch."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from aidlens.plans.case_feed import unreadable_reports
from aidlens.queries import messages, series
from aidlens.sources.inputs import input_path
from aidlens.streaming.counties import county_outcome_table, start_county_outcomes
from aidlens.streaming.messages import overview_table, start_corpus_overview
from aidlens.streaming.runner import Arrivals
from tests.odd_tables import MALFORMED_DATES, odd_tables
from tests.support import assert_matches_sql, assert_rows, write_parquet


@pytest.fixture
def run_stream(spark, tmp_path, stop_after):
    """Stream an edge-case table as three files, interrupt the job in the second micro-batch, then restart it."""

    def run(start_stream, table_name, static_input_path, stop_after_table):
        source_dir = tmp_path / "inbox"
        target = str(tmp_path / "target")
        rows = odd_tables()[table_name]

        def process_available_files():
            start_stream(
                spark,
                Arrivals(str(source_dir), files_per_batch=1),
                static_input_path,
                target,
            ).awaitTermination()

        write_parquet(source_dir / "0.parquet", table_name, rows[0::3])
        process_available_files()
        for index in (1, 2):
            write_parquet(source_dir / f"{index}.parquet", table_name, rows[index::3])
        stop_after(stop_after_table)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            process_available_files()
        process_available_files()
        return target

    return run


def test_corpus_overview(spark, odd_dir, run_stream):
    target = run_stream(
        start_corpus_overview,
        "messages",
        input_path(odd_dir, "message_categories"),
        "overview",
    )
    expected_sql = (
        f"SELECT * EXCLUDE (label_position) FROM ({messages.CORPUS_OVERVIEW_SQL})"
    )
    assert_matches_sql(overview_table(spark, target).read(), expected_sql, odd_dir)


def test_county_outcomes(spark, odd_dir, run_stream):
    target = run_stream(
        start_county_outcomes,
        "case_reports",
        input_path(odd_dir, "cities"),
        "first_dates",
    )
    assert_matches_sql(
        county_outcome_table(spark, target).read(), series.PERIOD_DELTA_SQL, odd_dir
    )
    assert unreadable_reports(spark, target).read().count() == len(MALFORMED_DATES) + 1


def test_late_arriving_first_case_updates_or_deletes_county_outcome(spark, tmp_path):
    cities_path = write_parquet(
        tmp_path / "cities.parquet", "cities", [{"county_fips": 1, "population": 10**6}]
    )

    def ingest_and_read_outcomes(batch_name, cases_by_day):
        base_report = {"country_short_name": "United States", "county_fips_number": 1}
        rows = [
            base_report
            | {"report_date": day, "people_positive_cases_count": cases_by_day[day]}
            for day in cases_by_day
        ]
        write_parquet(
            tmp_path / "inbox" / f"{batch_name}.parquet", "case_reports", rows
        )
        start_county_outcomes(
            spark, Arrivals(str(tmp_path / "inbox")), cities_path, str(tmp_path)
        ).awaitTermination()
        return (
            county_outcome_table(spark, str(tmp_path))
            .read()
            .select("first_date", "case1m", "case14")
        )

    on_time_cases = {
        "3/2/2020": 1,
        "5/26/2020": 10,
        "5/27/2020": 20,
        "6/9/2020": 50,
        "6/10/2020": 90,
    }
    assert_rows(
        ingest_and_read_outcomes("on-time", on_time_cases),
        [(date(2020, 3, 2), 90.0, 70.0)],
    )
    assert_rows(
        ingest_and_read_outcomes("late", {"3/1/2020": 1}),
        [(date(2020, 3, 1), 50.0, 40.0)],
    )
    assert_rows(ingest_and_read_outcomes("later", {"2/1/2020": 1}), [])


def corrupt_files(root_dir):
    """Overwrite the stored Parquet files with invalid bytes so that any later read of them fails."""
    for file in root_dir.glob("*/data/**/*.parquet"):
        file.write_bytes(b"spoiled")


def test_micro_batch_does_not_read_other_county_or_week_partitions(spark, tmp_path):
    city_rows = [{"county_fips": id, "population": 9} for id in (1, 2)]
    cities_path = write_parquet(tmp_path / "cities.parquet", "cities", city_rows)

    def ingest_and_list_outcome_files(county, year):
        corrupt_files(tmp_path)
        base_report = {
            "country_short_name": "United States",
            "county_fips_number": county,
            "people_positive_cases_count": 1,
        }
        rows = [
            base_report | {"report_date": f"{day}/{year}"}
            for day in ("3/2", "5/27", "6/10")
        ]
        write_parquet(tmp_path / "inbox" / f"{county}.parquet", "case_reports", rows)
        start_county_outcomes(
            spark, Arrivals(str(tmp_path / "inbox")), cities_path, str(tmp_path)
        ).awaitTermination()
        return set(county_outcome_table(spark, str(tmp_path)).read().inputFiles())

    assert (
        set()
        < ingest_and_list_outcome_files(1, 2020)
        < ingest_and_list_outcome_files(2, 2021)
    )
