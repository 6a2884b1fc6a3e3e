"""End-to-end tests of the batch jobs, from CSV exports to stored tables, including reruns after an interruption."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from aidlens.plans.case_feed import ingest_case_feed, merge_delivery, unreadable_reports
from aidlens.plans.regional_etl import lookup_table, run_regional_etl
from aidlens.plans.study import (
    read_study_table,
    run_outcome_study,
    assign_holdout_split,
)
from aidlens.queries import measures, outcomes, series
from tests.odd_tables import MALFORMED_DATES, odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    rows_of,
    run_sql,
    write_export,
)

MALFORMED_REPORTS = [(text,) for text in [*MALFORMED_DATES, "pending"]]


@pytest.fixture
def exports(tmp_path):
    return lambda *table_names: [
        write_export(tmp_path / f"{name}.csv", name, odd_tables()[name])
        for name in table_names
    ]


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def test_case_feed_ingest(spark, odd_dir, exports, target):
    table = ingest_case_feed(spark, *exports("case_reports"), target)
    expected_sql = f"SELECT * EXCLUDE (data_source_name) FROM ({series.DOMESTIC_ROWS_SQL}) WHERE report_date IS NOT NULL"
    assert_rows(table.read(), rows_of(run_sql(expected_sql, odd_dir)))
    assert_rows(
        unreadable_reports(spark, target).read().select("report_date"),
        MALFORMED_REPORTS,
    )


def report(report_date, cases, hour, source="Office"):
    return {
        "country_short_name": "United States",
        "county_fips_number": 1,
        "data_source_name": source,
        "report_date": report_date,
        "people_positive_cases_count": cases,
        "published_at": datetime(2020, 8, 1, hour),
    }


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 1, 0)])
def test_merge_delivery_is_order_independent_and_idempotent(
    spark, tmp_path, target, stop_after, order
):
    deliveries = [
        [
            report("2020-03-01", 9, hour=1),
            report("2020-06-01", None, hour=5),
            report("soon", 1, hour=1),
        ],
        [
            report("3/1/2020", None, hour=2),
            report("3/1/2020", 4, hour=1, source="office"),
            report(None, 1, hour=1),
        ],
        [report("6/1/2020", 2, hour=5), report("6/1/2020", 70, hour=4)],
    ]
    paths = [
        write_export(tmp_path / f"{index}.csv", "case_reports", deliveries[index])
        for index in order
    ]
    stop_after("unreadable_reports")
    with pytest.raises(InterruptedError):
        merge_delivery(spark, paths[0], target)

    for path in paths:
        table = merge_delivery(spark, path, target)
    expected = [
        ("Office", date(2020, 3, 1), None),
        ("office", date(2020, 3, 1), 4),
        ("Office", date(2020, 6, 1), 2),
    ]
    assert_rows(
        table.read().select("data_source_name", "report_date", "cases"), expected
    )
    assert_rows(
        unreadable_reports(spark, target).read().select("report_date"),
        [("soon",), (None,)],
    )


def test_malformed_rows_are_stored_once_per_distinct_delivery_at_same_path(
    spark, tmp_path, target
):
    for report_date in ("2020-03-01", "2020-03-02", "2020-03-01"):
        rows = [report(report_date, 1, hour=1), report("soon", 1, hour=1)]
        merge_delivery(
            spark, write_export(tmp_path / "latest.csv", "case_reports", rows), target
        )
    assert_rows(
        unreadable_reports(spark, target).read().select("report_date"), [("soon",)] * 2
    )


def test_merge_delivery_does_not_rewrite_other_week_partitions(spark, tmp_path, target):
    def merge_and_list_files(report_date):
        path = write_export(
            tmp_path / f"{report_date}.csv",
            "case_reports",
            [report(report_date, 1, hour=1)],
        )
        return set(merge_delivery(spark, path, target).read().inputFiles())

    assert merge_and_list_files("2020-03-01") < merge_and_list_files("2020-06-01")


def test_regional_etl_and_study(spark, odd_dir, exports, target, stop_after):
    cases_path, health_path, cities_path = exports(
        "case_reports", "health_measures", "cities"
    )
    stop_after("measure_lookup")
    with pytest.raises(InterruptedError):
        run_regional_etl(spark, cases_path, health_path, cities_path, target)

    table = run_regional_etl(
        spark, cases_path, "gone", cities_path, target, measures=()
    )
    lookup = lookup_table(spark, target)
    assert_matches_sql(table.read(), outcomes.OUTCOME_ROWS_SQL, odd_dir)
    assert_matches_sql(lookup.read(), measures.DISTINCT_LOOKUP_SQL, odd_dir)
    assert_rows(
        unreadable_reports(spark, target).read().select("report_date"),
        MALFORMED_REPORTS,
    )

    study = run_outcome_study(spark, table.path, lookup.path, f"{target}/study")
    for name, sql in {
        "shape": outcomes.TABLE_SHAPE_SQL,
        "measures_per_category": measures.MEASURES_PER_CATEGORY_SQL,
        "target_correlations": outcomes.TARGET_CORRELATIONS_SQL,
        "histograms": outcomes.NUMERIC_HISTOGRAMS_SQL,
        "first_date_histogram": outcomes.DATE_HISTOGRAM_SQL,
    }.items():
        assert_matches_sql(read_study_table(study, name), sql, odd_dir)
    (summary,), (row_counts,), coefficients, significant_measures = (
        read_study_table(study, name).collect()
        for name in ("fit_summary", "rows_used", "coefficients", "significant_measures")
    )
    assert summary.observations == row_counts.fitted_rows
    significant_terms = {row.term.upper() for row in coefficients if row.p_value < 0.05}
    assert {row.measureid for row in significant_measures} == significant_terms - {
        "CONST",
        "DENSITY",
    }


def test_holdout_split_assigns_duplicate_rows_independently(spark):
    columns = (
        "city",
        "county_fips",
        "state_id",
        "density",
        "case1m",
        "death1m",
        "case14",
        "death14",
    )
    duplicates_df = spark.range(3000).select([lit(1).alias(name) for name in columns])
    assert assign_holdout_split(duplicates_df).filter(
        "held_out"
    ).count() == pytest.approx(900, abs=100)
