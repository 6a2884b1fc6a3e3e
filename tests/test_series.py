from datetime import date

import pytest
from pyspark.sql.functions import col

from aidlens.functions.values import date_string_variants, parse_date
from aidlens.operators import measures, series
from aidlens.queries import measures as measure_queries
from aidlens.queries import series as series_queries
from aidlens.session import temporary_settings
from aidlens.sources.inputs import create_small_dataframe
from tests.odd_tables import MALFORMED_DATES
from tests.support import assert_rows, physical_plan


def parse_dates(spark, date_strings):
    return [
        day
        for (day,) in create_small_dataframe(spark, zip(date_strings), "text string")
        .select(parse_date(col("text")))
        .collect()
    ]


def test_parse_date_accepts_only_valid_iso_and_us_dates(spark):
    invalid_dates = [
        *MALFORMED_DATES,
        "2021-02-29",
        "0000-01-01",
        "2020-06-01T00",
        "+2020-06-01",
        "0/1/2020",
        "٦/١/٢٠٢٠",
    ]
    assert parse_dates(spark, invalid_dates) == [None] * len(invalid_dates)
    valid_dates = {
        "2020-02-29": date(2020, 2, 29),
        "12/31/1999": date(1999, 12, 31),
        "0001-01-01": date.min,
    }
    assert parse_dates(spark, valid_dates) == list(valid_dates.values())


@pytest.mark.parametrize(
    ("day", "spellings"), [(date(2020, 6, 1), 5), (date(2020, 12, 25), 2)]
)
def test_date_string_variants_round_trip(spark, day, spellings):
    assert parse_dates(spark, date_string_variants(day)) == [day] * spellings


def test_county_outcomes_match_hand_computed_values(spark):
    daily_counts = [
        (date(2020, 2, 29), 0, 0),
        (date(2020, 3, 1), 1, 0),
        (date(2020, 5, 26), 400, 10),
        (date(2020, 6, 9), 500, 15),
    ]
    rows = [
        (county, *record)
        for county, records in {
            1: daily_counts,
            2: daily_counts[:3],
            3: daily_counts,
        }.items()
        for record in records
    ]
    reports = create_small_dataframe(
        spark, rows, "county_fips long, report_date date, cases long, deaths long"
    )
    cities = create_small_dataframe(
        spark,
        [(1, 200_000), (1, 300_000), (2, 1000)],
        "county_fips long, population long",
    )
    populations = series.county_populations(cities)

    assert_rows(
        series.county_outcomes(reports, populations),
        [(1, date(2020, 3, 1), 1000.0, 30.0, 200.0, 10.0)],
    )
    assert_rows(
        series.county_outcomes(
            reports.filter("county_fips = 1"), populations, day=86, growth_days=86
        ),
        [(1, date(2020, 3, 1), 800.0, 20.0, 798.0, 20.0)],
    )
    assert_rows(
        series.explain_exclusions(reports, populations).select("county_fips", "status"),
        [(1, "kept"), (2, "no_day_100"), (3, "no_cities")],
    )


def test_weighted_city_profiles_match_hand_computed_values(spark):
    measurements = [
        ("M1", 10.0, 100),
        ("M1", 20.0, 300),
        ("M2", 40.0, 100),
        ("M2", None, 300),
    ]
    health_measures = create_small_dataframe(
        spark,
        [("City", "Town", "AA", *measurement) for measurement in measurements],
        "geographiclevel string, cityname string, stateabbr string, "
        "measureid string, data_value double, populationcount long",
    )
    cities = create_small_dataframe(
        spark,
        [("Town", "AA", 1, "Shire", 2.0)],
        "city string, state_id string, county_fips long, county_name string, density double",
    )
    city_fields = ("Town", 1, "AA", 2.0)
    assert_rows(
        measures.city_profiles(health_measures, cities, ["m1", "m2"]),
        [(*city_fields, 17.5, 40.0)],
    )
    assert_rows(
        measures.city_profiles(health_measures, cities, ["m1", "m2"], by_weight=True),
        [(*city_fields, 400, 17.5, None), (*city_fields, 100, None, 40.0)],
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        snapshot_plan = physical_plan(series_queries.snapshot_at_date(spark, small_dir))
        measures_plan = physical_plan(
            measure_queries.measures_with_county(spark, small_dir)
        )
    assert (
        "In(report_date" in snapshot_plan
        and "EqualTo(country_short_name,United States)" in snapshot_plan
    )
    assert "Exchange" not in snapshot_plan and "published_at" not in snapshot_plan
    assert (
        "EqualTo(geographiclevel,City)" in measures_plan and "zips" not in measures_plan
    )
