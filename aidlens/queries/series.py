"""Queries over daily county case time series: snapshots, rates, growth and data quality checks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aidlens.operators import series
from aidlens.operators.joins import skew_aware_join
from aidlens.operators.series import COUNTY, GROWTH_DAYS, OUTCOME_DAY
from aidlens.sources.inputs import read_input
from aidlens.workspace import materialize

SNAPSHOT_DATE = date(2020, 6, 1)


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.county_reports(read_input(spark, data_dir, "case_reports"))


DOMESTIC_ROWS_SQL = r"""
SELECT county_fips_number AS county_fips,
       CASE WHEN regexp_matches(report_date, '^0000-|/0000$') THEN NULL
            WHEN regexp_full_match(report_date, '\d{4}-\d\d-\d\d') THEN try_strptime(report_date, '%Y-%m-%d')
            WHEN regexp_full_match(report_date, '\d\d?/\d\d?/\d{4}') THEN try_strptime(report_date, '%m/%d/%Y')
       END::DATE AS report_date,
       people_positive_cases_count AS cases, people_death_count AS deaths, published_at, data_source_name
FROM case_reports WHERE country_short_name = 'United States'
"""

COUNTY_REPORTS_SQL = f"SELECT * FROM ({DOMESTIC_ROWS_SQL}) WHERE county_fips IS NOT NULL AND report_date IS NOT NULL"

NEWEST_FIRST = "published_at DESC, cases DESC NULLS LAST, deaths DESC NULLS LAST"

LATEST_PER_DAY_SQL = f"""
SELECT * FROM ({COUNTY_REPORTS_SQL})
QUALIFY row_number() OVER (PARTITION BY county_fips, report_date ORDER BY {NEWEST_FIRST}) = 1
"""

_RATES = "cases / nullif(population, 0) * 1000000 AS case1m, deaths / nullif(population, 0) * 1000000 AS death1m"


def county_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each county's population by summing the populations of its listed cities."""
    return series.county_populations(read_input(spark, data_dir, "cities"))


COUNTY_POPULATION_SQL = """
SELECT county_fips, count(*) AS city_rows, coalesce(sum(population), 0)::BIGINT AS population
FROM cities WHERE county_fips IS NOT NULL GROUP BY ALL
"""


def snapshot_at_date(
    spark: SparkSession, data_dir: str, day: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each county's cumulative cases and deaths on the given date."""
    return series.counts_on_date(read_input(spark, data_dir, "case_reports"), day)


SNAPSHOT_AT_DATE_SQL = f"""
SELECT county_fips, cases, deaths FROM ({DOMESTIC_ROWS_SQL}) WHERE report_date = '{SNAPSHOT_DATE}'
"""


def first_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of each county's first case."""
    return series.first_case_dates(_reports(spark, data_dir))


FIRST_EVENT_DATE_SQL = f"""
SELECT county_fips, min(report_date) AS first_date FROM ({COUNTY_REPORTS_SQL}) WHERE cases > 0 GROUP BY ALL
"""


def days_since_first_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report with the number of days since its county's first case."""
    aligned = series.align_on_first_case(
        _reports(spark, data_dir), materialize(first_event_date(spark, data_dir))
    )
    return aligned.select(
        COUNTY, "report_date", "first_date", "days_since", "cases", "deaths"
    )


DAYS_SINCE_FIRST_CASE_SQL = f"""
SELECT county_fips, report_date, first_date, (report_date - first_date)::INT AS days_since, cases, deaths
FROM ({COUNTY_REPORTS_SQL}) JOIN ({FIRST_EVENT_DATE_SQL}) USING (county_fips)
"""


def snapshot_at_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's counts exactly 86 and 100 days after its first case."""
    first_dates = materialize(first_event_date(spark, data_dir))
    snapshots = series.snapshots(
        _reports(spark, data_dir), first_dates, [OUTCOME_DAY - GROWTH_DAYS, OUTCOME_DAY]
    )
    return snapshots.select(COUNTY, "first_date", "days_since", "cases", "deaths")


SNAPSHOT_AT_OFFSET_SQL = f"""
SELECT * EXCLUDE (report_date) FROM ({DAYS_SINCE_FIRST_CASE_SQL}) WHERE days_since IN (86, 100)
"""


def per_capita_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cases and deaths per million residents for each report."""
    reports = _reports(spark, data_dir).select(*series.COUNT_COLUMNS)
    with_population = skew_aware_join(
        reports, county_population(spark, data_dir).drop("city_rows"), [COUNTY]
    )
    return series.with_rates(with_population).drop("cases", "deaths")


PER_CAPITA_RATE_SQL = f"""
SELECT county_fips, report_date, population, {_RATES}
FROM ({COUNTY_REPORTS_SQL}) JOIN ({COUNTY_POPULATION_SQL}) USING (county_fips)
"""


def period_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's rates at day 100 and their growth over the preceding 14 days."""
    return series.county_outcomes(
        _reports(spark, data_dir), county_population(spark, data_dir)
    )


PERIOD_DELTA_SQL = f"""
WITH rates AS (
    SELECT county_fips, first_date, days_since, {_RATES}
    FROM ({SNAPSHOT_AT_OFFSET_SQL}) JOIN ({COUNTY_POPULATION_SQL}) USING (county_fips)
)
SELECT county_fips, first_date, later.case1m, later.death1m,
       later.case1m - earlier.case1m AS case14, later.death1m - earlier.death1m AS death14
FROM rates later JOIN rates earlier USING (county_fips, first_date)
WHERE later.days_since = 100 AND earlier.days_since = 86
"""


def daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day growth per million residents for each county and date."""
    return series.growth_by_day(
        _reports(spark, data_dir), county_population(spark, data_dir)
    )


DAILY_GROWTH_SQL = f"""
WITH rates AS (
    SELECT county_fips, report_date, {_RATES}
    FROM ({LATEST_PER_DAY_SQL}) JOIN ({COUNTY_POPULATION_SQL}) USING (county_fips)
)
SELECT later.county_fips, later.report_date,
       later.case1m - earlier.case1m AS case14, later.death1m - earlier.death1m AS death14
FROM rates later
JOIN rates earlier ON earlier.county_fips = later.county_fips AND earlier.report_date = later.report_date - 14
"""


def aligned_rate_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all counties into one rate curve, indexed by days since the first case."""
    return series.pooled_curve(
        _reports(spark, data_dir), county_population(spark, data_dir)
    )


ALIGNED_RATE_CURVE_SQL = f"""
SELECT *, {_RATES}
FROM (
    SELECT (report_date - first_date)::INT AS days_since, count(*) AS counties,
           sum(population)::BIGINT AS population, sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths
    FROM ({LATEST_PER_DAY_SQL})
    JOIN ({FIRST_EVENT_DATE_SQL}) USING (county_fips)
    JOIN ({COUNTY_POPULATION_SQL}) USING (county_fips)
    WHERE report_date >= first_date AND cases IS NOT NULL AND deaths IS NOT NULL AND population > 0
    GROUP BY ALL
)
"""


def validate_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each county's missing dates, duplicate dates and decreasing totals, which distort exact-day snapshots."""
    return series.audit_series(read_input(spark, data_dir, "case_reports"))


VALIDATE_CASE_SERIES_SQL = f"""
WITH days AS (
    SELECT county_fips, report_date, count(*) AS n, max(cases) AS most FROM ({COUNTY_REPORTS_SQL}) GROUP BY ALL
), falls AS (
    SELECT county_fips FROM days WHERE most IS NOT NULL
    QUALIFY most < lag(most) OVER (PARTITION BY county_fips ORDER BY report_date)
)
SELECT county_fips, count(*) AS report_rows, count(*) - count(report_date) AS unreadable_rows,
       count(DISTINCT report_date) AS days_reported,
       coalesce(max(report_date) - min(report_date) + 1 - days_reported, 0) AS missing_days,
       (SELECT count(*) FROM days WHERE days.county_fips = feed.county_fips AND n > 1) AS repeated_days,
       (SELECT count(*) FROM falls WHERE falls.county_fips = feed.county_fips) AS falling_days
FROM ({DOMESTIC_ROWS_SQL}) feed WHERE county_fips IS NOT NULL GROUP BY county_fips
"""


def county_dropout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each county has day-100 outcomes, with the exclusion reason if it does not."""
    return series.explain_exclusions(
        _reports(spark, data_dir), county_population(spark, data_dir)
    )


COUNTY_DROPOUT_AUDIT_SQL = f"""
SELECT county_fips, first_date, coalesce(listed.city_rows, 0) AS city_rows,
       coalesce(on_86, 0) AS rows_86, coalesce(on_100, 0) AS rows_100,
       CASE WHEN reports IS NULL THEN 'no_reports' WHEN first_date IS NULL THEN 'no_case'
            WHEN rows_100 = 0 THEN 'no_day_100' WHEN listed.city_rows IS NULL THEN 'no_cities'
            WHEN rows_86 = 0 THEN 'no_day_86' WHEN rows_86 + rows_100 > 2 THEN 'multiplied' ELSE 'kept' END AS status
FROM (SELECT county_fips, count(*) AS reports FROM ({COUNTY_REPORTS_SQL}) GROUP BY ALL)
LEFT JOIN ({FIRST_EVENT_DATE_SQL}) USING (county_fips)
LEFT JOIN (
    SELECT county_fips, count(*) FILTER (days_since = 86) AS on_86, count(*) FILTER (days_since = 100) AS on_100
    FROM ({SNAPSHOT_AT_OFFSET_SQL}) GROUP BY ALL
) USING (county_fips)
FULL JOIN ({COUNTY_POPULATION_SQL}) listed USING (county_fips)
"""


QUERIES = (
    county_population,
    snapshot_at_date,
    first_event_date,
    days_since_first_case,
    snapshot_at_offset,
    per_capita_rate,
    period_delta,
    daily_growth,
    aligned_rate_curve,
    validate_case_series,
    county_dropout_audit,
)
