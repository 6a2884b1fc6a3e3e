"""Daily case time series per county: cleaning, alignment on the first case, rates and data quality checks.

*Reports* are rows of ``county_fips, report_date, cases, deaths, published_at, data_source_name``,
with any number of rows per county and day. They can be heavily skewed by county, so windows run
only after aggregating to one row per county and day, which bounds partition size by the date range.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    first,
    last,
    lit,
    struct,
    unix_date,
    when,
)

from aidlens.functions.values import (
    date_string_variants,
    parse_date,
    per_million,
    sum_or_zero,
)
from aidlens.operators.joins import skew_aware_join
from aidlens.operators.partitioning import core_count
from aidlens.workspace import materialize

HOME_COUNTRY = "United States"
OUTCOME_DAY = 100
GROWTH_DAYS = 14
COUNTY = "county_fips"
COUNT_COLUMNS = (COUNTY, "report_date", "cases", "deaths")


def domestic_rows(feed: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    return feed.filter(col("country_short_name") == country)


def invalid_date_rows(feed: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Return the raw domestic rows whose date is missing or cannot be parsed."""
    return domestic_rows(feed, country).filter(parse_date(col("report_date")).isNull())


def valid_date_rows(feed: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Return the domestic rows with a valid ``report_date``, parsed as a date."""
    # A generator parses the date once; a plain column would be re-parsed in every filter that uses it.
    parsed_date = explode(array(parse_date(col("report_date"))))
    return (
        domestic_rows(feed, country)
        .withColumn("report_date", parsed_date)
        .filter("report_date is not null")
    )


def county_reports(feed: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Extract reports from a raw feed, keeping domestic rows with a county and a valid date."""
    return _rename_feed_columns(valid_date_rows(feed, country)).filter(
        col(COUNTY).isNotNull()
    )


def counts_on_date(
    feed: DataFrame, day: date, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return all domestic rows for ``day``. Dates are matched as strings to allow predicate pushdown."""
    day_rows = domestic_rows(feed, country).filter(
        col("report_date").isin(date_string_variants(day))
    )
    return _rename_feed_columns(day_rows).select(COUNTY, "cases", "deaths")


def county_populations(cities: DataFrame) -> DataFrame:
    """Aggregate cities by county into a row count (``city_rows``) and total ``population``."""
    return (
        cities.filter(col(COUNTY).isNotNull())
        .groupBy(COUNTY)
        .agg(
            count("*").alias("city_rows"), sum_or_zero("population").alias("population")
        )
    )


def first_case_dates(reports: DataFrame) -> DataFrame:
    """Return each county's ``first_date``: the earliest date on which any report shows a case."""
    return (
        reports.filter("cases > 0")
        .groupBy(COUNTY)
        .agg(F.min("report_date").alias("first_date"))
    )


def align_on_first_case(reports: DataFrame, first_dates: DataFrame) -> DataFrame:
    """Inner-join report counts to the materialized ``first_dates`` and add ``days_since`` the first case."""
    aligned = skew_aware_join(reports.select(*COUNT_COLUMNS), first_dates, [COUNTY])
    return aligned.withColumn("days_since", datediff("report_date", "first_date"))


def snapshots(
    reports: DataFrame, first_dates: DataFrame, offsets: Sequence[int]
) -> DataFrame:
    """Return aligned reports exactly ``offsets`` days after the first case, with no nearest-date fallback.

    Dates that are not a snapshot date for any county are filtered out before the join.
    """
    first_days = first_dates.select(unix_date("first_date")).distinct().collect()
    snapshot_days = sorted(
        {first_day + offset for (first_day,) in first_days for offset in offsets}
    )
    dates_sql = ", ".join(f"date_from_unix_date({day})" for day in snapshot_days)
    candidates = reports.filter(
        f"report_date in ({dates_sql})" if snapshot_days else "false"
    )
    return align_on_first_case(candidates, first_dates).filter(
        col("days_since").isin(*offsets)
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``case1m`` and ``death1m`` to rows that have ``cases``, ``deaths`` and ``population``."""
    population = col("population")
    return counts.withColumns(
        {
            "case1m": per_million(col("cases"), population),
            "death1m": per_million(col("deaths"), population),
        }
    )


def county_outcomes(
    reports: DataFrame,
    populations: DataFrame,
    first_dates: DataFrame | None = None,
    day: int = OUTCOME_DAY,
    growth_days: int = GROWTH_DAYS,
) -> DataFrame:
    """Compute rates per million ``day`` days after the first case, and their growth over the prior ``growth_days``.

    A county needs a population and a report on both days. The join pairs each of its reports for the
    later day with each for the earlier day, so the later ones are repartitioned first to balance the fan-out.
    If ``first_dates`` is provided, only its counties are included.
    """
    first_dates = first_case_dates(reports) if first_dates is None else first_dates
    counties = materialize(
        first_dates.join(populations.select(COUNTY, "population"), COUNTY)
    )
    snapshot_df = snapshots(reports, counties, [day - growth_days, day])
    rates = materialize(
        with_rates(snapshot_df).select(
            COUNTY, "first_date", "days_since", "case1m", "death1m"
        )
    )
    is_later = col("days_since") == day
    later = rates.filter(is_later).repartition(core_count(reports.sparkSession))
    earlier = rates.filter(~is_later).selectExpr(
        COUNTY, "case1m as case_before", "death1m as death_before"
    )
    return skew_aware_join(later, earlier, [COUNTY]).selectExpr(
        COUNTY,
        "first_date",
        "case1m",
        "death1m",
        "case1m - case_before as case14",
        "death1m - death_before as death14",
    )


def latest_reports(
    reports: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest published report per key (ties: most cases, then most deaths), plus any ``aggregates``."""
    latest = F.max(struct("published_at", "cases", "deaths")).alias("latest")
    grouped = reports.groupBy(*keys).agg(latest, *aggregates)
    return grouped.select(
        "*", "latest.cases", "latest.deaths", "latest.published_at"
    ).drop("latest")


def growth_by_day(
    reports: DataFrame, populations: DataFrame, growth_days: int = GROWTH_DAYS
) -> DataFrame:
    """Compute the change in rates over exactly ``growth_days`` calendar days, per county and day."""
    # A range frame looks up the earlier row by date; `lag` would pick the wrong row when days are missing.
    county_window = Window.partitionBy(COUNTY).orderBy(unix_date("report_date"))
    lookback_window = county_window.rangeBetween(-growth_days, -growth_days)
    daily = latest_reports(reports, [COUNTY, "report_date"])
    paired = daily.withColumn(
        "earlier", first(struct("cases", "deaths")).over(lookback_window)
    )

    def rate_change(count_col: str) -> Column:
        population = col("population")
        return per_million(col(count_col), population) - per_million(
            col("earlier")[count_col], population
        )

    return (
        paired.filter("earlier is not null")
        .join(populations, COUNTY)
        .select(
            COUNTY,
            "report_date",
            rate_change("cases").alias("case14"),
            rate_change("deaths").alias("death14"),
        )
    )


def pooled_curve(reports: DataFrame, populations: DataFrame) -> DataFrame:
    """Compute total counts and pooled rates across populated counties, by days since the first case."""
    daily = _with_days_since(
        latest_reports(
            reports, [COUNTY, "report_date"], F.max("cases").alias("most_cases")
        )
    )
    valid_days = daily.filter(
        "days_since >= 0 and cases is not null and deaths is not null"
    )
    pooled = (
        valid_days.join(populations.filter("population > 0"), COUNTY)
        .groupBy("days_since")
        .agg(
            count("*").alias("counties"),
            *[F.sum(name).alias(name) for name in ("population", "cases", "deaths")],
        )
    )
    return with_rates(pooled)


def audit_series(feed: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Count invalid dates, missing days, duplicate days and decreasing totals per county in a raw feed."""
    county_rows = _rename_feed_columns(domestic_rows(feed, country)).filter(
        col(COUNTY).isNotNull()
    )
    daily = _aggregate_county_days(
        county_rows.withColumn("report_date", parse_date(col("report_date")))
    )
    day = col("report_date")
    case_count = when(col("report_date").isNotNull(), col("most_cases"))
    lookback_window = (
        Window.partitionBy(COUNTY)
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily.withColumn(
            "fell",
            case_count < last(case_count, ignorenulls=True).over(lookback_window),
        )
        .groupBy(COUNTY)
        .agg(
            F.sum("rows").alias("report_rows"),
            sum_or_zero(when(day.isNull(), col("rows"))).alias("unreadable_rows"),
            count(day).alias("days_reported"),
            coalesce(datediff(F.max(day), F.min(day)) + 1 - count(day), lit(0)).alias(
                "missing_days"
            ),
            count_if(day.isNotNull() & (col("rows") > 1)).alias("repeated_days"),
            count_if("fell").alias("falling_days"),
        )
    )


def explain_exclusions(
    reports: DataFrame,
    populations: DataFrame,
    day: int = OUTCOME_DAY,
    growth_days: int = GROWTH_DAYS,
) -> DataFrame:
    """Report whether each county in either input appears in :func:`county_outcomes`, or why it is excluded."""
    earlier_day = day - growth_days
    snapshot_counts = [
        expr(f"sum(rows) filter (where days_since = {offset}) as rows_{offset}")
        for offset in (earlier_day, day)
    ]
    daily = _with_days_since(_aggregate_county_days(reports))
    report_counts = daily.groupBy(COUNTY, "first_date").agg(
        F.sum("rows").alias("rows"), *snapshot_counts
    )
    count_cols = ["city_rows", f"rows_{earlier_day}", f"rows_{day}"]
    city_rows, earlier_rows, later_rows = map(col, count_cols)
    status = (
        when(col("rows").isNull(), "no_reports")
        .when(col("first_date").isNull(), "no_case")
        .when(later_rows == 0, f"no_day_{day}")
        .when(city_rows == 0, "no_cities")
        .when(earlier_rows == 0, f"no_day_{earlier_day}")
        .when((earlier_rows > 1) | (later_rows > 1), "multiplied")
        .otherwise("kept")
    )
    counties = report_counts.join(populations, COUNTY, "full").fillna(0, count_cols)
    return counties.select(COUNTY, "first_date", *count_cols, status.alias("status"))


def _rename_feed_columns(feed: DataFrame) -> DataFrame:
    return feed.selectExpr(
        f"county_fips_number as {COUNTY}",
        "report_date",
        "people_positive_cases_count as cases",
        "people_death_count as deaths",
        "published_at",
        "data_source_name",
    )


def _aggregate_county_days(reports: DataFrame) -> DataFrame:
    return reports.groupBy(COUNTY, "report_date").agg(
        count("*").alias("rows"), F.max("cases").alias("most_cases")
    )


def _with_days_since(county_days: DataFrame) -> DataFrame:
    first_date = F.min(when(col("most_cases") > 0, col("report_date"))).over(
        Window.partitionBy(COUNTY)
    )
    with_first_date = county_days.withColumn("first_date", first_date)
    return with_first_date.withColumn(
        "days_since", datediff("report_date", "first_date")
    )
