"""Health measures: joining cities to counties, weighting by population, and pivoting to one row per city.

Empty strings, NaN and infinities are treated as missing throughout. Each side of a join is aggregated
first, so duplicate rows and shared city names do not cause fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from aidlens.functions.values import (
    validate_identifiers,
    empty_as_null,
    is_finite,
    sum_or_zero,
)
from aidlens.operators.joins import skew_aware_join
from aidlens.operators.partitioning import with_global_row_number
from aidlens.schemas import MEASURES
from aidlens.workspace import materialize

CITY_LEVEL = "City"
TRACT_LEVEL = "Tract"
CITY_KEY = ("city", "state_id")
LOOKUP_COLUMNS = ("measureid", "measure", "short_question_text", "category")
USED_HEALTH_COLUMNS = (
    *LOOKUP_COLUMNS,
    "geographiclevel",
    "cityname",
    "stateabbr",
    "data_value",
    "populationcount",
)
PLACE_COLUMNS = ("city", "county_fips", "state_id", "density")
MEASURE_COLUMN_LIMIT = 1000


def control_totals(health: DataFrame) -> DataFrame:
    """Compute counts and sums per geographic level and measure, for reconciling two loads."""
    value = when(is_finite(col("data_value")), col("data_value"))
    return health.groupBy("geographiclevel", "measureid").agg(
        count("*").alias("row_count"),
        count(value).alias("value_count"),
        sum_or_zero(value).alias("value_sum"),
        sum_or_zero("populationcount").alias("population_sum"),
        lit(len(health.columns)).alias("column_count"),
    )


def city_level_rows(health: DataFrame) -> DataFrame:
    """Select the city-level rows and columns needed for the measure lookup and city profiles."""
    return health.filter(_is_level(CITY_LEVEL)).select(*USED_HEALTH_COLUMNS)


def measure_lookup(health: DataFrame) -> DataFrame:
    """Return the distinct descriptions and categories of the city-level measures."""
    columns = [empty_as_null(col(name)).alias(name) for name in LOOKUP_COLUMNS]
    return city_level_rows(health).select(columns).distinct()


def measure_names(lookup: DataFrame) -> list[str]:
    """Return the column names of all measures in ``lookup``, sorted alphabetically."""
    ids = lookup.select("measureid").dropna().distinct().take(MEASURE_COLUMN_LIMIT + 1)
    if len(ids) > MEASURE_COLUMN_LIMIT:
        raise ValueError(
            f"There are over {MEASURE_COLUMN_LIMIT} measures; name the ones that should become columns"
        )
    return sorted({measure.lower() for (measure,) in ids})


def describe_measures(lookup: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return descriptions for the given measure column names, numbered from 1 in category order."""
    entries = lookup.filter(col("measureid").isin([name.upper() for name in measures]))
    order_by = [asc_nulls_last(name) for name in ("category", "measureid", "measure")]
    numbered = with_global_row_number(entries, order_by, "row_position", start=1)
    return numbered.select(
        col("row_position").cast("int"), "measureid", "measure", "category"
    )


def count_by_category(lookup: DataFrame) -> DataFrame:
    """Count lookup entries per category. A measure with two descriptions counts twice."""
    return (
        lookup.filter("category is not null")
        .groupBy("category")
        .agg(count("measureid").alias("measure_count"))
    )


def join_counties(health: DataFrame, cities: DataFrame) -> DataFrame:
    """Join city-level values to gazetteer entries that have a county name, with one row per city and state match."""
    density = when(is_finite(col("density")), col("density")).alias("density")
    city_counties = cities.filter(col("county_name") != "").select(
        *CITY_KEY, "county_fips", "county_name", density
    )
    joined = skew_aware_join(_city_values(health), city_counties, CITY_KEY)
    return joined.select(
        *city_counties.columns, "measureid", "data_value", "populationcount"
    )


def weighted_means(health: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute ``total_weight`` and the population-weighted ``mean_value`` per place and measure.

    A place listed twice in the gazetteer gets twice the weight, which leaves its mean unchanged.
    """
    means = _means_by_name(_city_values(health).filter("measureid is not null"))
    return _join_places(cities, means).selectExpr(
        *CITY_KEY,
        "county_fips",
        "density",
        "measureid",
        "total_weight * listings as total_weight",
        "mean_value",
    )


def city_profiles(
    health: DataFrame,
    cities: DataFrame,
    measures: Sequence[str] = MEASURES,
    by_weight: bool = False,
) -> DataFrame:
    """Pivot ``measures`` into columns, with one row per place that has at least one weighted mean.

    With ``by_weight``, rows are also grouped by ``total_weight``, so only measures of equal weight share a row.
    """
    selected = _city_values(health).filter(
        col("measureid").isin([name.upper() for name in validate_identifiers(measures)])
    )
    means = _means_by_name(selected).filter("mean_value is not null")
    columns = [
        expr(f"max(mean_value) filter (where measureid = '{name.upper()}') as `{name}`")
        for name in measures
    ]
    if not by_weight:
        return _join_places(cities, means.groupBy(*CITY_KEY).agg(*columns)).select(
            *PLACE_COLUMNS, *measures
        )
    pivoted = _join_places(
        cities, means.groupBy(*CITY_KEY, "total_weight").agg(*columns)
    )
    return pivoted.select(
        *PLACE_COLUMNS, expr("total_weight * listings as total_weight"), *measures
    )


def roll_up_tracts(health: DataFrame) -> DataFrame:
    """Compute the tract-level and city-level weighted means per city and measure in a single pass."""
    is_tract = _is_level(TRACT_LEVEL)
    is_city = _is_level(CITY_LEVEL)
    valid_df = health.filter(
        _is_named() & (col("measureid") != "") & is_finite(col("data_value"))
    )
    aggregated = valid_df.groupBy("cityname", "stateabbr", "measureid").agg(
        count_if(is_tract).alias("tract_rows"),
        sum_or_zero(_weight(is_tract)).alias("tract_weight"),
        _weighted_mean(_weight(is_tract)).alias("tract_mean"),
        _weighted_mean(_weight(is_city)).alias("city_mean"),
    )
    return aggregated.filter("tract_rows > 0")


def audit_city_matches(health: DataFrame, cities: DataFrame) -> DataFrame:
    """Count the total and usable gazetteer matches for each surveyed city, and assign a match status."""
    survey_counts = (
        health.filter(_is_level(CITY_LEVEL) & _is_named())
        .groupBy("cityname", "stateabbr")
        .agg(count("*").alias("survey_rows"))
    )
    match_counts = cities.groupBy(
        col("city").alias("cityname"), col("state_id").alias("stateabbr")
    ).agg(
        count("*").alias("matches"), count_if(_is_valid_place()).alias("usable_matches")
    )
    status = (
        when(col("matches") == 0, "unmatched")
        .when(col("usable_matches") == 0, "unusable")
        .when(col("usable_matches") == 1, "single")
        .otherwise("ambiguous")
    )
    return (
        survey_counts.join(match_counts, ["cityname", "stateabbr"], "left")
        .fillna(0)
        .withColumn("status", status)
    )


def _city_values(health: DataFrame) -> DataFrame:
    return health.filter(
        _is_level(CITY_LEVEL) & _is_named() & is_finite(col("data_value"))
    ).selectExpr(
        "cityname as city",
        "stateabbr as state_id",
        "nullif(measureid, '') as measureid",
        "data_value",
        "populationcount",
    )


def _means_by_name(city_values: DataFrame) -> DataFrame:
    weight = col("populationcount")
    return city_values.groupBy(*CITY_KEY, "measureid").agg(
        sum_or_zero(weight).alias("total_weight"),
        _weighted_mean(weight).alias("mean_value"),
    )


def _join_places(cities: DataFrame, city_metrics: DataFrame) -> DataFrame:
    places = (
        cities.filter(_is_valid_place())
        .groupBy(*PLACE_COLUMNS)
        .agg(count("*").alias("listings"))
    )
    return skew_aware_join(places, materialize(city_metrics), CITY_KEY)


def _weighted_mean(weight: Column) -> Column:
    return try_divide(F.sum(col("data_value") * weight), F.sum(weight.cast("double")))


def _weight(condition: Column) -> Column:
    return when(condition, col("populationcount"))


def _is_level(level: str) -> Column:
    return col("geographiclevel") == level


def _is_named() -> Column:
    return expr("cityname != '' and stateabbr != ''")


def _is_valid_place() -> Column:
    return expr("county_fips is not null and county_name != ''") & is_finite(
        col("density")
    )
