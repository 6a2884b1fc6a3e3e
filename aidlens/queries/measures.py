"""Health measure queries: the lookup table, county joins, and weighted means in long and wide format."""

from pyspark.sql import DataFrame, SparkSession

from aidlens.operators import measures, sketches
from aidlens.plans.regional_etl import lookup_table
from aidlens.schemas import MEASURES
from aidlens.sources.inputs import read_input, read_inputs
from aidlens.workspace import scratch_folder

QUANTILE_PERCENTS = (5, 25, 50, 75, 95)


def _health_and_cities(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "health_measures", "cities")


def distinct_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the distinct descriptions and categories of the city-level measures."""
    table = lookup_table(spark, scratch_folder(spark, "lookup"))
    table.replace(
        measures.measure_lookup(read_input(spark, data_dir, "health_measures"))
    )
    return table.read()


DISTINCT_LOOKUP_SQL = f"""
SELECT DISTINCT {", ".join(f"nullif({name}, '') AS {name}" for name in measures.LOOKUP_COLUMNS)}
FROM health_measures WHERE geographiclevel = 'City'
"""


def measures_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lookup entries in each category."""
    return measures.count_by_category(
        measures.measure_lookup(read_input(spark, data_dir, "health_measures"))
    )


MEASURES_PER_CATEGORY_SQL = f"""
SELECT category, count(measureid) AS measure_count FROM ({DISTINCT_LOOKUP_SQL}) WHERE category IS NOT NULL GROUP BY ALL
"""


def measures_with_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each city-level value to the county and density of every place matching its city name and state."""
    return measures.join_counties(*_health_and_cities(spark, data_dir))


MEASURES_WITH_COUNTY_SQL = """
SELECT city, state_id, county_fips, county_name, CASE WHEN isfinite(density) THEN density END AS density,
       nullif(measureid, '') AS measureid, data_value, populationcount
FROM health_measures JOIN cities ON city = nullif(cityname, '') AND state_id = nullif(stateabbr, '')
WHERE geographiclevel = 'City' AND isfinite(data_value) AND county_name != ''
"""


def weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population-weighted mean for each place and measure."""
    return measures.weighted_means(*_health_and_cities(spark, data_dir))


WEIGHTED_MEAN_SQL = f"""
SELECT city, state_id, county_fips, density, measureid, coalesce(sum(populationcount), 0)::BIGINT AS total_weight,
       sum(data_value * populationcount) / nullif(sum(populationcount), 0) AS mean_value
FROM ({MEASURES_WITH_COUNTY_SQL})
WHERE county_fips IS NOT NULL AND density IS NOT NULL AND measureid IS NOT NULL
GROUP BY ALL
"""


def pivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the weighted means to one row per place and one column per measure."""
    return measures.city_profiles(*_health_and_cities(spark, data_dir))


_PIVOTED_MEANS_SQL = f"""
{", ".join(f"max(mean_value) FILTER (measureid = '{name.upper()}') AS {name}" for name in MEASURES)}
FROM ({WEIGHTED_MEAN_SQL})
WHERE mean_value IS NOT NULL AND measureid IN {tuple(name.upper() for name in MEASURES)}
GROUP BY ALL
"""

PIVOT_MEASURES_SQL = (
    f"SELECT city, county_fips, state_id, density, {_PIVOTED_MEANS_SQL}"
)


def pivot_measures_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot like :func:`pivot_measures`, adding the total population weight to the grouping key."""
    return measures.city_profiles(*_health_and_cities(spark, data_dir), by_weight=True)


PIVOT_MEASURES_BY_WEIGHT_SQL = (
    f"SELECT city, county_fips, state_id, density, total_weight, {_PIVOTED_MEANS_SQL}"
)


def tract_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up tract values to weighted means per city and join them to the city-level values."""
    return measures.roll_up_tracts(read_input(spark, data_dir, "health_measures"))


TRACT_ROLLUP_SQL = """
WITH levels AS (
    SELECT cityname, stateabbr, measureid, geographiclevel, count(*) AS n,
           coalesce(sum(populationcount), 0)::BIGINT AS weight,
           sum(data_value * populationcount) / nullif(sum(populationcount), 0) AS mean
    FROM health_measures WHERE cityname != '' AND stateabbr != '' AND measureid != '' AND isfinite(data_value)
    GROUP BY ALL
)
SELECT cityname, stateabbr, measureid, t.n AS tract_rows, t.weight AS tract_weight, t.mean AS tract_mean,
       c.mean AS city_mean
FROM (FROM levels WHERE geographiclevel = 'Tract') t
LEFT JOIN (FROM levels WHERE geographiclevel = 'City') c USING (cityname, stateabbr, measureid)
"""


def city_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each city in the health data matches zero, one or multiple usable places on name and state."""
    return measures.audit_city_matches(*_health_and_cities(spark, data_dir))


CITY_MATCH_AUDIT_SQL = """
SELECT cityname, stateabbr, survey_rows, count(id) AS matches,
       count(*) FILTER (county_fips IS NOT NULL AND county_name != '' AND isfinite(density)) AS usable_matches,
       CASE WHEN matches = 0 THEN 'unmatched' WHEN usable_matches = 0 THEN 'unusable'
            WHEN usable_matches = 1 THEN 'single' ELSE 'ambiguous' END AS status
FROM (
    SELECT cityname, stateabbr, count(*) AS survey_rows
    FROM health_measures WHERE geographiclevel = 'City' AND cityname != '' AND stateabbr != '' GROUP BY ALL
)
LEFT JOIN cities ON city = cityname AND state_id = stateabbr
GROUP BY cityname, stateabbr, survey_rows
"""


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each measure by geographic level (city or tract)."""
    health_df = read_input(spark, data_dir, "health_measures")
    return sketches.estimate_quantiles(
        health_df, ["geographiclevel", "measureid"], "data_value", QUANTILE_PERCENTS
    )


QUERIES = (
    distinct_lookup,
    measures_per_category,
    measures_with_county,
    weighted_mean,
    pivot_measures,
    pivot_measures_by_weight,
    tract_rollup,
    city_match_audit,
    approx_measure_quantiles,
)
