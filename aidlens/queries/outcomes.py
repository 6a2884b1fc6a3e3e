"""Descriptive statistics for the outcome table, which joins each city's measures to its county's outcomes."""

from pyspark.sql import DataFrame, SparkSession

from aidlens.operators import statistics
from aidlens.operators.measures import PLACE_COLUMNS
from aidlens.plans.regional_etl import build_city_outcomes
from aidlens.plans.study import TARGET, correlations_with_target, get_variable_columns
from aidlens.queries.measures import PIVOT_MEASURES_SQL
from aidlens.queries.series import PERIOD_DELTA_SQL
from aidlens.schemas import MEASURES, OUTCOMES
from aidlens.sources.inputs import read_inputs

VARIABLES = get_variable_columns(MEASURES)
PREVIEW_COLUMNS = (*PLACE_COLUMNS, "first_date", *OUTCOMES)
PREVIEW_ROWS = 5


def regional_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_inputs(spark, data_dir, "case_reports", "health_measures", "cities")


def outcome_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the outcome table. Expensive intermediate results are materialized, so the DataFrame is cheap to reuse."""
    return build_city_outcomes(*regional_inputs(spark, data_dir))


OUTCOME_ROWS_SQL = f"SELECT * FROM ({PIVOT_MEASURES_SQL}) JOIN ({PERIOD_DELTA_SQL}) USING (county_fips)"

# `cells` unpivots the variables to one row per non-null value.
_OUTCOME_CTES = f"""
outcomes AS MATERIALIZED (SELECT row_number() OVER () AS row_key, * FROM ({OUTCOME_ROWS_SQL})),
variables AS (SELECT unnest({VARIABLES}) AS variable_name),
cells AS (
    SELECT * FROM (
        SELECT row_key, unnest({VARIABLES}) AS variable_name, unnest([{", ".join(VARIABLES)}]) AS x FROM outcomes
    ) WHERE x IS NOT NULL
)
"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome table's dimensions and each variable's non-null count, minimum and maximum."""
    return statistics.profile(outcome_rows(spark, data_dir), VARIABLES)


TABLE_SHAPE_SQL = f"""
WITH {_OUTCOME_CTES}
SELECT variable_name, (SELECT count(*) FROM outcomes) AS table_rows, 25 AS table_columns,
       count(x) AS present, min(x) AS lowest, max(x) AS highest
FROM variables LEFT JOIN cells USING (variable_name) GROUP BY variable_name
"""


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first five rows, ordered by place and outcomes."""
    return statistics.get_first_rows(
        outcome_rows(spark, data_dir).select(*PREVIEW_COLUMNS),
        PREVIEW_COLUMNS,
        PREVIEW_ROWS,
    )


HEAD_ROWS_SQL = f"""
SELECT row_number() OVER (ORDER BY {", ".join(f"{name} NULLS LAST" for name in PREVIEW_COLUMNS)})::INT AS row_position,
       {", ".join(PREVIEW_COLUMNS)}
FROM ({OUTCOME_ROWS_SQL}) QUALIFY row_position <= {PREVIEW_ROWS}
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between all variables."""
    return statistics.correlations(outcome_rows(spark, data_dir), VARIABLES, VARIABLES)


CORRELATION_MATRIX_SQL = f"""
WITH {_OUTCOME_CTES}, pairs AS (
    SELECT a.variable_name AS variable_a, b.variable_name AS variable_b, count(*) AS n,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
    FROM cells a JOIN cells b USING (row_key) GROUP BY ALL
)
SELECT variable_a, variable_b, coalesce(n, 0) AS pair_rows, correlation
FROM (SELECT variable_name AS variable_a, unnest({VARIABLES}) AS variable_b FROM variables)
LEFT JOIN pairs USING (variable_a, variable_b)
"""


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each health measure's correlation with deaths per million."""
    return correlations_with_target(outcome_rows(spark, data_dir))


TARGET_CORRELATIONS_SQL = f"""
SELECT variable_a AS variable_name, pair_rows, correlation
FROM ({CORRELATION_MATRIX_SQL}) WHERE variable_a IN {MEASURES} AND variable_b = '{TARGET}'
"""


def _histogram_sql(relation: str) -> str:
    """Build SQL for a ten-bin histogram per variable. ``relation`` must have ``variable_name`` and ``x`` columns."""
    return f"""
    WITH {_OUTCOME_CTES}, bins AS (
        SELECT variable_name, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high,
               unnest(range(10))::INT AS bin
        FROM {relation} GROUP BY variable_name
    )
    SELECT variable_name, bin,
           low + (high - low) * bin / 10 AS bin_low, low + (high - low) * (bin + 1) / 10 AS bin_high,
           count(*) FILTER (least(floor(10 * (x - low) / (high - low) + 1e-9), 9) = bin) AS value_count
    FROM bins JOIN {relation} USING (variable_name) GROUP BY variable_name, bin, low, high
    """


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each variable, using ten equal-width bins."""
    return statistics.compute_histograms(outcome_rows(spark, data_dir), VARIABLES)


NUMERIC_HISTOGRAMS_SQL = _histogram_sql("cells")


def date_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the first case date in each city's county, using ten equal-width bins."""
    return statistics.compute_date_histogram(
        outcome_rows(spark, data_dir), "first_date"
    )


DATE_HISTOGRAM_SQL = f"""
SELECT * EXCLUDE (variable_name)
FROM ({_histogram_sql("(SELECT 'day' AS variable_name, (first_date - DATE '1970-01-01')::DOUBLE AS x FROM outcomes)")})
"""


def checkup_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data of each city's checkup rate against its deaths per million."""
    points_df = outcome_rows(spark, data_dir).select(
        "state_id", "city", "checkup", TARGET
    )
    return points_df.dropna(subset=["checkup", TARGET])


CHECKUP_SCATTER_SQL = f"""
SELECT state_id, city, checkup, {TARGET} FROM ({OUTCOME_ROWS_SQL}) WHERE checkup IS NOT NULL AND {TARGET} IS NOT NULL
"""


QUERIES = (
    table_shape,
    head_rows,
    correlation_matrix,
    target_correlations,
    numeric_histograms,
    date_histogram,
    checkup_scatter,
)
