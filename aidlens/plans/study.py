"""Profile the outcome table, then fit and validate a regression of deaths per million on the health measures."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, lit

from aidlens.functions.moments import fit_least_squares
from aidlens.functions.sampling import DEFAULT_SEED, is_held_out
from aidlens.operators import regression, statistics
from aidlens.operators.measures import (
    PLACE_COLUMNS,
    count_by_category,
    describe_measures,
)
from aidlens.operators.partitioning import with_duplicate_index
from aidlens.schemas import OUTCOMES
from aidlens.session import run_concurrently
from aidlens.sources.catalog import read_table
from aidlens.sources.inputs import create_small_dataframe
from aidlens.sources.store import StoredFolder
from aidlens.workspace import materialize

TARGET = "death1m"

# These measures are missing for entire states, so using them as regressors would drop those states from the fit.
INCOMPLETE_MEASURES = ("paptest",)

TEST_FRACTION = 0.3
R2_DECIMALS = 4
PREDICTION_COLUMNS = ("city", "state_id", "county_fips", "density", TARGET)


def get_measure_columns(outcomes_df: DataFrame) -> list[str]:
    return [
        name
        for name in outcomes_df.columns
        if name not in (*PLACE_COLUMNS, "first_date", *OUTCOMES)
    ]


def get_variable_columns(measures: Sequence[str]) -> list[str]:
    return ["density", *measures, *OUTCOMES]


def get_regressor_columns(measures: Sequence[str]) -> list[str]:
    return ["density", *(name for name in measures if name not in INCOMPLETE_MEASURES)]


def correlations_with_target(outcomes_df: DataFrame) -> DataFrame:
    """Compute each health measure's correlation with deaths per million."""
    correlations_df = statistics.correlations(
        outcomes_df, get_measure_columns(outcomes_df), [TARGET]
    )
    return correlations_df.select(
        col("variable_a").alias("variable_name"), "pair_rows", "correlation"
    )


def assign_holdout_split(
    df: DataFrame, fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag a random ``fraction`` of the outcome rows as ``held_out``, sampling duplicate rows independently.

    The measures are excluded from the sampling key because their floating-point values depend on summation order.
    """
    held_out = is_held_out(
        *PLACE_COLUMNS, *OUTCOMES, "_copy", share=fraction, seed=seed
    )
    return (
        with_duplicate_index(df, "_copy").withColumn("held_out", held_out).drop("_copy")
    )


def describe_outcomes(
    outcomes_df: DataFrame, lookup_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the study's descriptive statistics tables, keyed by name."""
    variables = get_variable_columns(get_measure_columns(outcomes_df))
    return {
        "shape": statistics.profile(outcomes_df, variables),
        "measures_per_category": count_by_category(lookup_df),
        "target_correlations": correlations_with_target(outcomes_df),
        "histograms": statistics.compute_histograms(outcomes_df, variables),
        "first_date_histogram": statistics.compute_date_histogram(
            outcomes_df, "first_date"
        ),
    }


def regress_outcomes(
    outcomes_df: DataFrame, lookup_df: DataFrame, seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Return the study's regression tables, keyed by name, using a 70/30 train/test split of the complete rows."""
    spark = outcomes_df.sparkSession
    measures = get_measure_columns(outcomes_df)
    regressors = get_regressor_columns(measures)
    df = materialize(
        assign_holdout_split(
            regression.complete_rows(outcomes_df, [*regressors, TARGET]), seed=seed
        )
    )
    train_moments = regression.collect_moments(
        df.filter("not held_out"), [*regressors, TARGET]
    )
    test_moments = regression.collect_moments(
        df.filter("held_out"), [*regressors, TARGET]
    )
    fit = fit_least_squares(train_moments, TARGET, regressors)
    test_r2 = fit.r2_on(test_moments) if fit else None
    significant = regression.significant_regressors(fit)
    row_count = outcomes_df.count()
    return {
        "rows_used": create_small_dataframe(
            spark,
            [(row_count, train_moments.rows, test_moments.rows)],
            "table_rows long, fitted_rows long, held_out_rows long",
        ),
        "fit_summary": regression.summary_table(
            spark, fit, row_count - test_moments.rows
        ),
        "coefficients": regression.coefficient_table(spark, fit),
        "significant_measures": describe_measures(
            lookup_df, [name for name in significant if name in measures]
        ),
        "predictions": df.select(
            *PREDICTION_COLUMNS,
            "held_out",
            regression.prediction(fit).alias("predicted"),
            bround(lit(test_r2).cast("double"), R2_DECIMALS).alias("test_r2"),
            lit(";".join(significant) if fit else None)
            .cast("string")
            .alias("significant_terms"),
        ),
    }


def run_outcome_study(
    spark: SparkSession, outcomes_table: str, lookup_table: str, target: str
) -> StoredFolder:
    """Analyze the outcome table, given by path or catalog name, and publish all results together to ``target``."""
    outcomes_df = read_table(spark, outcomes_table)
    lookup_df = read_table(spark, lookup_table)
    tables = describe_outcomes(outcomes_df, lookup_df) | regress_outcomes(
        outcomes_df, lookup_df
    )
    study = StoredFolder(spark, target)
    with study.replacing() as output_dir:
        run_concurrently(
            spark,
            [
                partial(df.write.parquet, f"{output_dir}/{name}")
                for name, df in tables.items()
            ],
        )
    return study


def read_study_table(study: StoredFolder, name: str) -> DataFrame:
    return study.spark.read.parquet(f"{study.location()}/{name}")
