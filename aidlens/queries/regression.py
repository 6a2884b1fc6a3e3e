"""Regressions of deaths per million on density and the health measures.

Each model is fitted on the outcome table's complete rows. If there are too few rows, the regressors are
collinear or the outcome is constant, no model is fitted and the queries that report on it return no rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col

from aidlens.operators import regression, statistics
from aidlens.operators.measures import describe_measures, measure_lookup
from aidlens.plans.regional_etl import lookup_table, store_outcomes
from aidlens.plans.study import (
    PREDICTION_COLUMNS,
    R2_DECIMALS,
    TARGET,
    read_study_table,
    get_regressor_columns,
    run_outcome_study,
)
from aidlens.queries.outcomes import outcome_rows, regional_inputs
from aidlens.schemas import MEASURES, OUTCOMES
from aidlens.sources.inputs import read_input, create_small_dataframe
from aidlens.workspace import scratch_folder

REGRESSORS = get_regressor_columns(MEASURES)
P_VALUE_DECIMALS = 6


def _coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.coefficient_table(
        spark, regression.fit_ols(outcome_rows(spark, data_dir), TARGET, REGRESSORS)
    )


def _significant_regressors(outcomes_df: DataFrame) -> list[str]:
    return regression.significant_regressors(
        regression.fit_ols(outcomes_df, TARGET, REGRESSORS)
    )


def _round_p_values(df: DataFrame, p_value_col: str = "p_value") -> DataFrame:
    return df.withColumn(p_value_col, F.round(p_value_col, P_VALUE_DECIMALS))


def outcome_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the outcome table, run the full study on it, and return the predictions with the held-out R-squared."""
    output_dir = scratch_folder(spark, "regional")
    outcomes = store_outcomes(*regional_inputs(spark, data_dir), output_dir)
    study = run_outcome_study(
        spark,
        outcomes.path,
        lookup_table(spark, output_dir).path,
        f"{output_dir}/study",
    )
    return read_study_table(study, "predictions")


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's coefficient, standard error, t-test and 95% confidence interval."""
    return _round_p_values(_coefficients(spark, data_dir))


def ols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model summary: goodness of fit, overall significance and information criteria."""
    outcomes_df = outcome_rows(spark, data_dir)
    summary = regression.summary_table(
        spark, regression.fit_ols(outcomes_df, TARGET, REGRESSORS), outcomes_df.count()
    )
    return _round_p_values(summary, "f_p_value")


def significant_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that are significant at the 5% level, based on unrounded p-values."""
    significant_df = _coefficients(spark, data_dir).filter(
        col("p_value") < regression.SIGNIFICANCE
    )
    return _round_p_values(
        significant_df.select("term", "coefficient", "t_value", "p_value")
    )


def describe_significant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptions of the significant health measures, ordered by category."""
    significant = [
        name
        for name in _significant_regressors(outcome_rows(spark, data_dir))
        if name in MEASURES
    ]
    return describe_measures(
        measure_lookup(read_input(spark, data_dir, "health_measures")), significant
    )


def significant_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the significant regressors over the full outcome table."""
    outcomes_df = outcome_rows(spark, data_dir)
    return statistics.compute_histograms(
        outcomes_df, _significant_regressors(outcomes_df)
    )


def ols_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict deaths per million for every city with no missing regressors, even if its outcome is missing."""
    outcomes_df = outcome_rows(spark, data_dir)
    prediction_col = regression.prediction(
        regression.fit_ols(outcomes_df, TARGET, REGRESSORS)
    ).alias("predicted")
    predictions_df = regression.complete_rows(outcomes_df, REGRESSORS).select(
        *PREDICTION_COLUMNS, prediction_col
    )
    return predictions_df.filter("predicted is not null")


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute R-squared for each state using leave-one-state-out cross-validation."""
    scores_df = regression.score_held_out_groups(
        outcome_rows(spark, data_dir), "state_id", TARGET, REGRESSORS
    )
    return scores_df.withColumn("r2", bround("r2", R2_DECIMALS))


def ols_all_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the same regression for each outcome: cases, deaths, case growth and death growth."""
    fits = regression.fit_each_target(
        outcome_rows(spark, data_dir), OUTCOMES, REGRESSORS
    )
    rows = [
        (outcome, term, fit.observations, coefficient, std_error)
        for outcome, fit in fits.items()
        for term, coefficient, std_error in zip(
            [regression.INTERCEPT, *REGRESSORS], fit.coefficients, fit.std_errors
        )
    ]
    schema = "outcome string, term string, observations long, coefficient double, std_error double"
    return create_small_dataframe(spark, rows, schema)


def ols_backward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward elimination and return the elimination order and the coefficients of the retained regressors."""
    return regression.run_backward_elimination(
        outcome_rows(spark, data_dir), TARGET, REGRESSORS
    )


def ols_clustered_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficients like :func:`ols_coefficients`, with standard errors clustered by county.

    All cities in a county share the same outcome, so classical standard errors overstate significance.
    """
    fit = regression.fit_clustered(
        outcome_rows(spark, data_dir), "county_fips", TARGET, REGRESSORS
    )
    return _round_p_values(regression.coefficient_table(spark, fit))


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variance inflation factors (VIF) to detect multicollinearity, which makes coefficients unreliable."""
    complete_df = regression.complete_rows(outcome_rows(spark, data_dir), [TARGET])
    return regression.variance_inflation_factors(complete_df, REGRESSORS)


QUERIES = (
    outcome_study,
    ols_coefficients,
    ols_summary,
    significant_terms,
    describe_significant,
    significant_histograms,
    ols_predict,
    r2_score,
    ols_all_outcomes,
    ols_backward_selection,
    ols_clustered_errors,
    variance_inflation,
)
