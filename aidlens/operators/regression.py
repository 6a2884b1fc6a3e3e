"""Ordinary least squares with classical inference.

One distributed pass reduces a DataFrame to its :class:`Moments`. Subsequent fits on those rows, such
as backward elimination steps or one fit per held-out group, need no further pass over the data.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, pandas_udf, struct

from aidlens.functions import moments as moments_module
from aidlens.functions.distributions import (
    f_upper_tail,
    t_critical,
    t_two_sided_p_value,
)
from aidlens.functions.moments import LinearFit, Moments, fit_least_squares
from aidlens.operators.statistics import pairwise_moments
from aidlens.sources.inputs import create_small_dataframe

INTERCEPT = "const"
SIGNIFICANCE = 0.05

# Pickle the moments module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(moments_module)


def complete_rows(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Filter to rows where all ``variables`` are finite numbers."""
    return df.where(
        " and ".join(f"abs(`{name}`) < double('inf')" for name in variables)
    )


def collect_moments(df: DataFrame, variables: Sequence[str]) -> Moments:
    """Compute the moments of the complete rows and collect them to the driver."""
    return Moments.from_pairs(
        variables, pairwise_moments(complete_rows(df, variables), variables).collect()
    )


def fit_ols(df: DataFrame, target: str, regressors: Sequence[str]) -> LinearFit | None:
    """Fit OLS on the complete rows. Return None for too few rows, collinear regressors or a constant target."""
    return _discard_constant_target_fit(
        fit_least_squares(
            collect_moments(df, [*regressors, target]), target, regressors
        )
    )


def fit_clustered(
    df: DataFrame, cluster_col: str, target: str, regressors: Sequence[str]
) -> LinearFit | None:
    """Run :func:`fit_ols` with cluster-robust standard errors.

    Uses the sandwich estimator of Liang and Zeger (1986) with the usual small-sample correction.
    Tests use G - 1 degrees of freedom for G clusters. Returns None if there is only one cluster.
    """
    fit = fit_ols(df, target, regressors)
    if fit is None:
        return None
    residuals = complete_rows(df, [*regressors, target]).withColumn(
        "_residual", col(target) - prediction(fit)
    )
    sums = [expr(f"sum(_residual * `{name}`) as `{name}`") for name in regressors]
    by_cluster = residuals.groupBy(cluster_col).agg(
        F.sum("_residual").alias(INTERCEPT), *sums
    )
    scores = collect_moments(by_cluster, [INTERCEPT, *regressors])
    if scores.rows < 2:
        return None
    correction = (
        scores.rows / (scores.rows - 1) * (fit.observations - 1) / fit.df_residual
    )
    covariance = (
        correction * fit.unit_covariance @ scores.products @ fit.unit_covariance
    )
    return replace(
        fit, std_errors=np.sqrt(np.diag(covariance)), df_residual=scores.rows - 1
    )


def variance_inflation_factors(df: DataFrame, regressors: Sequence[str]) -> DataFrame:
    """Regress each regressor on the others and return its ``r2`` and variance inflation factor (``inflation``).

    Both are null if that regression cannot be fitted.
    """
    moments = collect_moments(df, regressors)
    rows = []
    for term in regressors:
        fit = _discard_constant_target_fit(
            fit_least_squares(
                moments, term, [name for name in regressors if name != term]
            )
        )
        rows.append(
            (term, 1 - fit.residual_squares / fit.total_squares if fit else None)
        )
    r2_df = create_small_dataframe(df.sparkSession, rows, "term string, r2 double")
    return r2_df.withColumn("inflation", expr("try_divide(1, 1 - r2)"))


def prediction(fit: LinearFit | None) -> Column:
    """Return an expression for each row's fitted value, or null if ``fit`` is None."""
    if fit is None:
        return lit(None).cast("double")
    intercept, *slopes = fit.coefficients.tolist()
    return expr(
        " + ".join(
            [
                f"{intercept!r}D",
                *(f"{b!r}D * `{name}`" for b, name in zip(slopes, fit.regressors)),
            ]
        )
    )


def p_values(fit: LinearFit) -> list[float]:
    return [
        t_two_sided_p_value(t_value, fit.df_residual)
        for t_value in fit.t_values.tolist()
    ]


def significant_regressors(
    fit: LinearFit | None, alpha: float = SIGNIFICANCE
) -> list[str]:
    """Return the regressors whose two-sided p-value is below ``alpha``, sorted alphabetically."""
    return (
        sorted(name for name, p in zip(fit.regressors, p_values(fit)[1:]) if p < alpha)
        if fit
        else []
    )


def coefficient_table(
    spark: SparkSession, fit: LinearFit | None, alpha: float = SIGNIFICANCE
) -> DataFrame:
    """Return each term's estimate, standard error, t-test and ``1 - alpha`` confidence interval; empty if no fit."""
    schema = (
        "term string, coefficient double, std_error double, t_value double, p_value double, "
        "ci_low double, ci_high double"
    )
    if fit is None:
        return create_small_dataframe(spark, [], schema)
    margins = t_critical(alpha, fit.df_residual) * fit.std_errors
    estimates = (fit.coefficients, fit.std_errors, fit.t_values, p_values(fit))
    interval = (fit.coefficients - margins, fit.coefficients + margins)
    return create_small_dataframe(
        spark, zip([INTERCEPT, *fit.regressors], *estimates, *interval), schema
    )


def summary_table(
    spark: SparkSession, fit: LinearFit | None, total_rows: int
) -> DataFrame:
    """Return a one-row model summary with R-squared, the F-test and information criteria; empty if no fit."""
    schema = (
        "observations long, rows_dropped long, df_model int, df_residual long, r2 double, adjusted_r2 double, "
        "f_statistic double, f_p_value double, log_likelihood double, aic double, bic double"
    )
    if fit is None:
        return create_small_dataframe(spark, [], schema)
    num_obs = fit.observations
    df_model = len(fit.regressors)
    num_terms = len(fit.coefficients)
    unexplained = (
        np.float64(fit.residual_squares) / fit.total_squares
        if fit.total_squares
        else np.float64("nan")
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        f_statistic = float(
            (1 - unexplained) / df_model / (unexplained / fit.df_residual)
        )
        log_likelihood = float(
            -num_obs / 2 * (np.log(2 * math.pi * fit.residual_squares / num_obs) + 1)
        )
    row = (
        num_obs,
        total_rows - num_obs,
        df_model,
        fit.df_residual,
        1 - unexplained,
        1 - unexplained * (num_obs - 1) / fit.df_residual,
        f_statistic,
        f_upper_tail(f_statistic, df_model, fit.df_residual),
        log_likelihood,
        2 * num_terms - 2 * log_likelihood,
        math.log(num_obs) * num_terms - 2 * log_likelihood,
    )
    return create_small_dataframe(spark, [row], schema)


def fit_each_target(
    df: DataFrame, targets: Sequence[str], regressors: Sequence[str]
) -> dict[str, LinearFit]:
    """Fit OLS for several targets in one pass, each on its own complete rows. Omit targets that cannot be fitted."""
    variables = [*regressors, "_value"]
    unpivoted = complete_rows(
        df.unpivot(list(regressors), list(targets), "_target", "_value"), variables
    )
    pairs = pairwise_moments(unpivoted, variables, by=["_target"]).collect()
    fits = {}
    for target in targets:
        moments = Moments.from_pairs(
            [*regressors, target], (pair for pair in pairs if pair["_target"] == target)
        )
        if fit := _discard_constant_target_fit(
            fit_least_squares(moments, target, regressors)
        ):
            fits[target] = fit
    return fits


def run_backward_elimination(
    df: DataFrame, target: str, regressors: Sequence[str], alpha: float = SIGNIFICANCE
) -> DataFrame:
    """Drop the least significant regressor and refit on the same rows until all remaining ones are significant."""
    schema = "term string, removed_in_round int, coefficient double"
    moments = collect_moments(df, [*regressors, target])
    fit = _discard_constant_target_fit(fit_least_squares(moments, target, regressors))
    if fit is None:
        return create_small_dataframe(df.sparkSession, [], schema)
    removed: list[str] = []
    while fit.regressors:
        min_abs_t, least_significant = min(
            zip(np.nan_to_num(np.abs(fit.t_values[1:])).tolist(), fit.regressors)
        )
        if t_two_sided_p_value(min_abs_t, fit.df_residual) < alpha:
            break
        removed.append(least_significant)
        fit = fit_least_squares(
            moments, target, [name for name in regressors if name not in removed]
        )
    retained = [
        (term, None, value)
        for term, value in zip([INTERCEPT, *fit.regressors], fit.coefficients)
    ]
    return create_small_dataframe(
        df.sparkSession,
        retained + [(term, step, None) for step, term in enumerate(removed, 1)],
        schema,
    )


def score_held_out_groups(
    df: DataFrame, group_col: str, target: str, regressors: Sequence[str]
) -> DataFrame:
    """Run leave-one-group-out cross-validation on the complete rows and return each group's ``r2``.

    Training moments are the overall moments minus the held-out group's, so any number of groups takes
    two passes. Each group's small linear system is solved in the task that holds its aggregates.
    """
    variables = [*regressors, target]
    total_moments = collect_moments(df, variables)

    def score_group(pairs: Sequence[dict]) -> float | None:
        held_out = Moments.from_pairs(variables, pairs)
        fit = fit_least_squares(total_moments.without(held_out), target, regressors)
        return fit.r2_on(held_out) if fit else None

    @pandas_udf("double")
    def score_groups(groups: pd.Series) -> pd.Series:
        return pd.Series([score_group(pairs) for pairs in groups], dtype="float64")

    group_moments = (
        pairwise_moments(complete_rows(df, variables), variables, by=[group_col])
        .groupBy(group_col)
        .agg(
            F.max("pair_rows").alias("test_rows"),
            collect_list(struct("a", "b", "pair_rows", "mean_a", "products")).alias(
                "pairs"
            ),
        )
    )
    train_rows = (total_moments.rows - col("test_rows")).alias("train_rows")
    return group_moments.select(
        group_col, train_rows, "test_rows", score_groups("pairs").alias("r2")
    )


def _discard_constant_target_fit(fit: LinearFit | None) -> LinearFit | None:
    return fit if fit and fit.total_squares > 0 else None
