"""Validate the regressions against NumPy fits on the raw rows and against published statistical tables."""

import math
from functools import cache
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from aidlens.functions.distributions import (
    f_upper_tail,
    t_critical,
    t_two_sided_p_value,
)
from aidlens.operators import regression
from aidlens.plans.study import PREDICTION_COLUMNS, TARGET
from aidlens.queries import regression as queries
from aidlens.queries.measures import DISTINCT_LOOKUP_SQL
from aidlens.queries.outcomes import (
    NUMERIC_HISTOGRAMS_SQL,
    OUTCOME_ROWS_SQL,
    outcome_rows,
)
from aidlens.queries.regression import REGRESSORS
from aidlens.schemas import OUTCOMES
from aidlens.sources.inputs import create_small_dataframe
from tests.support import assert_rows, rows_of, run_sql

cached_outcome_rows = cache(outcome_rows)


def fit_reference_ols(pdf, target=TARGET, regressors=REGRESSORS):
    def build_design_matrix(rows):
        return np.column_stack([np.ones(len(rows)), rows[list(regressors)]])

    complete_rows = pdf.dropna(subset=[*regressors, target])
    pseudoinverse = np.linalg.pinv(build_design_matrix(complete_rows))
    coefficients = pseudoinverse @ complete_rows[target]
    residual_dof = len(complete_rows) - len(coefficients)
    sse = (
        (complete_rows[target] - build_design_matrix(complete_rows) @ coefficients) ** 2
    ).sum()
    std_errors = np.sqrt(sse / residual_dof * (pseudoinverse**2).sum(axis=1))
    terms = pd.DataFrame(
        {"coefficient": coefficients, "error": std_errors}, ["const", *regressors]
    )
    terms["t"] = coefficients / std_errors
    terms["p"] = [t_two_sided_p_value(t, residual_dof) for t in terms.t]
    significant = sorted(set(terms.index[terms.p < 0.05]) - {"const"})
    return SimpleNamespace(
        used=complete_rows,
        inverse=pseudoinverse,
        terms=terms,
        df=residual_dof,
        sse=sse,
        significant=significant,
        predict=lambda rows: build_design_matrix(rows) @ coefficients,
    )


def r2(actual, predicted):
    return 1 - ((actual - predicted) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request, monkeypatch):
    """Return an input directory, caching its outcome table so it is built only once across tests."""
    monkeypatch.setattr(queries, "outcome_rows", cached_outcome_rows)
    return request.getfixturevalue(request.param)


@pytest.fixture
def frame(data_dir):
    return run_sql(OUTCOME_ROWS_SQL, data_dir).to_pandas()


def test_tail_probabilities_match_closed_forms_and_published_tables():
    for t in (0.0, 0.3, 2.0, 40.0):
        assert t_two_sided_p_value(t, 1) == pytest.approx(
            1 - 2 * math.atan(t) / math.pi
        )
        assert t_two_sided_p_value(-t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t))
        assert t_two_sided_p_value(t, 10**12) == pytest.approx(
            math.erfc(t / math.sqrt(2)), abs=1e-7
        )
        assert f_upper_tail(t, 2, 30) == pytest.approx((1 + t / 15) ** -15)
    assert [t_critical(0.05, dof) for dof in (1, 3, 120)] == pytest.approx(
        [12.7062, 3.18245, 1.97993], rel=1e-5
    )
    assert f_upper_tail(3.3258, 5, 10) == pytest.approx(0.05, abs=1e-5)
    assert t_two_sided_p_value(math.inf, 5) == 0


def test_fit_ols_matches_hand_computed_values(spark):
    df = create_small_dataframe(
        spark,
        [(1, 2), (2, 4), (3, 5), (4, 4), (5, 5), (6, None), (math.nan, 1)],
        "x double, y double",
    )
    fit = regression.fit_ols(df, "y", ["x"])
    expected = [
        ("const", 2.2, 0.9381, 2.3452, 0.1007, -0.7854, 5.1854),
        ("x", 0.6, 0.2828, 2.1213, 0.1240, -0.3001, 1.5001),
    ]
    assert_rows(regression.coefficient_table(spark, fit), expected, tolerance=1e-4)
    expected_summary = [
        (5, 2, 1, 3, 0.6, 0.4667, 4.5, 0.1240, -5.2598, 14.5195, 13.7384)
    ]
    assert_rows(
        regression.summary_table(spark, fit, 7), expected_summary, tolerance=1e-4
    )
    assert_rows(
        regression.run_backward_elimination(df, "y", ["x"]),
        [("const", None, 4.0), ("x", 1, None)],
    )


@pytest.mark.parametrize(
    ("rows", "b", "y"),
    [
        (3, "id * id", "sin(id)"),
        (50, "0.1D * id + 3", "sin(id)"),
        (50, "0.1D", "sin(id)"),
        (50, "id * id", "0.1D"),
    ],
    ids=["too few rows", "collinear", "constant regressor", "constant target"],
)
def test_fit_ols_returns_none_for_degenerate_input(spark, rows, b, y):
    df = spark.range(rows).selectExpr("id as a", f"{b} as b", f"{y} as y")
    assert regression.fit_ols(df, "y", ["a", "b"]) is None


def test_group_r2_is_null_for_constant_training_regressor_or_test_target(spark):
    df = spark.range(90).selectExpr(
        "id % 3 as state",
        "cos(id) as a",
        "if(id % 3 = 0, id, 0.7D) as b",
        "if(id % 3 = 1, 0.3D, sin(id)) as y",
    )
    scores = {
        row.state: row.r2
        for row in regression.score_held_out_groups(
            df, "state", "y", ["a", "b"]
        ).collect()
    }
    assert scores[0] is None and scores[1] is None and scores[2] is not None


def test_coefficients_and_significant_terms(spark, data_dir, frame):
    fit = fit_reference_ols(frame)
    critical_value = t_critical(0.05, fit.df)
    terms = [
        (term, coef, se, t, round(p, 6))
        for term, coef, se, t, p in fit.terms.itertuples()
    ]
    expected = [
        (term, coef, se, t, p, coef - critical_value * se, coef + critical_value * se)
        for term, coef, se, t, p in terms
    ]
    assert_rows(queries.ols_coefficients(spark, data_dir), expected)
    expected_significant = [
        (term, coef, t, p) for term, coef, _, t, p in terms if abs(t) > critical_value
    ]
    assert_rows(queries.significant_terms(spark, data_dir), expected_significant)


def test_ols_summary_matches_reference(spark, data_dir, frame):
    fit = fit_reference_ols(frame)
    (summary,) = queries.ols_summary(spark, data_dir).collect()
    assert summary[:4] == (len(fit.used), len(frame) - len(fit.used), 16, fit.df)
    assert summary.r2 == pytest.approx(r2(fit.used[TARGET], fit.predict(fit.used)))
    assert summary.aic == pytest.approx(
        len(fit.used) * (math.log(2 * math.pi * fit.sse / len(fit.used)) + 1) + 34
    )


def test_significant_measure_descriptions_and_histograms(spark, data_dir, frame):
    names = f"{fit_reference_ols(frame).significant}::VARCHAR[]"
    descriptions_sql = f"""
        SELECT row_number() OVER (ORDER BY category NULLS LAST, measureid, measure NULLS LAST),
               measureid, measure, category
        FROM ({DISTINCT_LOOKUP_SQL}) WHERE measureid IN (SELECT upper(unnest({names})))
    """
    assert_rows(
        queries.describe_significant(spark, data_dir),
        rows_of(run_sql(descriptions_sql, data_dir)),
    )
    histograms_sql = f"SELECT * FROM ({NUMERIC_HISTOGRAMS_SQL}) WHERE variable_name IN (SELECT unnest({names}))"
    assert_rows(
        queries.significant_histograms(spark, data_dir),
        rows_of(run_sql(histograms_sql, data_dir)),
    )


def test_predictions_include_rows_with_missing_target(spark, data_dir, frame):
    rows = frame.dropna(subset=list(REGRESSORS))
    expected = (
        rows[list(PREDICTION_COLUMNS)]
        .assign(predicted=fit_reference_ols(frame).predict(rows))
        .replace({np.nan: None})
    )
    assert_rows(queries.ols_predict(spark, data_dir), expected.itertuples(index=False))


def test_r2_score_uses_leave_one_state_out_cross_validation(spark, data_dir, frame):
    complete_rows = fit_reference_ols(frame).used
    expected = []
    for state, test_rows in complete_rows.groupby("state_id"):
        predicted = fit_reference_ols(complete_rows.drop(test_rows.index)).predict(
            test_rows
        )
        score = (
            round(r2(test_rows[TARGET], predicted), 4)
            if test_rows[TARGET].nunique() > 1
            else None
        )
        expected.append(
            (state, len(complete_rows) - len(test_rows), len(test_rows), score)
        )
    assert_rows(queries.r2_score(spark, data_dir), expected)


def test_each_outcome_is_fitted_on_its_complete_rows(spark, data_dir, frame):
    fits = {outcome: fit_reference_ols(frame, outcome) for outcome in OUTCOMES}
    expected = [
        (outcome, term, len(fit.used), coef, se)
        for outcome, fit in fits.items()
        for term, coef, se, *_ in fit.terms.itertuples()
    ]
    assert_rows(queries.ols_all_outcomes(spark, data_dir), expected)


def test_backward_selection(spark, data_dir, frame):
    fit, expected = fit_reference_ols(frame), []
    while len(fit.significant) < len(fit.terms) - 1:
        least_significant = fit.terms.drop("const").t.abs().idxmin()
        expected.append((least_significant, len(expected) + 1, None))
        fit = fit_reference_ols(
            fit.used, regressors=fit.terms.index.drop(["const", least_significant])
        )
    expected += [(term, None, coef) for term, coef in fit.terms.coefficient.items()]
    assert_rows(queries.ols_backward_selection(spark, data_dir), expected)


def test_standard_errors_clustered_by_county(spark, data_dir, frame):
    fit = fit_reference_ols(frame)
    influence = pd.DataFrame(
        (fit.inverse * (fit.used[TARGET] - fit.predict(fit.used)).to_numpy()).T
    )
    county_influence = influence.groupby(fit.used.county_fips.to_numpy()).sum()
    num_counties = len(county_influence)
    std_errors = np.sqrt(
        (county_influence**2).sum()
        * num_counties
        / (num_counties - 1)
        * (len(fit.used) - 1)
        / fit.df
    )
    expected = [
        (term, coef, se, round(t_two_sided_p_value(coef / se, num_counties - 1), 6))
        for (term, coef), se in zip(fit.terms.coefficient.items(), std_errors)
    ]
    result = queries.ols_clustered_errors(spark, data_dir)
    assert_rows(result.select("term", "coefficient", "std_error", "p_value"), expected)


def test_vif_matches_diagonal_of_inverse_correlation_matrix(spark, data_dir, frame):
    vifs = np.diag(np.linalg.inv(fit_reference_ols(frame).used[REGRESSORS].corr()))
    assert_rows(
        queries.variance_inflation(spark, data_dir), zip(REGRESSORS, 1 - 1 / vifs, vifs)
    )


def test_outcome_study_fits_on_exactly_the_training_split(spark, data_dir, frame):
    study = queries.outcome_study(spark, data_dir).toArrow()
    complete_rows = fit_reference_ols(frame).used
    assert_rows(
        study.select(PREDICTION_COLUMNS),
        complete_rows[list(PREDICTION_COLUMNS)].itertuples(index=False),
    )

    city_regressors = complete_rows[
        ["city", "state_id", "county_fips", *REGRESSORS]
    ].drop_duplicates()
    rows = study.to_pandas().merge(city_regressors)
    fit = fit_reference_ols(rows[~rows.held_out])
    test_rows = rows[rows.held_out]
    assert abs(len(test_rows) - 0.3 * len(rows)) <= 2.5 * math.sqrt(len(rows))
    assert rows.predicted.to_numpy() == pytest.approx(fit.predict(rows))
    assert set(rows.test_r2) == {round(r2(test_rows[TARGET], test_rows.predicted), 4)}
    assert set(rows.significant_terms) == {";".join(fit.significant)}


def test_only_variance_inflation_returns_rows_for_empty_input(
    spark, empty_dir, monkeypatch
):
    monkeypatch.setattr(queries, "outcome_rows", cached_outcome_rows)
    assert [
        query.__name__ for query in queries.QUERIES if query(spark, empty_dir).collect()
    ] == ["variance_inflation"]
