import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from modelframe.functions import randomness, scalar, selectors, sqltext
from modelframe.functions.distributions import (
    f_upper_tail,
    student_t_quantile,
    student_t_two_sided_p_value,
)
from modelframe.functions.solvers import (
    ConvergenceError,
    TaylorExpansion,
    expansion_from_stencil,
    independent_column_mask,
    minimize_batched,
    solve_l1_quadratic,
    stencil_points,
)
from modelframe.functions.splines import SplineBasis
from tests.support import (
    fit_least_squares,
    natural_spline_basis,
    to_pandas,
    to_spark,
    add_intercept,
)


def test_literals_round_trip_through_sql_parser(spark):
    # Synthetic strings that would break a naively quoted SQL literal.
    strings = [
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "'); DROP TABLE x; --",
        "é\n\t",
        "",
    ]
    values = [
        *strings,
        0.1 + 0.2,
        -1e-300,
        float("inf"),
        -(2**63),
        True,
        None,
        datetime.date(2020, 2, 29),
    ]
    assert (
        list(spark.range(1).selectExpr(*map(sqltext.literal, values)).first()) == values
    )


def test_column_names_are_deduplicated_case_insensitively():
    assert sqltext.column_names(["a_Mr.", "a_MR.", "b"], taken=["B"]) == [
        "a_Mr.",
        "a_MR._2",
        "b_2",
    ]


@pytest.mark.parametrize(
    "variants",
    [
        ["id * 2.5D - 1e-05D", "id * -3.0D - 7.0D", "id * 2.5D - 1e+20D"],
        ["array(1.0D, 2.0D)[1]", "array(3.0D, 4.0D, 5.0D)[1]", "array(0.5D, -0.5D)[1]"],
        ["length('1.0D') + 1.0D", "length('22.0D') + 2.0D", "length('1.0D') + 3.0D"],
        ["id + 1.0D", "double(NULL)", "id + 1.0D + 2.0D"],
    ],
)
def test_case_by_index_selects_matching_variant(spark, variants):
    df = (
        spark.range(3)
        .selectExpr("int(id) AS id")
        .selectExpr("id", sqltext.case_by_index("id", variants), *variants)
    )
    assert all(row[1] == row[2 + row[0]] for row in df.collect())


def test_scalar_functions_propagate_missing_values(spark):
    df = to_spark(
        spark,
        x=[0.0, 20.0, 20.5, 41.0, np.nan, None],
        name=["A, Mr. B", "none", "", None, "St. X", "a."],
    )
    result = df.orderBy("id").select(
        scalar.cut("x", [0, 20, 40]),
        scalar.if_else(scalar.finite_or_null("x") > 20, "old", "young"),
        scalar.recode("x", {0: "zero"}),
        scalar.first_match("name", r"[A-Za-z]+\."),
    )
    assert list(zip(*result.collect())) == [
        (None, "(0,20]", "(20,40]", None, None, None),
        ("young", "young", "old", "old", None, None),
        ("zero", None, None, None, None, None),
        ("Mr.", None, None, None, "St.", "a."),
    ]


def test_selectors_combine_names_types_and_roles(spark):
    schema = StructType.fromDDL("id int, y double, `a.x` double, b_x string, c date")

    def resolve(selector):
        return selectors.resolve_columns(
            selector, schema, {"id": selectors.ID, "y": selectors.OUTCOME}
        )

    assert (
        resolve(selectors.NUMERIC_PREDICTORS)
        == resolve(selectors.starts_with("a."))
        == ["a.x"]
    )
    assert resolve(
        selectors.ends_with("x") - selectors.NOMINAL_PREDICTORS | selectors.OUTCOMES
    ) == ["y", "a.x"]
    assert resolve(~selectors.PREDICTORS) == selectors.column_range(schema, "id", "y")
    with pytest.raises(ValueError, match="no column named z"):
        resolve(["y", "z"])


def test_random_draws_have_expected_moments_and_are_uncorrelated(spark):
    draws = [
        randomness.uniform(1, "a", "id"),
        randomness.uniform(2, "a", "id"),
        randomness.normal(1, "a", "id"),
    ]
    samples = to_pandas(
        spark.range(20_000).select(*draws, col("id")).toDF("u", "v", "z", "id")
    )
    np.testing.assert_allclose(
        samples[["u", "z"]].agg(["mean", "var"]), [[0.5, 0], [1 / 12, 1]], atol=0.03
    )
    np.testing.assert_allclose(samples.corr(), np.eye(4), atol=0.03)


@pytest.mark.parametrize(
    ("probability", "degrees", "published"),
    [
        (0.975, 1, 12.7062047362),
        (0.95, 8, 1.8595480375),
        (0.025, 30, -2.0422724563),
        (0.975, 1e12, 1.9599639845),
    ],
)
def test_student_t_quantiles_match_published_tables(probability, degrees, published):
    assert student_t_quantile(probability, degrees) == pytest.approx(
        published, abs=1e-9
    )


@pytest.mark.parametrize("statistic", [0.0, 0.3, 5.0, 300.0])
def test_student_t_p_value_matches_closed_form_for_two_degrees_of_freedom(statistic):
    assert student_t_two_sided_p_value(statistic, 2) == pytest.approx(
        1 - statistic / np.sqrt(2 + statistic**2), rel=1e-9
    )


def test_spline_basis_spans_natural_splines_including_extrapolation(spark):
    knots = [1.0, 1.5, 1.5, 4.0, 4.2, 9.0]
    values = np.linspace(-3, 12, 61)
    basis = SplineBasis.on(knots)
    curve = natural_spline_basis(values, knots) @ [1, -2, 3, 0.5]
    weights = fit_least_squares(add_intercept(basis.at(values)), curve)
    curve_df = to_spark(spark, x=values).selectExpr(
        "id", f"{basis.curve_sql('x', weights[1:])} AS y"
    )
    assert basis.size == 4
    np.testing.assert_allclose(
        weights[0] + to_pandas(curve_df, "id").y, curve, atol=1e-10
    )


def test_linearly_dependent_columns_are_detected_in_order():
    a, b, c = np.random.default_rng(0).normal(size=(3, 50))
    assert independent_column_mask(np.cov([a, 0 * a, 1e6 * b, a - b, c])).tolist() == [
        True,
        False,
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("non_negative", [False, True])
@pytest.mark.parametrize("seed", range(10))
def test_l1_solver_is_optimal_with_collinear_and_duplicate_columns(seed, non_negative):
    rng = np.random.default_rng(seed)
    matrix = rng.normal(size=(200, 1)) + 0.01 * rng.normal(size=(200, 12))
    matrix[:, 5] = matrix[:, 4]
    gram = matrix.T @ matrix / 200
    xty = matrix.T @ (matrix[:, 0] + rng.normal(size=200)) / 200
    l1 = np.full(12, 10.0 ** -(1 + seed % 5))
    solution = solve_l1_quadratic(gram, xty, l1, non_negative)
    neg_grad = xty - gram @ solution
    assert np.abs(neg_grad - l1 * np.sign(solution))[solution != 0].max() < 1e-9
    assert ((neg_grad if non_negative else np.abs(neg_grad)) <= l1 + 1e-9).all()
    assert not non_negative or solution.min() >= 0


def test_batched_newton_converges_on_rosenbrock_function():
    def expand(points):
        losses = {
            key: [(1 - x) ** 2 + 10 * (y - x * x) ** 2 for x, y in stencil_points(p)]
            for key, p in points.items()
        }
        return {
            key: expansion_from_stencil(points[key], np.array(values))
            for key, values in losses.items()
        }

    results = minimize_batched(
        {"far": np.array([-1.2, 1.0]), "near": np.array([1.1, 1.1])}, expand
    )
    np.testing.assert_allclose(
        [result.point for result in results.values()], 1, atol=1e-5
    )


@pytest.mark.parametrize("spare", [3, 40, 70_000])
@pytest.mark.parametrize("statistic", [0.0, 0.3, 1.0, 9.0, 50.0])
def test_f_distribution_matches_special_cases(statistic, spare):
    assert f_upper_tail(statistic, 1, spare) == pytest.approx(
        student_t_two_sided_p_value(statistic**0.5, spare), rel=1e-7
    )
    assert f_upper_tail(statistic, 2, spare) == pytest.approx(
        (1 + 2 * statistic / spare) ** (-spare / 2), rel=1e-7
    )
    assert f_upper_tail(1.0, spare, spare) == pytest.approx(0.5)


def test_minimize_batched_raises_at_iteration_limit():
    def expand_unbounded_objective(points):
        return {0: TaylorExpansion(points[0], -points[0][0], -np.ones(1), np.eye(1))}

    with pytest.raises(ConvergenceError):
        minimize_batched({0: np.zeros(1)}, expand_unbounded_objective)


def test_keyed_poisson_draws_have_expected_mean_and_variance():
    means = np.array([1, 3, 5000])
    draws = randomness.poisson_draws(
        means, randomness.splitmix64(means), randomness.splitmix64(np.arange(40_000), 7)
    )
    np.testing.assert_allclose(
        [draws.mean(axis=0), draws.var(axis=0)], [means, means], rtol=0.03
    )
