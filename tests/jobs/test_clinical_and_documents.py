import numpy as np
import pytest

from modelframe.plans import clinical
from modelframe.workflow import FittedWorkflow
from tests.support import (
    dummy_encode,
    fit_least_squares,
    output,
    to_pandas,
    to_spark,
    add_intercept,
)


def assert_local_maximum(objective, point, relative_step):
    for delta in np.diag(relative_step * np.abs(point)):
        assert max(objective(point + delta), objective(point - delta)) < objective(
            point
        )


def test_mixed_model_maximizes_restricted_likelihood(tables, tmp_path):
    result = tables.run(clinical.growth_mixed_model, tmp_path).set_index("term")
    visits = tables["growth_visits"].dropna()
    subjects = [
        (
            add_intercept(dummy_encode(group.sex, ["female", "male"])),
            add_intercept(group.age),
            group.distance.to_numpy(),
        )
        for _, group in visits.groupby("subject_id")
    ]

    def evaluate_reml(params):
        a, b, correlation, residual_sd = params
        random_cov = np.array(
            [[a * a, a * b * correlation], [a * b * correlation, b * b]]
        )
        weights = [
            np.linalg.inv(z @ random_cov @ z.T + residual_sd**2 * np.eye(len(y)))
            for _, z, y in subjects
        ]
        information = sum(x.T @ w @ x for (x, _, _), w in zip(subjects, weights))
        fixed_effects = np.linalg.solve(
            information, sum(x.T @ w @ y for (x, _, y), w in zip(subjects, weights))
        )
        residuals = [y - x @ fixed_effects for x, _, y in subjects]
        terms = [
            np.linalg.slogdet(w)[1] - resid @ w @ resid
            for w, resid in zip(weights, residuals)
        ]
        random_effects = [
            random_cov @ z.T @ w @ resid
            for (_, z, _), w, resid in zip(subjects, weights, residuals)
        ]
        return (
            sum(terms) - np.linalg.slogdet(information)[1],
            fixed_effects,
            random_effects,
        )

    estimates = result.estimate[
        ["sd_intercept", "sd_age", "correlation", "sd_residual"]
    ].to_numpy()
    assert_local_maximum(lambda params: evaluate_reml(params)[0], estimates, 1e-5)
    np.testing.assert_allclose(
        result.estimate[["intercept", "sex_male"]],
        evaluate_reml(estimates)[1],
        rtol=1e-8,
    )
    effects = output(tmp_path, "subjects").sort_values("subject_id")
    np.testing.assert_allclose(
        effects[["random_intercept", "random_slope"]],
        evaluate_reml(estimates)[2],
        atol=1e-7,
    )
    assert set(zip(result.n_visits, result.n_subjects)) == {
        (len(visits), len(subjects))
    }


def test_weibull_model_maximizes_likelihood(tables):
    result = tables.run(clinical.trial_weibull_survival).set_index("term")
    patients = tables["trial_patients"].dropna().query("futime > 0")

    def log_likelihood(params):
        scale = np.where(patients.rx == 1, params[2], params[3])
        z = (np.log(patients.futime) - params[0] - params[1] * patients.age) / scale
        return np.sum(
            patients.fustat * (z - np.log(scale * patients.futime)) - np.exp(z)
        )

    estimates = result.estimate[
        ["intercept", "age", "scale_rx_1", "scale_rx_2"]
    ].to_numpy()
    assert_local_maximum(log_likelihood, estimates, 1e-6)
    assert result.log_likelihood.unique() == pytest.approx(
        [log_likelihood(estimates)], rel=1e-10
    )
    assert set(zip(result.n_patients, result.n_events)) == {
        (len(patients), patients.fustat.sum())
    }


def test_visit_forecasts_use_earlier_visits_per_subject(spark, tables, tmp_path):
    visits = tables["growth_visits"].set_index("visit_id").sort_index()
    result = (
        tables.run(clinical.growth_visit_forecast, tmp_path)
        .set_index("visit_id")
        .sort_index()
    )
    complete_visits = visits.dropna()
    is_latest = complete_visits.age == complete_visits.groupby(
        "subject_id"
    ).age.transform("max")
    expected_parts = (
        is_latest.map({True: "test", False: "train"})
        .reindex(visits.index)
        .fillna("new")
    )
    assert result.part.tolist() == expected_parts.tolist()

    model = FittedWorkflow.load(str(tmp_path / "model")).model
    random_effects = (
        to_pandas(model.subjects)
        .set_index("subject_id")
        .reindex(visits.subject_id)
        .fillna(0)
        .to_numpy()
    )
    population = (
        visits.sex.map(
            dict(zip(["female", "male"], np.cumsum(model.fixed.coefficients)))
        )
        + 0 * visits.age
    )
    assert model.fixed.n_rows == (~is_latest).sum()
    np.testing.assert_allclose(result.pred_population, population)
    np.testing.assert_allclose(
        result.pred,
        population + random_effects[:, 0] + random_effects[:, 1] * visits.age,
    )
    errors = output(tmp_path, "test_metrics").set_index("effects").estimate
    assert errors["subject"] < errors["population"]


def test_survival_predictions_are_out_of_fold(spark, tables, tmp_path):
    patients = (
        tables["trial_patients"]
        .dropna()
        .query("futime > 0")
        .set_index("patient_id")
        .sort_index()
    )
    result = (
        tables.run(clinical.trial_survival_cross_validation, tmp_path)
        .set_index("patient_id")
        .sort_index()
    )
    assert result.index.equals(patients.index)
    assert np.ptp(result.fold.value_counts()) <= 1
    assert all(
        np.ptp(folds.value_counts()) <= 1 for _, folds in result.groupby("fustat").fold
    )

    def predict(rows, params):
        location = params[0] + params[1] * rows.age
        scale = np.where(rows.rx == 1, *params[2:])
        z = (np.log(rows.futime) - location) / scale
        log_likelihood = rows.fustat * (z - np.log(scale * rows.futime)) - np.exp(z)
        return (
            np.exp(location) * np.log(2) ** scale,
            np.exp(-np.exp((np.log(365) - location) / scale)),
            log_likelihood,
        )

    # Recover the four parameters of one fold's model from its held-out predictions.
    held_out = patients[result.fold == 3]
    scored = result[result.fold == 3]
    scale = np.log(365 / scored.pred_median) / np.log(-np.log2(scored.prob_one_year))
    location = np.log(scored.pred_median / np.log(2) ** scale)
    estimates = np.r_[
        fit_least_squares(add_intercept(held_out.age), location),
        scale.groupby(held_out.rx).median(),
    ]
    assert_local_maximum(
        lambda params: predict(patients[result.fold != 3], params)[2].sum(),
        estimates,
        1e-5,
    )
    np.testing.assert_allclose(
        scored.iloc[:, -3:].T, predict(held_out, estimates), rtol=1e-6
    )
    assert output(tmp_path, "resampled_metrics").n.tolist() == [10]
    assert (
        FittedWorkflow.load(str(tmp_path / "model"))
        .transform(to_spark(spark, age=[60.0], rx=[1]))
        .first()
        .pred
        > 0
    )
