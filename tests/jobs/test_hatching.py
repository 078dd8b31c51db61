import numpy as np
import pandas as pd
import pytest

from modelframe.plans import hatching
from modelframe.plans.hatching import sql
from tests.support import expit, dummy_encode, fit_logistic, output, rmse, add_intercept

CATEGORICAL_COLUMNS = ["treatment", "reflex", "t_o_d"]


@pytest.fixture(scope="module")
def embryos(tables):
    return tables["frog_embryos"].set_index("embryo_id").sort_index()


@pytest.fixture(scope="module")
def latency(embryos):
    return embryos.latency.dropna()


def test_errors_by_reflex_match_reference_sql(tables):
    tables.assert_matches(hatching.errors_by_reflex, sql.ERRORS_BY_REFLEX_SQL)


def test_box_stats_match_reference_sql(tables):
    tables.assert_matches(hatching.latency_box_stats, sql.LATENCY_BOX_STATS_SQL)


def test_histogram_matches_reference_sql(tables):
    tables.assert_matches(hatching.latency_histogram, sql.LATENCY_HISTOGRAM_SQL)


def test_validation_split_is_stratified_by_quartile(tables, latency):
    result = tables.run(hatching.stratified_validation_split)
    assert len(result) == len(latency)
    for rows, held_out, (num, denom) in [
        (result, "test", (4, 5)),
        (result[result.part != "test"], "validation", (3, 4)),
    ]:
        quartile = np.searchsorted(
            rows.latency.quantile([0.25, 0.5, 0.75]), rows.latency
        )
        assert all(
            (parts != held_out).sum() == len(parts) * num // denom
            for _, parts in rows.part.groupby(quartile)
        )


def test_folds_are_balanced_overall_and_within_quartiles(tables, latency):
    result = tables.run(hatching.stratified_folds).sort_values("embryo_id")
    assert (
        result.stratum.tolist()
        == (1 + np.searchsorted(latency.quantile([0.25, 0.5, 0.75]), latency)).tolist()
    )
    sizes = pd.crosstab(result.fold, result.stratum, margins=True).drop("All")
    assert len(sizes) == 10 and (sizes.max() - sizes.min() <= 1).all()


def test_bootstrap_sample_size_equals_input_size(tables, latency):
    result = tables.run(hatching.bootstrap_resamples)
    draws = result.pivot(index="embryo_id", columns="resample", values="n_draws")
    assert draws.shape == (len(latency), 10) and (draws.sum() == len(latency)).all()
    for count in (0, 1):
        assert ((draws == count).mean() - np.exp(-1)).abs().max() < 2.5 / np.sqrt(
            len(latency)
        )
    assert not draws.T.duplicated().any()
    assert (result.part == "assessment").equals(result.n_draws == 0)


def test_tree_predicts_training_mean_per_leaf(tables, latency, tmp_path):
    result = tables.run(hatching.tree_model, tmp_path)
    train = result[result.part == "train"]
    test = result[result.part == "test"]
    assert (len(result), len(train)) == (len(latency), len(latency) * 4 // 5)
    np.testing.assert_allclose(
        result.pred, result.leaf.map(train.groupby("leaf").latency.mean()), rtol=1e-10
    )
    np.testing.assert_allclose(result.residual, result.latency - result.pred)
    assert rmse(test.latency, test.pred) < 0.8 * rmse(
        test.latency, train.latency.mean()
    )
    metrics = output(tmp_path, "metrics").set_index(["part", "metric"]).estimate
    assert metrics["test", "rmse"] == pytest.approx(rmse(test.latency, test.pred))


def test_segment_rules_match_leaf_membership(tables, latency):
    result = tables.run(hatching.tree_segments).sort_values("leaf")
    query = "SELECT *, IF(isfinite(age), age, NULL) / 86400 AS age_days FROM frog_embryos WHERE isfinite(latency)"
    matches = tables.sql(
        f"SELECT latency, {', '.join(f'coalesce({rule}, FALSE)' for rule in result.rule)} FROM ({query})"
    )
    membership = matches.iloc[:, 1:].to_numpy(float)
    assert (membership.sum(axis=1) == 1).all() and membership.sum(
        axis=0
    ).tolist() == result.n_rows.tolist()
    np.testing.assert_allclose(
        matches.latency @ membership / result.n_rows, result.mean_latency
    )
    assert (
        result.mean_latency.is_monotonic_increasing
        and result.share.sum() == pytest.approx(1)
    )
    assert rmse(matches.latency, membership @ result.mean_latency) < 0.8 * latency.std()


def test_cross_validation_holds_out_every_training_row_once(tables, latency, tmp_path):
    result = tables.run(hatching.cross_validated_final_fit, tmp_path)
    train = result[result.part == "train"]
    test = result[result.part == "test"]
    assert sorted(result.embryo_id) == list(latency.index)
    assert np.ptp(train.fold.value_counts()) <= 1 and test[
        ["fold", "pred_tree"]
    ].isna().all(axis=None)
    for rows, column in [
        (train, "pred_tree"),
        (train, "pred_forest"),
        (test, "pred_forest"),
    ]:
        assert rmse(rows.latency, rows[column]) < 0.8 * latency.std()
    fold_rmses = [
        rmse(rows.latency, rows.pred_tree) for _, rows in train.groupby("fold")
    ]
    assert output(tmp_path, "ranking").set_index("wflow_id")["mean"][
        "tree"
    ] == pytest.approx(np.mean(fold_rmses))


def test_deployed_tree_scores_every_streamed_row(tables, embryos, tmp_path):
    result = (
        tables.run(hatching.deployed_stream_scoring, tmp_path)
        .set_index("embryo_id")
        .sort_index()
    )
    np.testing.assert_allclose(result.age_days, embryos.age / 86400)
    assert result.pred.notna().all()
    np.testing.assert_allclose(
        result.pred, embryos.latency.groupby(result.leaf).transform("mean"), rtol=1e-10
    )


def test_mixed_type_oversampling_balances_classes(tables, embryos, tmp_path):
    result = tables.run(hatching.mixed_type_oversample, tmp_path)
    base, neighbor = (
        embryos.loc[result[name]].reset_index() for name in ("base_id", "neighbor_id")
    )
    assert output(tmp_path, "balanced").hatched.value_counts().nunique() == 1
    assert (base.hatched == result.hatched).all() and (
        neighbor.hatched == result.hatched
    ).all()
    np.testing.assert_allclose(
        result.age, base.age + result.gap * (neighbor.age - base.age)
    )
    assert (
        result[CATEGORICAL_COLUMNS] == base[CATEGORICAL_COLUMNS]
    ).to_numpy().mean() > 0.9


def test_balanced_models_are_fitted_on_reported_samples(tables, embryos, tmp_path):
    result = (
        tables.run(hatching.balanced_classifier, tmp_path)
        .set_index("embryo_id")
        .sort_index()
    )
    complete = embryos.dropna(subset=["hatched", "treatment", "reflex", "age"])
    assert result.index.equals(complete.index) and result.n_down.isna().equals(
        result.part == "test"
    )
    sizes = (
        result[result.part == "train"]
        .groupby("hatched")
        .agg({"part": "size", "n_down": "sum", "n_up": "sum"})
    )
    assert sizes.part.to_dict() == (complete.hatched.value_counts() * 4 // 5).to_dict()
    assert set(sizes.n_down) == {sizes.part.min()} and set(sizes.n_up) == {
        sizes.part.max()
    }
    design_matrix = add_intercept(
        dummy_encode(complete.treatment),
        dummy_encode(complete.reflex),
        complete.age / 86400,
    )
    for name, sample_counts in {
        "plain": result.part == "train",
        "down": result.n_down,
        "up": result.n_up,
    }.items():
        indices = np.repeat(
            np.arange(len(complete)), sample_counts.fillna(0).astype(int)
        )
        coefficients = fit_logistic(
            design_matrix[indices], complete.hatched.iloc[indices] == "yes"
        )[0]
        np.testing.assert_allclose(
            result[f"prob_{name}"], expit(design_matrix @ coefficients), rtol=1e-7
        )
    assert len(output(tmp_path, "test_metrics")) == 9
