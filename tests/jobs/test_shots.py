import numpy as np
import pandas as pd
import pytest

from modelframe.plans import shots
from modelframe.plans.shots import sql
from tests.support import expit, dummy_encode, fit_logistic, output, add_intercept

PLAYERS = ["shooter", "goaltender"]
SITUATION = ["shooter_type", "strength"]
COORDINATES = ["coord_x", "coord_y"]


@pytest.fixture(scope="module")
def distinct(tables):
    return tables["shots"].drop_duplicates("shot_id").set_index("shot_id").sort_index()


@pytest.fixture(scope="module")
def complete(distinct):
    return distinct.dropna()


@pytest.fixture(scope="module")
def player_free_chance(distinct):
    train_df = distinct.drop(columns=PLAYERS).dropna()

    def build_design_matrix(df):
        x, y = df.coord_x, df.coord_y
        dummies = [
            dummy_encode(df[column], sorted(set(train_df[column])))
            for column in SITUATION
        ]
        return add_intercept(
            x, y, np.degrees(np.arctan2(y.abs(), 89 - x)), x <= -25.5, x >= 89, *dummies
        )

    coefficients = fit_logistic(
        build_design_matrix(train_df), train_df.on_goal == "yes"
    )[0]
    return lambda df: np.where(
        df[SITUATION].notna().all(axis=1),
        expit(build_design_matrix(df) @ coefficients),
        np.nan,
    )


def validation_size(complete_df):
    n_train_val = len(complete_df) * 3 // 4
    return n_train_val - n_train_val * 4 // 5


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (shots.geometry_features, sql.GEOMETRY_FEATURES_SQL),
        (shots.level_codes, sql.LEVEL_CODES_SQL),
        (shots.unknown_novel_levels, sql.UNKNOWN_NOVEL_LEVELS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(tables, job, query):
    tables.assert_matches(job, query)


def test_rare_shooter_pooling_writes_retained_levels(tables, tmp_path):
    tables.assert_matches(
        shots.rare_shooter_pooling, sql.POOL_RARE_SHOOTERS_SQL, tmp_path
    )
    assert set(output(tmp_path, "kept_shooters").level) == set(
        output(tmp_path, "result").shooter_level
    ) - {"other", None}


def test_three_way_split_has_exact_sizes(tables, complete, tmp_path):
    result = tables.run(shots.three_way_split, tmp_path)
    split_sizes = result.part.value_counts()
    assert sorted(result.shot_id) == list(complete.index)
    assert (split_sizes["train"], split_sizes["validation"]) == (
        len(complete) * 3 // 4 * 4 // 5,
        validation_size(complete),
    )
    assert output(tmp_path, "test").shape == (
        split_sizes["test"],
        len(tables["shots"].columns),
    )


def test_random_sample_returns_shots_unchanged(tables, distinct):
    result = (
        tables.run(shots.random_sample)
        .set_index("shot_id")
        .replace([np.inf, -np.inf], np.nan)
    )
    assert len(result) == 200 and result.index.is_unique
    pd.testing.assert_frame_equal(result, distinct.loc[result.index, result.columns])


def test_rebalancing_equalizes_class_counts_and_preserves_unlabeled_shots(
    tables, distinct, tmp_path
):
    result = tables.run(shots.class_rebalance, tmp_path)
    class_counts = distinct.on_goal.value_counts()
    resampled_counts = result.groupby("on_goal")[["n_down", "n_up"]].sum()
    assert (
        len(result) == len(distinct)
        and set(result.n_down) == {0, 1}
        and result.n_up.min() == 1
    )
    assert set(resampled_counts.n_down) == {class_counts.min()} and set(
        resampled_counts.n_up
    ) == {class_counts.max()}
    assert (result[result.on_goal.isna()][["n_down", "n_up"]] == 1).all(axis=None)
    assert [len(output(tmp_path, name)) for name in ("downsampled", "upsampled")] == [
        2 * class_counts.min(),
        2 * class_counts.max(),
    ]


def test_hash_bucket_depends_only_on_player_name(tables, distinct):
    result = tables.run(shots.player_hashing)
    assert len(result) == len(distinct) and result.shooter_bucket.nunique() > 60
    for column in PLAYERS:
        buckets = result[f"{column}_bucket"]
        assert (
            buckets.isna().equals(result[column].isna())
            and buckets.dropna().between(0, 63).all()
        )
        assert (buckets.groupby(result[column]).nunique() == 1).all()


def test_player_effects_are_empirical_bayes_posterior_modes(tables, distinct, tmp_path):
    result = tables.run(shots.player_effects, tmp_path)
    encoded_df = output(tmp_path, "encoded").sort_values("shot_id")
    z = np.linspace(-7, 7, 2801)[:, None]

    def log_marginal_likelihood(players_df, mu, tau2):
        log_odds = mu + np.sqrt(tau2) * z
        log_joint = (
            players_df.n_on_goal.values * log_odds
            - players_df.n_shots.values * np.logaddexp(0, log_odds)
            - z**2 / 2
        )
        return np.logaddexp.reduce(log_joint, axis=0).sum()

    for column, effects_df in (
        result.set_index("player").sort_index().groupby("variable")
    ):
        (mu,), (tau2,) = effects_df.mu.unique(), effects_df.tau2.unique()
        assert effects_df.n_shots.equals(distinct.groupby(column).on_goal.count())
        np.testing.assert_allclose(
            effects_df.n_on_goal - effects_df.n_shots * expit(effects_df.effect),
            (effects_df.effect - mu) / tau2,
            atol=1e-7,
        )
        perturbed_priors = [
            (mu + 0.002, tau2),
            (mu - 0.002, tau2),
            (mu, tau2 * 1.01),
            (mu, tau2 / 1.01),
        ]
        assert log_marginal_likelihood(effects_df, mu, tau2) > max(
            log_marginal_likelihood(effects_df, *prior) for prior in perturbed_priors
        )
        np.testing.assert_allclose(
            encoded_df[column],
            distinct[column].map(effects_df.effect).fillna(mu),
            atol=1e-5,
        )


def test_screening_matches_full_correlation_matrix(tables, complete):
    result = tables.run(shots.indicator_screening)
    features = [
        complete[column] if level is None else complete[column] == level
        for column, level in zip(result.variable, result.level)
    ]
    matrix = np.array(features, dtype=float)
    is_retained = (result.status == "kept").to_numpy()
    assert len(result) == 2 + (complete[PLAYERS + SITUATION].nunique() - 1).sum()
    np.testing.assert_allclose(
        result[["mean", "sd"]].T, [matrix.mean(axis=1), matrix.std(axis=1, ddof=1)]
    )
    is_correlated = np.abs(np.corrcoef(matrix) - np.eye(len(result))) > 0.9
    assert (
        is_correlated[:, is_retained].any(axis=1).tolist()
        == (result.status == "correlated").tolist()
    )
