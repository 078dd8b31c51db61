import numpy as np
import pandas as pd
import pytest
from modelframe.plans import ridership
from modelframe.plans.ridership import sql
from modelframe.plans.ridership.preparation import LAG_COLUMNS, MEASUREMENT_COLUMNS
from tests.support import (
    fit_elastic_net,
    dummy_encode,
    fit_least_squares,
    output,
    add_intercept,
)

LAGS, MEASURES = list(LAGS), list(MEASURES)
LINEAR_WORKFLOW_IDS = ["basic", "pca_1", "pca_2", "pca_3", "pca_4"]


@pytest.fixture(scope="module")
def days(tables):
    days_df = tables["station_days"].set_index("record_id").sort_index()
    dates = pd.to_datetime(days_df.ride_date)
    return days_df.assign(is_test=dates > dates.max() - pd.Timedelta(days=14))


@pytest.fixture(scope="module")
def windows(tables, days):
    """Return null-free analysis and assessment sets by scheme and window number, skipping windows that lack either."""
    splits = {"monthly": {}, "weekly": {}}
    for (scheme, window_no), bounds_df in (
        tables.sql(sql.SLIDING_WINDOWS_SQL).dropna().groupby(["scheme", "window_no"])
    ):
        date_ranges = bounds_df.sort_values("part")[["first_date", "last_date"]].values
        split_dfs = [
            days[days.ride_date.between(*date_range)].dropna()
            for date_range in date_ranges
        ]
        if len(split_dfs) == 2 and all(map(len, split_dfs)):
            splits[scheme][window_no] = split_dfs
    return splits


@pytest.fixture(scope="module")
def held_out(windows):
    """Return out-of-sample predictions from the five least-squares models for each weekly window."""
    prediction_dfs = []
    for window_no, (analysis_df, assessment_df) in windows["weekly"].items():
        window_df = pd.concat([analysis_df, assessment_df])
        shared_features, pca_scores = add_intercept(
            window_df[MEASURES[10:]], build_calendar_features(window_df)
        ), compute_pca_scores(analysis_df, window_df)
        prediction_df = assessment_df[["ridership"]].assign(
            window_no=np.int32(window_no)
        )[["window_no", "ridership"]]
        for workflow_id, lag_features in zip(
            LINEAR_WORKFLOW_IDS,
            [
                window_df[LAGS],
                *(pca_scores[:, :n_components] for n_components in range(1, 5)),
            ],
        ):
            x_analysis, x_assessment = np.split(
                np.c_[shared_features, lag_features], [len(analysis_df)]
            )
            prediction_df[f"pred_{workflow_id}"] = x_assessment @ fit_least_squares(
                x_analysis, analysis_df.ridership
            )
        prediction_dfs.append(prediction_df)
    return pd.concat(prediction_dfs)


@pytest.fixture(scope="module")
def window_errors(held_out):
    abs_errors = held_out.filter(like="pred_").sub(held_out.ridership, axis=0).abs()
    return (
        abs_errors.groupby(held_out.window_no)
        .mean()
        .set_axis(LINEAR_WORKFLOW_IDS, axis=1)
    )


def build_calendar_features(df):
    date = pd.to_datetime(df.ride_date).dt
    is_labor_day = (date.month == 9) & (date.day <= 7) & (date.weekday == 0)
    holiday_flags = [
        date.dayofyear == 1,
        is_labor_day,
        (date.month == 12) & (date.day == 25),
    ]
    return np.column_stack(
        [
            date.year,
            dummy_encode((date.weekday + 1) % 7, range(7)),
            dummy_encode(date.month, range(1, 13)),
            *holiday_flags,
        ]
    )


def compute_pca_scores(train_df, df):
    loadings = np.linalg.eigh(train_df[LAGS].corr())[1][:, ::-1][:, :4]
    loadings *= np.sign(loadings[np.abs(loadings).argmax(axis=0), range(4)])
    return (
        (df[LAGS] - train_df[LAGS].mean()) / train_df[LAGS].std()
    ).to_numpy() @ loadings


def forecast_elastic_net(train_df, df, penalty, mixture):
    outcome = train_df.ridership.to_numpy()
    l1 = penalty * mixture
    l2 = penalty * (1 - mixture) / outcome.std()
    return fit_elastic_net(
        np.c_[train_df[MEASURES], build_calendar_features(train_df)], outcome, l1, l2
    )(np.c_[df[MEASURES], build_calendar_features(df)])


def check_forecast(forecast_df, days):
    train_df, test_df = (
        days[days.is_test == is_test].dropna() for is_test in (False, True)
    )
    mae = (forecast_df.ridership - forecast_df.pred).abs().mean(skipna=False)
    assert sorted(forecast_df.record_id) == list(test_df.index)
    assert mae < 0.5 * (test_df.ridership - train_df.ridership.mean()).abs().mean()
    return mae


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (ridership.calendar_features, sql.CALENDAR_FEATURES_SQL),
        (ridership.time_split, sql.TIME_SPLIT_SQL),
        (ridership.sliding_windows, sql.SLIDING_WINDOWS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(tables, job, query):
    tables.assert_matches(job, query)


def test_pca_is_fitted_on_training_period_only(tables, days, tmp_path):
    result = (
        tables.run(ridership.station_components, tmp_path)
        .set_index("record_id")
        .sort_index()
    )
    np.testing.assert_allclose(
        result,
        compute_pca_scores(days[~days.is_test].dropna(subset=LAGS), days),
        atol=1e-9,
    )
    assert (output(tmp_path, "loadings").statistic == "loading").sum() == 40
