import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from modelframe.operators import splits
from modelframe.operators.resamples import SlidingWindows, bootstraps, cross_validation
from tests.support import to_pandas, to_spark


@pytest.fixture(scope="module")
def rows(spark):
    return to_spark(
        spark,
        label=["big"] * 900 + ["small"] * 13 + [None] * 5 + ["lone"],
        x=np.arange(919.0) % 50,
    )


@pytest.mark.parametrize("listed", [50_000, 0])
def test_split_sizes_are_exact_in_every_stratum(rows, monkeypatch, listed):
    monkeypatch.setattr(splits, "_MOST_HASHES_LISTED", listed)
    actual = to_pandas(
        splits.random_split(rows, "id", 0.7, seed=1, strata="label")
    ).fillna("null")
    assert (actual.part == "train").groupby(actual.label).sum().to_dict() == {
        "big": 630,
        "small": 9,
        "null": 3,
        "lone": 0,
    }


def test_seeded_split_is_independent_of_row_order_and_partitioning(rows):
    def get_assignments(df, seed):
        return to_pandas(
            splits.random_split(df, "id", seed=seed, strata="x"), "id"
        ).part

    assert get_assignments(rows, 1).equals(
        get_assignments(rows.orderBy(desc("id")).repartition(7), 1)
    )
    assert 0.5 < (get_assignments(rows, 1) == get_assignments(rows, 2)).mean() < 0.75


def test_validation_rows_come_from_training_rows_only(rows):
    initial_split_df = splits.random_split(rows, "id", 0.5, seed=1).withColumn(
        "before", col("part")
    )
    actual = to_pandas(
        splits.validation_split(initial_split_df, "id", 0.5, seed=1, strata="label")
    )
    assert (actual.part == "test").equals(actual.before == "test")
    for _, assignments in (
        actual[actual.before == "train"].groupby("label", dropna=False).part
    ):
        assert (assignments == "train").sum() == len(assignments) // 2


def test_folds_are_balanced_when_strata_are_smaller_than_fold_count(rows):
    actual = to_pandas(
        splits.assign_folds(rows, "id", 7, seed=1, strata="label")
    ).fillna("null")
    sizes = pd.crosstab(actual.fold, actual.label, margins=True).drop("All")
    assert (sizes.max() - sizes.min() <= 1).all()


def test_empty_input_produces_empty_splits(rows):
    assert (
        splits.random_split(rows.where("FALSE"), "id", seed=1, strata="x").count() == 0
    )
    assert bootstraps(rows.where("FALSE"), "id", 2, seed=1).all_analysis().count() == 0


@pytest.mark.parametrize("size", [5, 2000])
def test_both_sampling_strategies_select_same_rows(rows, monkeypatch, size):
    expected = to_pandas(splits.sample_rows(rows, "id", size, seed=1), "id")
    monkeypatch.setattr(splits, "_MOST_HASHES_LISTED", 4)
    assert len(expected) == min(size, 919) and expected.equals(
        to_pandas(splits.sample_rows(rows, "id", size, seed=1), "id")
    )


def test_ordered_split_trains_on_earliest_rows(rows):
    actual = to_pandas(splits.ordered_split(rows, ["x", "id"], 0.9), ["x", "id"])
    assert actual.part.tolist() == ["train"] * 827 + ["test"] * 92


def test_analysis_and_assessment_sets_are_disjoint(rows):
    for resamples, expected_count in [
        (cross_validation(rows, "id", 4, seed=1), 689),
        (bootstraps(rows, "id", 3, seed=1), 919),
    ]:
        analysis_ids = to_pandas(resamples.analysis(2)).id
        assessment_ids = to_pandas(resamples.assessment(2)).id
        assert len(analysis_ids) == expected_count
        assert sorted([*analysis_ids.unique(), *assessment_ids]) == list(range(919))


def test_sliding_windows_count_empty_periods(spark):
    dates = [
        datetime.date(1969, 11, 30),
        datetime.date(1969, 12, 1),
        datetime.date(1970, 2, 28),
        datetime.date(1970, 3, 1),
    ]
    dates_df = to_spark(spark, day=dates)
    windows = SlidingWindows("day", "month", lookback=1)
    assert to_pandas(
        windows.summary(dates_df), ["window_no", "part"]
    ).n_rows.tolist() == [2, 0, 1, 1, 1, 1]
    resamples = windows.resamples(dates_df)
    assert [
        df.first().day for df in (resamples.analysis(2), resamples.assessment(2))
    ] == dates[1:3]
    assert SlidingWindows("day", "year", lookback=1).summary(dates_df).count() == 0
