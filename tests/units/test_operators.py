import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from modelframe.operators import wrangle
from modelframe.operators.joins import null_safe_join, lookup
from modelframe.operators.moments import table_moments
from modelframe.operators.ordering import (
    select_rows_at_positions,
    with_random_positions,
    with_ranks,
    with_running_totals,
)
from modelframe.operators.quantiles import group_quantiles
from modelframe.operators.screening import screen_indicators
from modelframe.runtime import collect_summary
from tests.support import to_pandas, to_spark


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with a hot key, a null key and many tied values."""
    rng = np.random.default_rng(1)
    groups = rng.choice(
        np.array(["hot", "b", "c", None], dtype=object), 600, p=[0.7, 0.2, 0.01, 0.09]
    )
    return to_spark(spark, g=groups.tolist(), x=rng.integers(0, 150, 600) / 7)


def test_running_totals_match_sorted_cumulative_sum(skewed, any_size):
    actual = to_pandas(
        with_running_totals(skewed, ["x", "id"], {"sum": col("id")}, ["g"]), ["x", "id"]
    )
    groups = actual.groupby("g", dropna=False).id
    assert actual["sum"].equals(groups.cumsum()) and actual.sum_total.equals(
        groups.transform("sum")
    )


def test_tied_values_get_same_rank(skewed, any_size):
    actual = to_pandas(with_ranks(skewed, "x", "rank", ["g"]))
    assert (
        actual["rank"].tolist()
        == actual.groupby("g", dropna=False).x.rank("min", ascending=False).tolist()
    )


def test_selects_rows_by_position(skewed):
    assert to_pandas(
        select_rows_at_positions(skewed, [desc("id")], [1, 50, 601]), "id"
    ).id.tolist() == [550, 599]


def test_random_positions_form_permutation_independent_of_partitioning(skewed):
    first, second = (
        to_pandas(with_random_positions(df, ["id"], 1, "at", ["g"]), "id")
        for df in (skewed, skewed.repartition(5))
    )
    assert (
        first.equals(second)
        and abs(first[first.g == "hot"][["id", "at"]].corr().iloc[0, 1]) < 0.2
    )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for _, positions in first.groupby("g", dropna=False)["at"]
    )


def test_quantiles_are_exact(spark, skewed, any_size):
    df = skewed.union(
        to_spark(spark, g=["hot", "b", "lone", "empty"], x=[np.nan, np.inf, 3.0, None])
    )
    probabilities = [0, 0.1, 1 / 3, 0.5, 0.99, 1]
    actual = dict(group_quantiles(df, "x", probabilities, ["g"]).collect())
    finite_pdf = to_pandas(df).query("x < inf")
    assert set(actual) == {"hot", "b", "c", "lone", None}
    for group, quantiles in actual.items():
        np.testing.assert_allclose(
            quantiles, finite_pdf.x[finite_pdf.g.isin([group])].quantile(probabilities)
        )


def test_lookup_keeps_every_row_and_matches_null_keys(
    spark, skewed, any_size, monkeypatch
):
    monkeypatch.setattr("modelframe.operators.joins._MOST_HOT_KEYS", 1)
    lookup_df = to_spark(spark, g=["hot", "c", None, "unused"]).withColumnRenamed(
        "id", "code"
    )
    actual = to_pandas(lookup(skewed, lookup_df, ["g"]), "id")
    np.testing.assert_array_equal(
        actual.code, to_pandas(skewed, "id").g.map({"hot": 0, "c": 1, None: 2})
    )


def test_full_join_matches_null_keys(spark):
    left = to_spark(spark, k=["a", None])
    right = to_spark(spark, k=[None, "b"]).withColumnRenamed("id", "other")
    assert set(map(tuple, null_safe_join(left, right, ["k"], "full").collect())) == {
        ("a", 0, None),
        (None, 1, 0),
        ("b", None, 1),
    }


def test_collect_summary_raises_instead_of_truncating(skewed):
    with pytest.raises(ValueError, match="more than 3 groups"):
        collect_summary(skewed.groupBy("g").count(), "groups", limit=3)


def test_moments_are_numerically_stable_with_large_mean(spark):
    noise = np.random.default_rng(2).normal(size=500)
    df = to_spark(spark, x=[*(1e8 + noise), np.inf], constant=[0.1] * 501).repartition(
        40
    )
    moments = table_moments(df, ["x", "constant"])
    assert moments.count == 500 and moments.deviation().tolist() == [
        pytest.approx(noise.std(), rel=1e-7),
        0,
    ]


def test_mode_breaks_ties_by_first_occurrence_and_lumping_keeps_ties(spark):
    df = to_spark(spark, v=[None, None, None, "z", "a", "a", "z", "b", "b", "c"])
    assert wrangle.mode(df, "v", order="id") == "z"
    lumped_df = wrangle.lump_levels(
        to_spark(spark, v=["a", "b", "c", "z", "new", None]), "v", 2, training=df
    )
    assert to_pandas(lumped_df, "id").v.tolist() == [
        "a",
        "b",
        "Other",
        "z",
        "Other",
        None,
    ]


def test_lumping_and_median_imputation_handle_many_tied_levels(spark):
    df = to_spark(
        spark,
        v=[f"level {i // 2}" for i in range(400)],
        x=[i if i % 2 else None for i in range(400)],
    )
    actual = to_pandas(
        wrangle.fill_with_group_median(
            wrangle.lump_levels(df, "v", 4, df), "x", "v", df
        ),
        "id",
    )
    assert actual.v.nunique() == 200 and actual.x.tolist() == [
        i | 1 for i in range(400)
    ]


def test_shares_sum_to_one_and_min_filter_keeps_ties(skewed):
    actual = to_pandas(
        wrangle.with_share(
            wrangle.with_share(skewed, "x", "of_all"), "x", "of_group", ["g"]
        )
    )
    assert actual.of_all.sum() == pytest.approx(
        1
    ) and actual.of_group.sum() == pytest.approx(4)
    assert (
        wrangle.filter_min_rows(skewed, "x").count()
        == (actual.x == actual.x.min()).sum()
    )


def test_screening_detects_correlated_disjoint_indicators_and_numeric_columns(spark):
    rng = np.random.default_rng(4)
    a = np.array(["0", *["left"] * 50, *["right"] * 49])
    columns = {
        "x": (a == "left") + 0.05 * rng.normal(size=100),
        "flat": np.ones(100),
        "a": a,
        "b": np.where(a == "right", "r", "base"),
        "c": np.array([f"c{i // 2:02d}" for i in range(100)]),
        "d": np.array([f"d{i // 2:02d}" if i < 20 else "d" for i in range(100)]),
    }
    for numeric_cols in (["x", "flat"], ["flat"]):
        actual = to_pandas(
            screen_indicators(
                to_spark(spark, **columns), numeric_cols, ["a", "b", "c", "d"]
            )
        )
        assert actual[actual.status == "constant"].variable.tolist() == ["flat"]
        actual = actual[actual.status != "constant"]
        matrix = pd.DataFrame(
            [
                columns[c] if v is None else columns[c] == v
                for c, v in zip(actual.variable, actual.level)
            ]
        )
        correlated = (
            np.abs(np.corrcoef(matrix.astype(float)) - np.eye(len(actual))) > 0.9
        )
        assert (
            correlated[:, actual.status == "kept"].any(axis=1).tolist()
            == (actual.status == "correlated").tolist()
        )
