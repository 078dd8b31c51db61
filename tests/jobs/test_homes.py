from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from modelframe.plans import homes
from modelframe.plans.homes import sql
from tests.support import (
    dummy_encode,
    fit_least_squares,
    natural_spline_basis,
    output,
    add_intercept,
)

HOUSE_COLUMNS = ["neighborhood", "bldg_type", "year_built", "gr_liv_area"]
COORDINATE_COLUMNS = ["longitude", "latitude"]


@pytest.fixture(scope="module")
def every_home(tables):
    homes_df = tables["homes"].set_index("home_id").sort_index()
    return homes_df.assign(
        log_price=np.log10(homes_df.sale_price.where(homes_df.sale_price > 0))
    )


@pytest.fixture(scope="module")
def complete(every_home):
    return every_home.dropna(subset=HOUSE_COLUMNS + COORDINATE_COLUMNS).query(
        "gr_liv_area > 0"
    )


def build_price_design_matrix(train_df, df, exclude=None):
    frequencies = train_df.neighborhood.value_counts(normalize=True)

    def pool_rare_neighborhoods(homes_df):
        return homes_df.neighborhood.where(
            homes_df.neighborhood.map(frequencies) >= 0.01, "other"
        )

    type_dummies = dummy_encode(df.bldg_type, sorted(set(train_df.bldg_type)))
    log_area = np.log10(df[["gr_liv_area"]].values)
    terms = {
        "year_built": df.year_built,
        "gr_liv_area": log_area,
        "bldg_type": type_dummies,
        "bldg_type gr_liv_area": type_dummies * log_area,
        "neighborhood": dummy_encode(
            pool_rare_neighborhoods(df), sorted(set(pool_rare_neighborhoods(train_df)))
        ),
        **{
            column: natural_spline_basis(
                df[column], train_df[column].quantile(np.linspace(0, 1, 21))
            )
            for column in COORDINATE_COLUMNS
        },
    }
    return add_intercept(
        *(values for term, values in terms.items() if exclude not in term.split())
    )


def expected_prices(train_df, df):
    return build_price_design_matrix(train_df, df) @ fit_least_squares(
        build_price_design_matrix(train_df, train_df), train_df.log_price
    )


def test_stratified_split_assigns_80_percent_of_each_quartile_to_train(
    tables, every_home, tmp_path
):
    result = (
        tables.run(homes.stratified_split, tmp_path).set_index("home_id").sort_index()
    )
    prices = every_home.query("sale_price > 0").sale_price
    assert (
        result.stratum.tolist()
        == (1 + np.searchsorted(prices.quantile([0.25, 0.5, 0.75]), prices)).tolist()
    )
    for _, splits in result.groupby("stratum").part:
        assert (splits == "train").sum() == len(splits) * 4 // 5
    assert list(output(tmp_path, "test").columns) == list(tables["homes"].columns)


def test_correlation_matrix_uses_pairwise_complete_rows(tables, every_home):
    result = tables.run(homes.correlation_matrix)
    numeric_df = every_home[["log_price", *every_home.loc[:, "year_built":"longitude"]]]
    pairs = list(combinations(numeric_df, 2))
    expected = numeric_df.corr()
    assert list(zip(result.variable_a, result.variable_b)) == pairs and len(pairs) == 78
    assert result.n_rows.tolist() == [
        len(numeric_df[list(pair)].dropna()) for pair in pairs
    ]
    np.testing.assert_allclose(
        result.correlation, [expected.loc[pair] for pair in pairs], atol=1e-9
    )


def test_latitude_smoother_matches_least_squares_spline(tables, every_home):
    sales_df = every_home.dropna(subset=["latitude", "log_price"])
    grid = np.linspace(sales_df.latitude.min(), sales_df.latitude.max(), 80)
    curves = (
        tables.run(homes.latitude_smoother).sort_values("point").groupby("deg_free")
    )
    assert list(curves.groups) == [2, 5, 20, 100]
    for deg_free, curve in curves:
        knots = sales_df.latitude.quantile(np.linspace(0, 1, deg_free + 1))
        coefficients = fit_least_squares(
            add_intercept(natural_spline_basis(sales_df.latitude, knots)),
            sales_df.log_price,
        )
        np.testing.assert_allclose(curve.latitude, grid)
        np.testing.assert_allclose(
            curve.fitted,
            add_intercept(natural_spline_basis(grid, knots)) @ coefficients,
            rtol=1e-7,
        )


def test_size_components_match_pca_of_sold_homes(tables, every_home):
    result = tables.run(homes.size_components).set_index("home_id")
    areas_df = every_home.query("sale_price > 0").filter(regex="_sf$|gr_liv").dropna()
    assert len(result) == len(every_home)
    np.testing.assert_allclose(
        result.loc[areas_df.index].cov(),
        np.diag(np.linalg.eigvalsh(areas_df.corr())[:2:-1]),
        atol=1e-9,
    )


def test_spline_features_span_natural_spline_space(tables, every_home):
    result = tables.run(homes.spline_features).set_index("home_id").sort_index()
    np.testing.assert_allclose(
        10**result.log_area, every_home.gr_liv_area.where(every_home.gr_liv_area > 0)
    )
    for column in COORDINATE_COLUMNS:
        knots = every_home.query("sale_price > 0")[column].quantile(
            np.linspace(0, 1, 6)
        )
        curve = natural_spline_basis(every_home[column].dropna(), knots).sum(axis=1)
        design_matrix = add_intercept(result.filter(like=column).dropna())
        np.testing.assert_allclose(
            design_matrix @ fit_least_squares(design_matrix, curve), curve, atol=1e-9
        )


def test_drops_constant_and_linearly_dependent_columns(tables, every_home, tmp_path):
    result = tables.run(homes.redundant_columns, tmp_path).set_index("column_name")
    expected = {
        "second_flr_sf": "dependent",
        "bsmt_unf_sf": "dependent",
        "county_code": "constant",
    }
    assert result.status[result.status != "kept"].to_dict() == expected
    assert set(result.n_rows) == {
        len(every_home.loc[:, "year_built":"longitude"].dropna())
    }
    assert set(tables["homes"].columns) - set(
        output(tmp_path, "reduced").columns
    ) == set(expected)


def test_approximate_profile_is_within_error_bounds(tables, every_home):
    result = tables.run(homes.approximate_profile)
    assert len(result) == 13
    for row in result.itertuples():
        values = np.sort(every_home[row.column_name].dropna())
        assert (row.n_values, row.minimum, row.maximum) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.mean == pytest.approx(values.mean())
        assert row.n_distinct == pytest.approx(len(set(values)), rel=0.03)
        for quantile, value in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            assert (
                np.abs(
                    np.flatnonzero(values == value) + 1 - quantile * len(values)
                ).min()
                <= 0.001 * len(values) + 1
            )
