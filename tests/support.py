"""Test helpers and NumPy reference implementations of the library's algorithms."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from modelframe.runtime import get_shared_dir

# Non-nullable columns of each table, in addition to its id (always the first column).
NON_NULL_COLUMNS = {
    "shots": ["game_id", "received_at", "shot_time"],
    "manifest_lines": ["file_name", "line_no", "raw_line"],
    "station_days": ["reported_at", "ride_date", "station_id"],
    **dict.fromkeys(
        [
            "passengers",
            "holdout_passengers",
            "homes",
            "frog_embryos",
            "flowers",
            "growth_visits",
        ],
        [],
    ),
    **dict.fromkeys(
        [
            "trial_patients",
            "binary_scores",
            "multiclass_scores",
            "documents",
            "embeddings",
        ],
        [],
    ),
}


class InputTables:
    """A directory of Parquet input tables, accessible from Spark, pandas and DuckDB."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, Path(folder)
        self._database = duckdb.connect()
        for path in self.folder.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            self._database.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
            )

    def __getitem__(self, name):
        """Read a table into pandas, replacing null and infinite floats with NaN."""
        pdf = pd.read_parquet(self.folder / f"{name}.parquet")
        return pdf.assign(
            **{c: pdf[c].where(np.isfinite(pdf[c])) for c in pdf.select_dtypes("float")}
        )

    def sql(self, query):
        return self._database.sql(query).to_arrow_table().to_pandas()

    def run(self, job, *args, **kwargs):
        return to_pandas(job(self.spark, str(self.folder), *map(str, args), **kwargs))

    def run_with_reports(self, job, **kwargs):
        """Run a job without an output directory and return its result and the report directory it created."""
        shared_dir = Path(urlparse(get_shared_dir(self.spark)).path)
        existing_dirs = set(shared_dir.glob("reports-*"))
        result = self.run(job, **kwargs)
        (folder,) = set(shared_dir.glob("reports-*")) - existing_dirs
        return result, folder

    def assert_matches(self, job, query, *args):
        assert_same_rows(self.run(job, *args), self.sql(query))


def write_dirty_tables(source_dir, target_dir):
    """Copy each table to two part files in random row order, injecting nulls, NaNs and infinities."""
    for name, non_null_cols in NON_NULL_COLUMNS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        ids = np.unique(table.column(0).to_numpy(), return_inverse=True)[1]
        rng = np.random.default_rng(len(name))
        for index, field in list(enumerate(table.schema))[1:]:
            draws = rng.random(len(ids))[ids]
            if field.name not in non_null_cols:
                values = table.column(index).to_pylist()
                for row in np.flatnonzero(draws < 0.004):
                    values[row] = (
                        [None, np.nan, np.inf, -np.inf][ids[row] % 4]
                        if field.type == "double"
                        else None
                    )
                table = table.set_column(
                    index, field.name, pa.array(values, field.type)
                )
        (target_dir / f"{name}.parquet").mkdir()
        for part_no, rows in enumerate(np.array_split(rng.permutation(len(ids)), 2)):
            pq.write_table(
                table.take(rows),
                target_dir / f"{name}.parquet" / f"part-{part_no}.parquet",
            )
    return target_dir


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def to_pandas(df, sort_by=None):
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(sort_by, ignore_index=True) if sort_by else pdf


def to_spark(spark, **columns):
    """Create a DataFrame with a zero-based ``id`` and the given columns in up to three partitions, preserving NaN."""
    n_rows = len(next(iter(columns.values())))
    return spark.createDataFrame(
        pa.table({"id": np.arange(n_rows), **columns})
    ).coalesce(3)


def output(folder, name):
    """Read a job's output table into pandas."""
    return pd.read_parquet(Path(folder) / f"{name}.parquet")


def assert_same_rows(actual, expected):
    """Assert that two DataFrames are equal, ignoring row order and allowing a small tolerance for floats."""
    assert list(actual.columns) == list(expected.columns)
    non_float_cols = [name for name in actual if actual[name].dtype.kind != "f"]
    sort_cols = non_float_cols + [name for name in actual if name not in non_float_cols]
    sorted_pdfs = [
        pdf.loc[pdf.round(9).sort_values(sort_cols).index].reset_index(drop=True)
        for pdf in (actual, expected)
    ]
    pd.testing.assert_frame_equal(*sorted_pdfs, rtol=1e-7, atol=1e-10)


def dummy_encode(values, levels=None):
    """One-hot encode the values, dropping the first level."""
    levels = sorted(set(values)) if levels is None else levels
    return (
        np.asarray(values, dtype=object)[:, None]
        == np.array(list(levels)[1:], dtype=object)
    ).astype(float)


def add_intercept(*columns):
    return np.column_stack([np.ones(len(columns[0])), *columns])


def fit_least_squares(matrix, outcome):
    scale = np.linalg.norm(matrix, axis=0) + 1e-300
    return np.linalg.lstsq(matrix / scale, outcome, rcond=1e-13)[0] / scale


def fit_logistic(matrix, event, ridge=0.0):
    """Return coefficients and their covariance using Newton's method, with an L2 penalty on standardized slopes."""
    coefficients = np.zeros(matrix.shape[1])
    penalty = ridge * len(matrix) * matrix.var(axis=0)
    for _ in range(30):
        prob = expit(matrix @ coefficients)
        covariance = np.linalg.inv(
            (matrix.T * (prob * (1 - prob))) @ matrix + np.diag(penalty)
        )
        coefficients += covariance @ (
            matrix.T @ (np.asarray(event) - prob) - penalty * coefficients
        )
    return coefficients, covariance


def fit_elastic_net(matrix, outcome, l1, l2):
    """Fit an elastic net by coordinate descent on standardized columns and return a prediction function."""
    mean = matrix.mean(axis=0)
    scale = np.where(matrix.std(axis=0) > 0, matrix.std(axis=0), np.inf)
    scaled = (matrix - mean) / scale
    gram = scaled.T @ scaled / len(scaled)
    xty = scaled.T @ outcome / len(scaled)
    slopes = np.zeros(len(xty))
    prev_slopes = np.ones(len(xty))
    while np.abs(slopes - prev_slopes).max() > 1e-10:
        prev_slopes = slopes.copy()
        for j in range(len(xty)):
            unpenalized = xty[j] - gram[j] @ slopes + slopes[j]
            slopes[j] = np.sign(unpenalized) * max(abs(unpenalized) - l1, 0) / (1 + l2)
    return lambda rows: outcome.mean() + (rows - mean) / scale @ slopes


def optimality_gap(row, column, value, event, intercept, slopes, penalty):
    """Return the objective and a suboptimality bound for a sparse elastic-net logistic model (L1 ratio 0.5)."""
    n_rows, n_features = len(event), len(slopes)
    mean = np.bincount(column, value, n_features) / n_rows
    scale = np.sqrt(
        np.maximum(np.bincount(column, value**2, n_features) / n_rows - mean**2, 0)
    )
    log_odds = intercept + np.bincount(row, value * slopes[column], n_rows)
    scaled = slopes * scale
    residual = expit(log_odds) - event
    grad = (
        np.bincount(column, value * residual[row], n_features) / n_rows
        - mean * residual.mean()
    )
    grad = grad / np.where(scale > 0, scale, np.inf) + penalty / 2 * scaled
    subgrad = np.where(
        slopes != 0,
        grad + penalty / 2 * np.sign(slopes),
        np.maximum(np.abs(grad) - penalty / 2, 0),
    )
    objective = log_loss(event, log_odds) + penalty * (
        np.abs(scaled).sum() / 2 + scaled @ scaled / 4
    )
    assert abs(residual.mean()) < 1e-5 and not slopes[scale == 0].any()
    return objective, subgrad @ subgrad / penalty


def log_loss(event, log_odds):
    return float(np.mean(np.logaddexp(0, np.where(event, -log_odds, log_odds))))


def hinge_errors(variables, outcome, terms, parents):
    """Compute the RSS after adding each hinge pair by direct projection, keyed by (parent, variable, knot)."""
    basis = np.column_stack([np.ones(len(outcome)), *terms])
    u, singular_values, _ = np.linalg.svd(
        basis / (np.linalg.norm(basis, axis=0) + 1e-300), full_matrices=False
    )
    u, errors = u[:, singular_values > 1e-8], {}
    residual = outcome - u @ (u.T @ outcome)
    for (name, (parent_variable, weights)), (variable, values) in product(
        parents.items(), variables.items()
    ):
        if variable != parent_variable:
            knots, rss, directions = np.unique(values), residual @ residual, 0.0
            for sign in (1, -1):
                hinges = weights[:, None] * np.maximum(
                    sign * (values[:, None] - knots), 0
                )
                orthogonal = hinges - u @ (u.T @ hinges)
                orthogonal -= directions * (directions * orthogonal).sum(axis=0)
                norms = np.linalg.norm(orthogonal, axis=0)
                directions = orthogonal / np.where(
                    norms > 1e-7 * np.linalg.norm(hinges, axis=0), norms, np.inf
                )
                rss = rss - (residual @ directions) ** 2
            errors |= {(name, variable, knot): error for knot, error in zip(knots, rss)}
    return errors


def assert_best_hinge_rounds(rounds, variables, outcome):
    """Assert that each round reports the correct RSS and reduces it as much as the best hinge pair would."""
    terms = []
    parents = {(0, 0): (None, np.ones(len(outcome)))}
    prev_rss = len(outcome) * outcome.var()
    for row in rounds.fillna(0).itertuples():
        errors = hinge_errors(variables, outcome, terms, parents)
        parent = (row.parent_round, row.parent_sign)
        np.testing.assert_allclose(
            row.rss, errors[parent, row.variable, row.knot], rtol=1e-7
        )
        assert prev_rss - row.rss >= 0.9999 * (prev_rss - min(errors.values()))
        for sign in (1, -1):
            terms.append(
                parents[parent][1]
                * np.maximum(sign * (variables[row.variable] - row.knot), 0)
            )
            parents |= (
                {}
                if row.parent_round
                else {(row.round_no, sign): (row.variable, terms[-1])}
            )
        prev_rss = row.rss


def natural_spline_basis(values, knots):
    """Evaluate the truncated power basis of a natural cubic spline with the given knots, excluding the intercept."""
    knots = np.unique(knots)
    x = (np.asarray(values)[:, None] - knots[0]) / np.ptp(knots)
    knots = (knots - knots[0]) / np.ptp(knots)
    cubic_terms = (np.maximum(x - knots[:-1], 0) ** 3 - np.maximum(x - 1, 0) ** 3) / (
        1 - knots[:-1]
    )
    return np.hstack([x, cubic_terms[:, :-1] - cubic_terms[:, -1:]])


def expit(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def rmse(truth, estimate):
    return float(np.sqrt(np.mean((np.asarray(truth) - np.asarray(estimate)) ** 2)))


def roc_auc(event, score):
    event = np.asarray(event)
    ranks = pd.Series(np.asarray(score)).rank().to_numpy()
    return (ranks[event].mean() - (event.sum() + 1) / 2) / (~event).sum()


def pairwise_squared_distances(points):
    """Return squared Euclidean distances between all pairs of rows, with infinity on the diagonal."""
    distances = sum(
        (column[:, None] - column) ** 2 for column in np.asarray(points, dtype=float).T
    )
    np.fill_diagonal(distances, np.inf)
    return distances
