import csv
import re

import numpy as np
import pandas as pd
import pytest

from modelframe.plans import passengers
from modelframe.plans.passengers import sql
from modelframe.tuning import crossing
from tests.support import output, to_pandas, add_intercept

INTEGERS = ["passenger_id", "survived", "pclass", "sib_sp", "parch"]
REALS = ["age", "fare"]


@pytest.fixture(scope="module")
def clean(tables):
    return (
        tables.sql(sql.CLEANED_SQL).set_index(["source", "passenger_id"]).sort_index()
    )


@pytest.fixture(scope="module")
def features(tables):
    return tables.sql(sql.MODEL_FEATURES_SQL).pivot(
        index=["source", "passenger_id"], columns="feature", values="value"
    )


@pytest.fixture(scope="module")
def problem(clean, features):
    labeled_df = features[clean.survived.notna()].dropna()
    return (
        add_intercept(labeled_df),
        (clean.survived[labeled_df.index] == "yes").to_numpy(),
        ["intercept", *labeled_df.columns],
    )


def majority_class_rate(labels):
    return labels.value_counts(normalize=True).max()


def check_submission(folder, holdout_df):
    files = (folder / "submission.csv").glob("*.csv")
    submission_df = pd.concat(
        pd.read_csv(file, dtype=float) for file in files
    ).sort_values("passenger_id")
    assert list(submission_df.columns) == ["passenger_id", "survived"]
    np.testing.assert_array_equal(
        submission_df, holdout_df.sort_index().predicted.reset_index()
    )


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (passengers.cleaned, sql.CLEANED_SQL),
        (passengers.csv_round_trip, sql.CSV_ROUND_TRIP_SQL),
        (passengers.missing_summary, sql.MISSING_SUMMARY_SQL),
        (passengers.column_profile, sql.COLUMN_PROFILE_SQL),
        (passengers.survival_rates, sql.SURVIVAL_RATES_SQL),
        (passengers.age_band_survival, sql.AGE_BAND_SURVIVAL_SQL),
        (passengers.outcome_histograms, sql.OUTCOME_HISTOGRAMS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(tables, job, query):
    tables.assert_matches(job, query)


def test_cleaning_matches_sql_on_large_data_code_paths(tables, as_if_huge):
    tables.assert_matches(passengers.cleaned, sql.CLEANED_SQL)


def test_model_features_writes_fitted_statistics(tables, tmp_path):
    tables.assert_matches(passengers.model_features, sql.MODEL_FEATURES_SQL, tmp_path)
    assert set(output(tmp_path, "learned").statistic) == {
        "median",
        "mean",
        "sd",
        "level",
    }


def test_manifest_ingest_matches_reference_csv_parser(tables, tmp_path):
    result = tables.run(passengers.ingest_manifest_lines, tmp_path).set_index("line_id")
    lines_df = tables["manifest_lines"]
    headers = lines_df[lines_df.line_no == 1].set_index("file_name").raw_line
    records_df = lines_df[(lines_df.line_no != 1) & (lines_df.raw_line != "")]
    assert sorted(result.index) == sorted(records_df.line_id)
    field_pattern = r'("([^"]|"")*"|[^,"]*)'
    numeric_patterns = dict.fromkeys(INTEGERS, r"[+-]?\d+") | dict.fromkeys(
        REALS, r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"
    )
    for line in records_df.itertuples():
        (columns,), (fields,) = csv.reader(
            [headers.get(line.file_name, "")]
        ), csv.reader([line.raw_line])
        values = {
            column: text
            for column, text in zip(columns, fields)
            if text not in ("", "NA")
        }
        if len(columns) != len(fields) or not re.fullmatch(
            f"{field_pattern}(,{field_pattern})*", line.raw_line
        ):
            expected = {"status": "bad_shape"}
        elif "passenger_id" not in values or not all(
            re.fullmatch(numeric_patterns.get(k, ".*"), values[k]) for k in values
        ):
            expected = {"status": "bad_value"}
        else:
            expected = {"status": "ok"} | {
                k: float(text) if k in numeric_patterns else text
                for k, text in values.items()
            }
        assert result.loc[line.line_id].dropna().to_dict() == expected
    assert len(output(tmp_path, "quarantine")) == (result.status != "ok").sum() > 0
    assert len(output(tmp_path, "passengers")) == (result.status == "ok").sum()


def check_scores(scores_df, clean, folder):
    scores_df = scores_df.set_index(["source", "passenger_id"]).join(clean.survived)
    labeled_df = scores_df.loc["labeled"]
    test_df = scores_df[scores_df.part == "test"]
    assert (len(labeled_df), len(scores_df.loc["holdout"])) == (
        clean.survived.count(),
        len(clean.loc["holdout"]),
    )
    assert all(
        (splits == "train").sum() == len(splits) * 3 // 4
        for _, splits in labeled_df.groupby("survived").part
    )
    assert (
        scores_df.prob_yes.between(0, 1).all()
        and scores_df.predicted.tolist() == (scores_df.prob_yes >= 0.5).tolist()
    )
    is_correct = test_df.predicted == (test_df.survived == "yes")
    assert is_correct.mean() > majority_class_rate(test_df.survived) + 0.08
    assert output(folder, "test_metrics").estimate[0] == pytest.approx(
        is_correct.mean()
    )
    check_submission(folder, scores_df.loc["holdout"])
