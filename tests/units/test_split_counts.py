"""Tests comparing counts computed jointly for all splits with per-split results."""

import numpy as np
import pytest

from modelframe import steps
from modelframe.operators.resamples import Resamples, Split
from modelframe.operators.split_counts import SplitCounts
from modelframe.operators.split_rows import SplitRows
from modelframe.workflow import Preprocessor
from tests.support import to_pandas, to_spark


@pytest.fixture(scope="module")
def resamples(spark):
    """Return resamples with a regular fold, a split with repeated rows and an empty split."""
    x = np.random.default_rng(3).integers(0, 90, 200).astype(float)
    x[::7] = np.nan
    df = to_spark(spark, x=x, kind=[None, "p", "q", "q", "r"] * 40)
    return Resamples(df, [Split("id % 5 != 4"), Split("id % 3"), Split("FALSE")])


def test_shared_rows_are_weighted_by_multiplicity_in_each_split(resamples, any_size):
    counts = SplitCounts(
        resamples.all_analysis(), SplitRows(resamples.shared_analysis()), len(resamples)
    )
    split_pdfs = [to_pandas(resamples.analysis(split_no)) for split_no in (1, 2)]
    level_counts = {
        (split, kind): n
        for split, _, kind, n in counts.of(["kind"], "string").collect()
        if kind
    }
    assert level_counts == {
        (i, kind): n
        for i, pdf in enumerate(split_pdfs)
        for kind, n in pdf.kind.value_counts().items()
    }
    expected = {
        (i, "x"): pytest.approx(pdf.x.quantile([0.1, 0.5]).tolist())
        for i, pdf in enumerate(split_pdfs)
    }
    assert counts.quantiles(["x"], [0.1, 0.5]) == expected


def test_split_specific_and_shared_columns_are_counted_together(resamples):
    nonempty_resamples = Resamples(
        resamples.frame.selectExpr("*", "2 * x AS twice"), resamples.splits[:2]
    )
    step_chain = [steps.Center(["x"]), steps.ImputeMedian(["x", "twice"])]
    fitted_per_split, _ = Preprocessor(
        predictors=["x", "twice"], steps=step_chain
    ).learn(nonempty_resamples)
    for split_no, fitted in enumerate(fitted_per_split, 1):
        x = to_pandas(nonempty_resamples.analysis(split_no)).x
        medians = sorted(stat.value for stat in fitted.steps[-1].learned)
        assert medians == pytest.approx([x.median() - x.mean(), 2 * x.median()])


def test_median_is_computed_after_earlier_steps_in_each_split(resamples):
    nonempty_resamples = Resamples(resamples.frame, resamples.splits[:2])
    fitted_per_split, _ = Preprocessor(
        predictors=["x"], steps=[steps.Center(), steps.ImputeMedian()]
    ).learn(nonempty_resamples)
    for split_no, fitted in enumerate(fitted_per_split, 1):
        x = to_pandas(nonempty_resamples.analysis(split_no)).x
        assert fitted.steps[-1].learned[0].value == pytest.approx(x.median() - x.mean())
