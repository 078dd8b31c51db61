"""Tests for joining fitted per-level lookup tables to multiple categorical columns."""

import numpy as np

from modelframe.runtime import BROADCAST_BYTES_KEY
from modelframe.steps import MarkNovel
from modelframe.workflow import Preprocessor
from tests.support import settings, to_pandas, to_spark


def test_avoids_sort_merge_join_when_each_level_table_fits_broadcast_limit(
    spark, capsys
):
    levels = np.arange(200).astype(str)
    df = to_spark(spark, a=levels, b=levels, c=levels)
    with settings(spark, {BROADCAST_BYTES_KEY: "8000"}):
        marked_df = (
            Preprocessor(predictors=["a", "b", "c"], steps=[MarkNovel()])
            .fit(df.where("id > 0"))
            .transform(df)
        )
    marked_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert to_pandas(marked_df, "id").c.tolist() == ["new", *levels[1:]]
