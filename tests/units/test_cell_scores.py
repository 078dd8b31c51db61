"""Tests for scoring rows against multiple models by looking up per-cell values."""

import numpy as np
import pyarrow as pa

from modelframe.models.base import MODEL_NO, SCORES, Feature
from modelframe.models.training import REGRESSION
from modelframe.models.trees import fitted
from modelframe.models.trees.cells import Binning, build_cell_sums_batch
from modelframe.operators.joins import SizedTable, lookup
from modelframe.operators.resamples import SPLIT
from modelframe.runtime import ship_package
from tests.support import to_spark


def test_score_many_joins_rows_once_for_all_models(spark, monkeypatch):
    ship_package(spark)
    binning = Binning([Feature("x")], [np.array([0.0])])
    cells = np.array([[1], [2]], dtype=np.uint8)
    join_sizes = []
    sums = pa.Table.from_batches(
        [
            build_cell_sums_batch(i, cells, np.array([[2.0], [4.0]]) * i)
            for i in range(3)
        ]
    )
    table = SizedTable.of(spark.createDataFrame(sums))
    fits = {
        7 + i: (0, fitted.CellScores(binning, table, i, REGRESSION, 0.5, 2))
        for i in range(3)
    }
    monkeypatch.setattr(
        fitted,
        "lookup",
        lambda df, *args: join_sizes.append(df.count()) or lookup(df, *args),
    )
    df = to_spark(spark, x=[-1.0, 1.0, None]).selectExpr("*", f"0 AS {SPLIT}")
    scored = (
        fitted.CellScores.score_many(df, fits, ["id"]).orderBy("id", MODEL_NO).collect()
    )
    assert [row[SCORES][0] for row in scored] == [
        0.5,
        1.5,
        2.5,
        0.5,
        2.5,
        4.5,
        None,
        None,
        None,
    ]
    assert [row[MODEL_NO] for row in scored] == [7, 8, 9] * 3 and join_sizes == [3]
