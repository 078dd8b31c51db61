"""Tests for the Parquet files of a forest stored as a node table."""

import numpy as np
import pyarrow.parquet as pq

from modelframe import models
from modelframe.workflow import Preprocessor, Workflow
from tests.support import to_spark


def test_saved_node_ids_compress_to_under_one_byte_per_row(spark, tmp_path):
    a, b, y = np.random.default_rng(1).normal(size=(3, 2000))
    workflow = Workflow(
        Preprocessor(outcome="y", predictors=["a", "b"]),
        models.RandomForest(trees=5, as_table=True),
    )
    workflow.fit(to_spark(spark, a=a, b=b, y=y)).save(str(tmp_path / "forest"))
    metadata = max(
        map(pq.read_metadata, tmp_path.glob("forest/table-*/*.parquet")),
        key=lambda meta: meta.num_rows,
    )
    assert (
        metadata.row_group(0)
        .column(metadata.schema.names.index("node"))
        .total_compressed_size
        < metadata.num_rows
    )
