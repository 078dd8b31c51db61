"""Class rebalancing for a table of high-dimensional embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from modelframe.plans.outputs import publish_outputs
from modelframe.sources.tables import read_table
from modelframe.steps import RebalanceVectors
from modelframe.workflow import Preprocessor

__all__ = ["hybrid_rebalance"]

KEY = "vec_id"
LABEL = "label"
VECTOR = "embedding"


def hybrid_rebalance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Oversample every class to the majority class size with synthetic vectors, then flag Tomek links.

    A Tomek link is a pair of mutual nearest neighbors from different classes. Writes the retained rows as
    ``training``, the ``class_sizes`` after each stage, and the fitted ``preprocessor``, which is a no-op when scoring.
    """
    preprocessor = Preprocessor(
        outcome=LABEL,
        predictors=[VECTOR],
        steps=[RebalanceVectors(KEY, seed=seed, audit=True)],
    )
    fitted, audit_df = preprocessor.fit_with_rows(
        read_table(spark, data_dir, "embeddings").select(KEY, LABEL, VECTOR)
    )
    count_exprs = [
        "count_if(copy_no = 0) AS n_original",
        "count(*) AS n_oversampled",
        "count_if(kept) AS n_kept",
    ]
    lineage_cols = ["neighbor_id", "gap"]
    tomek_cols = ["nearest_id", "nearest_copy_no", "distance", "kept"]
    return publish_outputs(
        audit_df.select("base_id", "copy_no", LABEL, *lineage_cols, *tomek_cols),
        output_dir,
        lambda: {
            "training": audit_df.filter("kept").select(
                "base_id", "copy_no", LABEL, VECTOR
            ),
            "class_sizes": audit_df.groupBy(LABEL).agg(*map(expr, count_exprs)),
            "preprocessor": fitted,
        },
    )
