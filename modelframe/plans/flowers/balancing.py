"""Five resampling methods for balancing the species classes before training.

Each job demonstrates its method on the labeled flowers with complete measurements and writes the resulting training
table as ``balanced``. The equivalent workflow steps are ``Interpolate``, ``Jitter``, ``DropMutualRivals`` and
``KeepNearMisses``, which are skipped when scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from modelframe.operators.balance import ADAPTIVE, BORDERLINE, LabeledPoints
from modelframe.plans.flowers.modeling import KEY, MEASUREMENT_COLUMNS, OUTCOME, TABLE
from modelframe.plans.outputs import publish_outputs
from modelframe.runtime import union_all
from modelframe.sources.tables import read_table
from modelframe.steps.rows import append_synthetic_rows


def synthetic_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Oversample each species to the majority class size by interpolating between same-species neighbors (SMOTE)."""
    points = _points(spark, data_dir)
    synthetic_df = points.interpolate(seed=seed)
    return publish_outputs(
        synthetic_df,
        output_dir,
        lambda: {"balanced": append_synthetic_rows(points.rows, synthetic_df)},
    )


def boundary_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Generate synthetic rows near class boundaries using Borderline-SMOTE and adaptive weighting (ADASYN)."""
    points = _points(spark, data_dir)
    synthetic_by_method = {
        method: points.interpolate(method, seed=seed)
        for method in (BORDERLINE, ADAPTIVE)
    }
    return publish_outputs(
        union_all(
            df.select(lit(method).alias("method"), "*")
            for method, df in synthetic_by_method.items()
        ),
        output_dir,
        lambda: {
            f"balanced_{method}": append_synthetic_rows(points.rows, df)
            for method, df in synthetic_by_method.items()
        },
    )


def jitter_oversample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Sample an equal number of rows per species with replacement and add a small amount of random noise."""
    synthetic_df = _points(spark, data_dir).jitter(seed=seed)
    return publish_outputs(
        synthetic_df,
        output_dir,
        lambda: {"balanced": synthetic_df.select(*MEASUREMENT_COLUMNS, OUTCOME)},
    )


def mutual_neighbor_removal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each flower's nearest neighbor and remove the row of the more frequent species from each Tomek link."""
    points = _points(spark, data_dir)
    return _publish_filter_results(points, points.mutual_rivals(), output_dir)


def near_miss_undersample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Undersample each species to the minority class size, keeping the rows closest to other species (NearMiss).

    Returns every flower's distance to the other species.
    """
    points = _points(spark, data_dir)
    return _publish_filter_results(points, points.near_misses(), output_dir)


def _points(spark: SparkSession, data_dir: str) -> LabeledPoints:
    return LabeledPoints(
        read_table(spark, data_dir, TABLE),
        KEY,
        OUTCOME,
        MEASUREMENT_COLUMNS,
        neighbors=5,
    )


def _publish_filter_results(
    points: LabeledPoints, flagged_df: DataFrame, output_dir: str | None
) -> DataFrame:
    retained_df = flagged_df.filter("kept")
    return publish_outputs(
        flagged_df,
        output_dir,
        lambda: {"balanced": points.rows.join(retained_df, KEY, "left_semi")},
    )
