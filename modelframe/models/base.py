"""Base classes for fitted models, feature encoding and scoring."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit

from modelframe.functions import sqltext
from modelframe.operators.passes import (
    BLOCK_ROWS,
    matrix_to_list_array,
    to_matrix,
    iter_chunks,
    iter_indices_by_label,
)
from modelframe.operators.resamples import SPLIT
from modelframe.operators.split_rows import Arrays, stack_columns
from modelframe.runtime import ship_package, union_all

SCORES, MODEL_NO = "_scores", "_model_no"

NumberedModels = Mapping[int, tuple[int, "Model"]]

_broadcast_cache: WeakKeyDictionary[MatrixModel, dict[str, Broadcast]] = (
    WeakKeyDictionary()
)


@dataclass(frozen=True)
class Feature:
    """A predictor, passed to tasks as a numeric value or as the index of a category in ``levels``."""

    name: str
    levels: tuple[str, ...] | None = None

    def sql(self) -> str:
        """Return a SQL expression for the feature as a double; missing values and unknown levels become null."""
        if self.levels is None:
            return sqltext.finite_or_null(sqltext.quote(self.name))
        map_entries = ", ".join(
            f"{sqltext.literal(level)}, {code}D"
            for code, level in enumerate(self.levels)
        )
        return f"CAST(map({map_entries}) AS map<string, double>)[string({sqltext.quote(self.name)})]"


class Encoder(ABC):
    """Encodes a block of feature values as model input. Models that share an encoder reuse its output."""

    features: Sequence[Feature]

    def inputs(self, columns: Arrays) -> np.ndarray:
        """Stack the feature columns into the input matrix for ``encode``."""
        return stack_columns(columns, [feature.name for feature in self.features])

    @abstractmethod
    def encode(self, values: np.ndarray) -> np.ndarray:
        """Encode ``values``, which has one column per feature and NaN for missing values."""


class Model(ABC):
    """A fitted model. ``SCORES`` is an array column holding the predicted value or one probability per class."""

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``SCORES`` column. Its elements are null for rows that the model cannot score."""

    def details(self) -> dict[str, str]:
        """Return extra columns that explain each prediction, as SQL expressions over the model's inputs."""
        return {}

    @classmethod
    def score_many(
        cls, df: DataFrame, fits: NumberedModels, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """Score each split with its models and return ``passthrough_cols``, ``MODEL_NO`` and ``SCORES``."""
        quoted_cols = [sqltext.quote(name) for name in passthrough_cols]
        return union_all(
            model.score(df.filter(col(SPLIT) == split)).selectExpr(
                *quoted_cols, f"{model_no} AS {MODEL_NO}", SCORES
            )
            for model_no, (split, model) in fits.items()
        )


class MatrixModel(Model):
    """A bounded-size model that scores each row independently, so it also supports streaming DataFrames."""

    encoder: Encoder

    @abstractmethod
    def predict(self, encoded: np.ndarray) -> np.ndarray:
        """Return one row of scores per encoded row."""

    def broadcast(self, spark: SparkSession) -> Broadcast[MatrixModel]:
        """Broadcast the model once per application and reuse it for every DataFrame it scores.

        Spark releases the broadcast once neither the model nor any DataFrame it scored is still referenced.
        """
        ship_package(spark)
        sc = spark.sparkContext
        broadcasts_by_app = _broadcast_cache.setdefault(self, {})
        if sc.applicationId not in broadcasts_by_app:
            broadcasts_by_app[sc.applicationId] = sc.broadcast(self)
        return broadcasts_by_app[sc.applicationId]

    def score(self, df: DataFrame) -> DataFrame:
        broadcast_model = self.broadcast(df.sparkSession)

        @arrow_udf("array<double>")
        def score_udf(*columns: pa.Array) -> pa.Array:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            return matrix_to_list_array(
                broadcast_model.value.predict(
                    broadcast_model.value.encoder.encode(values[:, 1:])
                )
            )

        # The literal column provides the row count when the model has no features. Marking the UDF
        # nondeterministic prevents the optimizer from re-evaluating it for a filter.
        inputs = [lit(0.0), *[expr(feature.sql()) for feature in self.encoder.features]]
        return df.withColumn(SCORES, score_udf.asNondeterministic()(*inputs))

    @classmethod
    def score_many(
        cls, df: DataFrame, fits: NumberedModels, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        ship_package(df.sparkSession)
        features = list(
            dict.fromkeys(
                feature
                for _, model in fits.values()
                for feature in model.encoder.features
            )
        )
        models_by_split = defaultdict(lambda: defaultdict(list))
        for model_no, (split, model) in fits.items():
            models_by_split[split][model.encoder].append((model_no, model))
        broadcast_models = df.sparkSession.sparkContext.broadcast(dict(models_by_split))

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in iter_chunks(batches):
                values = to_matrix(
                    table.select(range(len(passthrough_cols), table.num_columns))
                )
                for split, row_indices in iter_indices_by_label(
                    values[:, -1], BLOCK_ROWS
                ):
                    passthrough_arrays = [
                        table.column(index).take(row_indices).combine_chunks()
                        for index in range(len(passthrough_cols))
                    ]
                    for encoder, models in broadcast_models.value[split].items():
                        encoded = encoder.encode(
                            values[row_indices][
                                :,
                                [
                                    features.index(feature)
                                    for feature in encoder.features
                                ],
                            ]
                        )
                        for model_no, model in models:
                            prediction_arrays = [
                                np.full(len(row_indices), model_no, dtype=np.int32),
                                matrix_to_list_array(model.predict(encoded)),
                            ]
                            yield pa.record_batch(
                                passthrough_arrays + prediction_arrays,
                                [*passthrough_cols, MODEL_NO, SCORES],
                            )

        quoted_cols = [sqltext.quote(name) for name in passthrough_cols]
        feature_exprs = [
            f"{feature.sql()} AS _feature_{index}"
            for index, feature in enumerate(features)
        ]
        output_schema = df.selectExpr(
            *quoted_cols, f"0 AS {MODEL_NO}", f"array(double(NULL)) AS {SCORES}"
        ).schema
        filtered_df = df.filter(sqltext.is_in(SPLIT, list(models_by_split)))
        return filtered_df.selectExpr(*quoted_cols, *feature_exprs, SPLIT).mapInArrow(
            score_batches, output_schema
        )


def to_binary_class_scores(probability: np.ndarray) -> np.ndarray:
    """Return the scores of both classes, given the probability of the first class."""
    return np.column_stack([probability, 1 - probability])
