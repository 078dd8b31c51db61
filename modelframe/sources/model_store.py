"""Save and load fitted models in Spark ML's directory layout, so they can also be used as pipeline stages.

A model is a tree of dataclasses, serialized as JSON with its DataFrames and large arrays stored alongside as Parquet.
Nothing is pickled, and deserialization only instantiates classes from this package.
"""

from __future__ import annotations

import base64
import dataclasses
import importlib
import json
from collections.abc import Mapping
from functools import partial
from typing import Any, Self

import numpy as np
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, SparkSession

from modelframe.runtime import (
    COMPRESSED_PARQUET_OPTIONS,
    run_concurrently,
    create_local_df,
)

_PACKAGE = __name__.partition(".")[0]
_MOST_INLINE_BYTES = 1 << 16
_PIECE_BYTES = 1 << 20


class Saveable(MLReadable, MLWritable):
    """Mixin that adds ``save(path)`` and ``load(path)`` to a fitted model dataclass."""

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader[Self]:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    def __init__(self, model: Saveable) -> None:
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        tables: list[DataFrame] = []
        state_json = json.dumps(_encode(self._model, self.sparkSession, tables))
        writers = [
            table.write.options(**COMPRESSED_PARQUET_OPTIONS) for table in tables
        ]
        write_actions = [
            partial(writer.parquet, f"{path}/table-{index}")
            for index, writer in enumerate(writers)
        ]
        run_concurrently(self.sparkSession, write_actions)
        create_local_df(self.sparkSession, [(state_json,)], "state string").write.text(
            f"{path}/state"
        )
        DefaultParamsWriter.saveMetadata(self._model, path, self.sparkSession)


class _ModelReader(MLReader):
    def __init__(self, expected_type: type) -> None:
        super().__init__()
        self._expected = expected_type

    def load(self, path: str) -> Any:
        (state_json,) = self.sparkSession.read.text(f"{path}/state").first()
        model = _decode(json.loads(state_json), self.sparkSession, path)
        if not isinstance(model, self._expected):
            raise TypeError(
                f"{path} holds a {type(model).__name__}, not a {self._expected.__name__}."
            )
        return model


def _encode(value: Any, spark: SparkSession, tables: list[DataFrame]) -> Any:
    if isinstance(value, DataFrame):
        if not any(value is table for table in tables):
            tables.append(value)
        return {
            "table": next(index for index, table in enumerate(tables) if table is value)
        }
    if isinstance(value, np.ndarray) and value.nbytes > _MOST_INLINE_BYTES:
        data = value.tobytes()
        chunks = [
            (offset, data[offset : offset + _PIECE_BYTES])
            for offset in range(0, len(data), _PIECE_BYTES)
        ]
        table_ref = _encode(
            create_local_df(spark, chunks, "start bigint, piece binary"), spark, tables
        )
        return {"pieces": table_ref, "dtype": value.dtype.str, "shape": value.shape}
    if isinstance(value, np.ndarray):
        return {
            "array": base64.b64encode(value.tobytes()).decode(),
            "dtype": value.dtype.str,
            "shape": value.shape,
        }
    if dataclasses.is_dataclass(value) or hasattr(value, "_fields"):
        names = (
            value._fields
            if isinstance(value, tuple)
            else [field.name for field in dataclasses.fields(value)]
        )
        fields = {name: _encode(getattr(value, name), spark, tables) for name in names}
        return {
            "module": type(value).__module__,
            "class": type(value).__name__,
            "fields": fields,
        }
    if isinstance(value, Mapping):
        return {"items": [_encode(item, spark, tables) for item in value.items()]}
    if isinstance(value, (list, tuple)):
        return [_encode(item, spark, tables) for item in value]
    return value.item() if isinstance(value, np.generic) else value


def _decode(encoded: Any, spark: SparkSession, path: str) -> Any:
    match encoded:
        case {"table": index}:
            return spark.read.parquet(f"{path}/table-{int(index)}")
        case {"array": data, "dtype": dtype, "shape": shape}:
            return np.frombuffer(base64.b64decode(data), dtype).reshape(shape)
        case {"pieces": table_ref, "dtype": dtype, "shape": shape}:
            chunks = _decode(table_ref, spark, path).toArrow().sort_by("start")["piece"]
            return np.frombuffer(b"".join(chunks.to_pylist()), dtype).reshape(shape)
        case {"module": module, "class": name, "fields": fields}:
            return _resolve_package_class(module, name)(
                **{key: _decode(value, spark, path) for key, value in fields.items()}
            )
        case {"items": items}:
            return dict(_decode(items, spark, path))
        case list():
            return tuple(_decode(item, spark, path) for item in encoded)
        case _:
            return encoded


def _resolve_package_class(module: str, name: str) -> type:
    cls = (
        getattr(importlib.import_module(module), name, None)
        if module.startswith(f"{_PACKAGE}.")
        else None
    )
    is_record_type = dataclasses.is_dataclass(cls) or hasattr(cls, "_fields")
    if not (isinstance(cls, type) and is_record_type and cls.__module__ == module):
        raise ValueError(f"A saved model may not refer to {module}.{name}.")
    return cls
