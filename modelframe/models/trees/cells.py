"""Binning predictors and aggregating rows to cells (distinct combinations of bins)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, xxhash64

from modelframe.functions.randomness import random_index
from modelframe.models.base import Encoder, Feature
from modelframe.models.training import MULTICLASS, REGRESSION, Request, TrainingData
from modelframe.models.trees.bagging import row_hash_sql
from modelframe.models.trees.growth import MAX_BINS
from modelframe.operators.passes import (
    BlockTable,
    iter_indices_by_label,
    choose_task_count,
)
from modelframe.operators.split_rows import Arrays
from modelframe.runtime import materialize, union_all

_CELLS_PER_BLOCK = 1 << 16
_MIN_PARTITIONS_PER_SOURCE = 2
_MIN_CELLS_PER_CORE = 1 << 14


@dataclass(frozen=True, eq=False)
class Binning(Encoder):
    """Maps every predictor to ordered bins, so that any split is "bin <= threshold" and every row reaches a leaf.

    For a numeric predictor, ``tables`` holds the upper bin edges; bin 0 is for missing values. For a categorical one
    it holds the bin of each level, followed by the bin for null and unseen levels. Levels are ordered by mean outcome.
    """

    features: Sequence[Feature]
    tables: Sequence[np.ndarray]

    @property
    def widths(self) -> np.ndarray:
        """The number of bins of each predictor."""
        pairs = zip(self.features, self.tables)
        return np.array(
            [
                len(table) + 2 if feature.levels is None else table.max() + 1
                for feature, table in pairs
            ]
        )

    @property
    def bin_type(self) -> np.dtype:
        return np.min_scalar_type(self.widths.max() - 1)

    def encode(self, values: np.ndarray) -> np.ndarray:
        bins = np.empty(values.shape, dtype=self.bin_type)
        for index, (feature, table, column) in enumerate(
            zip(self.features, self.tables, values.T)
        ):
            if feature.levels is None:
                bins[:, index] = np.where(
                    np.isnan(column), 0, 1 + np.searchsorted(table, column)
                )
            else:
                bins[:, index] = table[np.nan_to_num(column, nan=-1).astype(int)]
        return bins


class FittedRows(NamedTuple):
    """Training rows, ordered by cell. Without a key, rows with the same cell and outcome are deduplicated."""

    firsts: np.ndarray
    """The start offset of each cell's rows."""
    totals: np.ndarray
    """The contribution of a single copy of each row to its cell's totals."""
    copies: np.ndarray
    keys: np.ndarray
    """A hash of the row's key, or of its bins and outcome, used for random sampling."""


class Cells(NamedTuple):
    """The cells of one source: ``n_fitted`` training cells, followed by the held-out cells.

    The rows of ``totals`` are the row count and then the sums of the centered outcome, of the event, or of each
    class. Held-out cells have only the first sum.
    """

    source: int
    n_fitted: int
    bins: np.ndarray
    totals: np.ndarray
    rows: FittedRows | None = None

    @classmethod
    def joined(cls, blocks: Sequence[Cells]) -> Cells:
        """Concatenate the cells of several blocks, dropping their ``rows``."""
        held_out = np.concatenate(
            [np.arange(len(block.bins)) >= block.n_fitted for block in blocks]
        )
        order = np.argsort(held_out, kind="stable")
        bins = np.vstack([block.bins for block in blocks])
        totals = np.hstack([block.totals for block in blocks], dtype=float)
        return cls(
            blocks[0].source,
            int((~held_out).sum()),
            bins[order],
            totals.take(order, axis=1),
        )

    @property
    def held_out_bins(self) -> np.ndarray:
        return self.bins[self.n_fitted :]


def cell_keys(bins: np.ndarray) -> np.ndarray:
    """Pack each row of bins into a single sortable key."""
    return np.ascontiguousarray(bins).view(f"V{bins.shape[1] * bins.itemsize}").ravel()


def cell_column(binnings: Sequence[Binning], binning_index: Column) -> Column:
    """Return each row's binary cell key under the binning selected by ``binning_index``."""
    features = list(
        dict.fromkeys(feature for binning in binnings for feature in binning.features)
    )

    @arrow_udf("binary")
    def encode_cell(*columns: pa.Array) -> pa.Array:
        binning_indices, *values = (
            column.to_numpy(zero_copy_only=False) for column in columns
        )
        keys = np.empty(len(binning_indices), dtype=object)
        for index, rows in iter_indices_by_label(binning_indices, len(binning_indices)):
            inputs = np.column_stack(
                [
                    values[features.index(feature)][rows]
                    for feature in binnings[index].features
                ]
            )
            keys[rows] = np.array(
                cell_keys(binnings[index].encode(inputs)).tolist(), dtype=object
            )
        return pa.array(keys, pa.binary())

    return encode_cell.asNondeterministic()(
        binning_index, *[expr(feature.sql()) for feature in features]
    )


def build_cell_sums_batch(
    fit: int, bins: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    """Build a record batch with one or more sums per cell for the model with index ``fit``."""
    columns = {
        f"_sum_{index}": values.astype(float) for index, values in enumerate(sums.T)
    }
    return pa.record_batch(
        {
            "_fit": np.full(len(bins), fit, dtype=np.int32),
            "_cell": _bins_to_binary(bins),
        }
        | columns
    )


def cell_sums_schema(n_sums: int) -> str:
    """Return the DDL schema of the batches from ``build_cell_sums_batch``."""
    return ", ".join(
        [
            "_fit int",
            "_cell binary",
            *[f"_sum_{index} double" for index in range(n_sums)],
        ]
    )


class CellTable:
    """The cells of every source (a split with a set of predictors) in the training data, cached in ``blocks``.

    Per source, ``sizes`` is an upper bound on the cell count and ``least_keys`` is the minimum key of its training rows.
    """

    def __init__(self, data: TrainingData, bins: int, key: str | None) -> None:
        if key in (data.outcome, *data.columns):
            raise ValueError(f"The key {key} cannot be the outcome or a predictor.")
        self.data, self.key = data, key
        self.spark = data.frame.sparkSession
        quantiles = data.quantiles(data.numbers, np.linspace(0, 1, bins + 1))

        def build_bin_table(split: int, name: str) -> np.ndarray:
            return (
                _compute_bin_edges(quantiles[split, name])
                if name in data.numbers
                else _compute_level_bins(data, split, name)
            )

        self.binnings = [
            Binning(
                [data.features[name] for name in predictors],
                [build_bin_table(split, name) for name in predictors],
            )
            for split, predictors in data.sources
        ]
        if max(binning.widths.max() for binning in self.binnings) > MAX_BINS:
            raise ValueError(
                f"A tree takes up to {MAX_BINS:,} bins or levels; effect-encode wider categories."
            )
        cells_df = self._aggregate()
        source_stats = (
            cells_df.groupBy("source")
            .agg(count("*"), expr("min(key) FILTER (WHERE NOT held_out)"))
            .collect()
        )
        self.sizes = {source: size for source, size, _ in source_stats}
        self.least_keys = {source: min_key for source, _, min_key in source_stats}
        self.blocks = self._pack(cells_df)
        data.cleanup.callback(self.blocks.close)

    @classmethod
    def of(cls, data: TrainingData, requests: Sequence[Request]) -> CellTable:
        """Get or create the table shared by all tree learners on this training data."""
        settings, *conflicting = {
            (request.learner.bins, request.learner.key) for request in requests
        }
        if conflicting:
            raise ValueError(
                "Trees that are fitted together must use the same number of bins and the same key."
            )
        return data.once(("cells", *settings), partial(cls, data, *settings))

    @cached_property
    def counts(self) -> dict[int, tuple[int, int]]:
        """The training and total cell counts of each source, summed over its blocks."""
        return self.blocks.total(
            lambda cells: {cells.source: (cells.n_fitted, len(cells.bins))}
        )

    def source_of(self, request: Request) -> int:
        return self.data.sources.index(request.source)

    def center(self, split: int) -> float:
        """Return the mean used to center a numeric outcome, or 0 for classification."""
        return (
            float(self.data.outcome_moments(split).mean[0])
            if self.data.mode == REGRESSION
            else 0.0
        )

    def _aggregate(self) -> DataFrame:
        """Aggregate ``copies`` and ``amount`` per training cell, outcome and key, and per held-out cell."""
        data = self.data
        outcome = data.outcome
        is_regression = data.mode == REGRESSION
        key = self.key
        sources = [
            (split, binning, self.center(split))
            for (split, _), binning in zip(data.sources, self.binnings)
        ]

        def bin_rows(split: int, columns: Arrays) -> Iterator[pa.RecordBatch]:
            outcomes = columns[outcome]
            for source, (source_split, binning, center) in enumerate(sources):
                if source_split == split:
                    cell = _bins_to_binary(binning.encode(binning.inputs(columns)))
                    amount = (
                        outcomes - center
                        if is_regression
                        else (outcomes == 0).astype(float)
                    )
                    source_ids = np.full(len(cell), source, dtype=np.int32)
                    arrays = {
                        "source": source_ids,
                        "cell": cell,
                        "outcome": outcomes,
                        "amount": amount,
                    }
                    yield pa.record_batch(
                        arrays
                        | {
                            "key": columns.get(key, np.zeros(len(cell))).astype(
                                np.int64
                            )
                        }
                    )

        schema = "source int, cell binary, outcome double, amount double, key bigint"
        binned_dfs = [
            data.derive(
                bin_rows, schema, extra=key and {key: row_hash_sql(key)}
            ).withColumn("held_out", lit(False))
        ]
        if data.held_out:
            held_out_df = data.derive(bin_rows, schema, held_out=True)
            binned_dfs.append(
                held_out_df.withColumns({"outcome": lit(0.0), "held_out": lit(True)})
            )
        grouped = union_all(binned_dfs).groupBy(
            "source", "held_out", "cell", "outcome", "key"
        )
        totals_df = grouped.agg(
            count("*").alias("copies"), F.sum("amount").alias("amount")
        )
        return materialize(
            totals_df
            if key
            else totals_df.withColumn("key", xxhash64("cell", "outcome"))
        )

    def _pack(self, cells_df: DataFrame) -> BlockTable:
        """Pack each source into its own partitions, sorted so that a lost block is recomputed deterministically."""
        data = self.data
        partitions_per_source = max(
            choose_task_count(self.spark, sum(self.sizes.values()))
            // len(data.sources),
            _MIN_PARTITIONS_PER_SOURCE,
        )
        # A wave of trees may read only one source, which then needs enough partitions to use all cores.
        cores = self.spark.sparkContext.defaultParallelism
        partitions_per_source = max(
            partitions_per_source,
            min(max(self.sizes.values(), default=0) // _MIN_CELLS_PER_CORE, cores),
        )
        # A cell has one row per distinct outcome or key, so partition by key to avoid skew when there can be many.
        bucket = random_index(
            lit(partitions_per_source),
            0,
            "cells",
            "key" if self.key or data.mode == REGRESSION else "cell",
        )
        partitioned_df = cells_df.repartitionById(
            partitions_per_source * len(data.sources),
            (col("source") * partitions_per_source + bucket).cast("int"),
        )
        n_classes = {REGRESSION: 0, MULTICLASS: data.n_scores}.get(data.mode, 1)
        layouts = [
            (binning.bin_type, self.center(split))
            for binning, (split, _) in zip(self.binnings, data.sources)
        ]

        def to_cells(table: pa.Table) -> Iterator[tuple[int, Cells]]:
            for source, indices in iter_indices_by_label(
                table["source"].to_numpy(), _CELLS_PER_BLOCK
            ):
                yield source, _to_cells(
                    source, table.take(indices), *layouts[source], n_classes
                )

        sorted_df = partitioned_df.sortWithinPartitions(
            "held_out", "cell", "outcome", "key"
        )
        return BlockTable.pack(
            sorted_df, to_cells, partitions_per_source * len(data.sources)
        )


def _bins_to_binary(bins: np.ndarray) -> pa.Array:
    keys = cell_keys(bins)
    return pa.Array.from_buffers(
        pa.binary(keys.itemsize), len(keys), [None, pa.py_buffer(keys)]
    ).cast(pa.binary())


def _to_cells(
    source: int, table: pa.Table, bin_type: np.dtype, center: float, n_classes: int
) -> Cells:
    bins = np.frombuffer(b"".join(table["cell"].to_pylist()), bin_type).reshape(
        table.num_rows, -1
    )
    held_out, outcome, copies = (
        table[name].to_numpy() for name in ("held_out", "outcome", "copies")
    )
    targets = [outcome == code for code in range(n_classes)] or [outcome - center]
    per_row = np.array([np.ones(len(bins)), *targets])
    totals = per_row * copies
    totals[1, held_out] = table["amount"].to_numpy()[held_out]
    cell_starts = np.flatnonzero(
        np.append(True, (bins[1:] != bins[:-1]).any(axis=1)) | held_out
    )
    train_slice = slice(int((~held_out).sum()))
    rows = FittedRows(
        cell_starts[~held_out[cell_starts]],
        per_row[:, train_slice],
        copies[train_slice],
        table["key"].to_numpy()[train_slice],
    )
    return Cells(
        source,
        len(rows.firsts),
        bins[cell_starts],
        np.add.reduceat(totals, cell_starts, axis=1),
        rows,
    )


def _compute_bin_edges(quantiles: np.ndarray) -> np.ndarray:
    """Return the distinct quantiles below the maximum, rounded up to the fewest digits that keep them well separated."""
    cuts = np.unique(quantiles)
    if len(cuts) < 2:
        return np.zeros(0)
    digits = 2 - math.floor(math.log10(np.diff(cuts).min()))
    rounded = np.array([round(cut, digits) for cut in cuts[:-1].tolist()])
    return np.unique(
        [
            round(edge, digits)
            for edge in (rounded + (rounded < cuts[:-1]) * 10.0**-digits).tolist()
        ]
    )


def _compute_level_bins(data: TrainingData, split: int, name: str) -> np.ndarray:
    """Bin levels in order of mean outcome. Unseen levels use the null bin, or else that of the most frequent level."""
    level_stats = data.by_level(split, name)
    sorted_levels = sorted(
        level_stats,
        key=lambda level: tuple(
            float(f"{mean:.12g}") for mean in level_stats[level].mean
        ),
    )
    bins = {level: rank for rank, level in enumerate(sorted_levels)}
    default_bin = (
        bins.get(
            None, bins[max(level_stats, key=lambda level: level_stats[level].count)]
        )
        if level_stats
        else 0
    )
    return np.array(
        [bins.get(level, default_bin) for level in (*data.features[name].levels, None)]
    )
