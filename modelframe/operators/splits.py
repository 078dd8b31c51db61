"""Exact-size random splits, folds and samples, plus time-based splits.

A hash of each row's unique key defines a random order. A few counting passes find the hash boundaries between
parts, after which membership is a row-level predicate. The table is therefore never sorted or shuffled, and a seed
produces the same parts regardless of row order, file layout or task retries.
"""

from __future__ import annotations

import datetime
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, lit, struct, to_json, when

from modelframe.functions import sqltext
from modelframe.functions.randomness import row_hash
from modelframe.functions.scalar import column, is_finite
from modelframe.functions.selectors import NUMERIC, get_type_kind
from modelframe.operators.ordering import with_running_totals
from modelframe.operators.quantiles import quantiles
from modelframe.runtime import collect_summary

PART = "part"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

PartSizesFn = Callable[[dict[Hashable, int]], dict[Hashable, Sequence[int]]]

_BITS_PER_PASS = 8
_MOST_HASHES_LISTED = 50_000


class _PartBoundary(NamedTuple):
    """A part's upper bound: the ``rank``-th hash (1-based) among the stratum's hashes that start with ``prefix``."""

    stratum: Hashable
    prefix: int
    rank: int


def floor_proportion(count: int, proportion: float) -> int:
    """Return ``floor(proportion * count)``, treating the proportion as an exact decimal to avoid rounding error."""
    return math.floor(Fraction(str(proportion)) * count)


def assign_parts(
    frame: DataFrame,
    shuffled: Column,
    sizes: PartSizesFn,
    name: str,
    stratum: Column | None = None,
) -> DataFrame:
    """Add column ``name`` with each row's 0-based part index, assigned in order of the hash ``shuffled``.

    ``sizes`` takes the row count per stratum and returns the part sizes per stratum.
    """
    hashed_df = frame.withColumns(
        {"_stratum": lit(0) if stratum is None else stratum, "_hash": shuffled}
    )
    shift = 64 - _BITS_PER_PASS
    counts = _count_by_prefix(hashed_df, "0", shift)
    totals = {
        group: sum(count for _, count in counts[group, prefix])
        for group, prefix in sorted(counts, key=repr)
    }
    end_ranks = {
        group: list(accumulate(part_sizes))[:-1]
        for group, part_sizes in sizes(totals).items()
    }
    bounds = [
        _PartBoundary(group, 0, rank)
        for group in end_ranks
        for rank in end_ranks[group]
        if rank > 0
    ]
    bounds, n_candidates = _refine_boundaries(bounds, counts)
    while shift and bounds:
        prefix_sql = f"shiftright(_hash, {shift})"
        filters = {
            group: sqltext.is_in(
                prefix_sql, [b.prefix for b in bounds if b.stratum == group]
            )
            for group in end_ranks
        }
        shift = 0 if n_candidates <= _MOST_HASHES_LISTED else shift - _BITS_PER_PASS
        bounds, n_candidates = _refine_boundaries(
            bounds,
            _count_by_prefix(
                hashed_df.filter(sqltext.case("_stratum", filters)), prefix_sql, shift
            ),
        )
    part_exprs = {
        group: sqltext.count_edges_below(
            "_hash",
            [b.prefix for b in bounds if b.stratum == group],
            end_ranks[group].count(0),
        )
        for group in end_ranks
    }
    return hashed_df.withColumn(
        name, expr(sqltext.case("_stratum", part_exprs, "0"))
    ).drop("_stratum", "_hash")


def quantile_strata(frame: DataFrame, name: str, count: int = 4) -> Column:
    """Return each value's stratum: 1 plus the number of exact quantiles strictly below it, so ties share a stratum."""
    cut_points = quantiles(frame, name, [step / count for step in range(1, count)])
    return when(
        is_finite(name),
        expr(sqltext.count_edges_below(sqltext.quote(name), cut_points, offset=1)),
    )


def random_split(
    frame: DataFrame,
    key: str,
    proportion: float = 0.75,
    *,
    seed: int,
    strata: str | Column | None = None,
) -> DataFrame:
    """Add ``part``: exactly ``floor(proportion * n)`` rows of each stratum are ``train``, the rest ``test``.

    ``strata`` is an expression or a column name; a numeric column given by name is binned into quartiles.
    """

    def get_part_sizes(totals: dict[Hashable, int]) -> dict[Hashable, list[int]]:
        return {
            group: [
                floor_proportion(n, proportion),
                n - floor_proportion(n, proportion),
            ]
            for group, n in totals.items()
        }

    assigned_df = assign_parts(
        frame,
        row_hash(seed, "split", key),
        get_part_sizes,
        PART,
        _stratum(frame, strata),
    )
    return assigned_df.withColumn(PART, when(col(PART) == 0, TRAIN).otherwise(TEST))


def validation_split(
    split: DataFrame,
    key: str,
    proportion: float = 0.75,
    *,
    seed: int,
    strata: str | Column | None = None,
) -> DataFrame:
    """Randomly split the training rows: ``proportion`` of them stay ``train`` and the rest become ``validation``."""
    stratum = _stratum(filter_parts(split, TRAIN), strata)
    is_train = col(PART) == TRAIN
    # Non-training rows go in the null stratum, which is not split.
    stratum_key = when(
        is_train,
        lit("") if stratum is None else to_json(struct(stratum.alias("stratum"))),
    )

    def get_part_sizes(totals: dict[Hashable, int]) -> dict[Hashable, list[int]]:
        retained_counts = {
            group: n if group is None else floor_proportion(n, proportion)
            for group, n in totals.items()
        }
        return {
            group: [retained_counts[group], n - retained_counts[group]]
            for group, n in totals.items()
        }

    assigned_df = assign_parts(
        split, row_hash(seed, "validation", key), get_part_sizes, "_held", stratum_key
    )
    return assigned_df.withColumn(
        PART, when(col("_held") == 1, VALIDATION).otherwise(col(PART))
    ).drop("_held")


def assign_folds(
    frame: DataFrame,
    key: str,
    n_folds: int = 10,
    *,
    seed: int,
    strata: str | Column | None = None,
) -> DataFrame:
    """Add a 1-based ``fold`` column. Fold sizes differ by at most one, both overall and within each stratum."""

    def get_fold_sizes(totals: dict[Hashable, int]) -> dict[Hashable, list[int]]:
        # Distribute each stratum's remainder round-robin, continuing from where the previous stratum stopped.
        offsets = dict(zip(totals, accumulate(totals.values(), initial=0)))
        return {
            group: [
                n // n_folds + ((fold - offsets[group]) % n_folds < n % n_folds)
                for fold in range(n_folds)
            ]
            for group, n in totals.items()
        }

    assigned_df = assign_parts(
        frame,
        row_hash(seed, "fold", key),
        get_fold_sizes,
        "fold",
        _stratum(frame, strata),
    )
    return assigned_df.withColumn("fold", col("fold") + 1)


def sample_rows(frame: DataFrame, key: str, size: int, *, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer."""
    sample_hash = row_hash(seed, "sample", key)
    if size <= _MOST_HASHES_LISTED:
        return frame.orderBy(sample_hash, column(key)).limit(size)
    assigned_df = assign_parts(
        frame,
        sample_hash,
        lambda totals: {0: [min(n, size), max(n - size, 0)] for n in totals.values()},
        "_out",
    )
    return assigned_df.filter(col("_out") == 0).drop("_out")


def last_training_day(
    frame: DataFrame, date_col: str, test_days: int
) -> datetime.date | None:
    """Return the table's latest date minus ``test_days`` calendar days, or None if the table is empty."""
    return frame.agg(date_sub(F.max(column(date_col)), test_days)).first()[0]


def time_split(frame: DataFrame, date_col: str, test_days: int) -> DataFrame:
    """Add ``part``: the last ``test_days`` calendar days are ``test``. Rows with the same date share a part."""
    cutoff_date = last_training_day(frame, date_col, test_days)
    return frame.withColumn(
        PART,
        when(column(date_col).cast("date") > lit(cutoff_date), TEST).otherwise(TRAIN),
    )


def ordered_split(
    frame: DataFrame,
    order: Sequence[str],
    proportion: float = 0.75,
    position: str | None = None,
) -> DataFrame:
    """Add ``part``: the first ``floor(proportion * n)`` rows sorted by ``order`` are ``train``, the rest ``test``.

    ``position`` optionally names an additional column for the 1-based row number in that order.
    """
    ratio = Fraction(str(proportion))
    is_train = expr(f"_at * {ratio.denominator}BD <= _at_total * {ratio.numerator}BD")
    numbered_df = with_running_totals(frame, order, {"_at": lit(1)})
    split_df = numbered_df.withColumn(PART, when(is_train, TRAIN).otherwise(TEST)).drop(
        "_at_total"
    )
    return (
        split_df.withColumnRenamed("_at", position)
        if position
        else split_df.drop("_at")
    )


def filter_parts(split: DataFrame, *parts: str) -> DataFrame:
    """Filter a split table to the given parts, keeping all columns."""
    return split.filter(col(PART).isin(*parts))


def _stratum(frame: DataFrame, strata: str | Column | None) -> Column | None:
    if not isinstance(strata, str):
        return strata
    return (
        quantile_strata(frame, strata)
        if get_type_kind(frame.schema[strata].dataType) == NUMERIC
        else column(strata)
    )


def _count_by_prefix(
    hashed_df: DataFrame, prefix_sql: str, shift: int
) -> dict[tuple[Hashable, int], list[tuple[int, int]]]:
    """Map each (stratum, known hash prefix) pair to its longer prefixes and their row counts, sorted by prefix."""
    prefixes_df = hashed_df.selectExpr(
        "_stratum", f"{prefix_sql} AS known", f"shiftright(_hash, {shift}) AS prefix"
    )
    counts = defaultdict(list)
    for row in collect_summary(
        prefixes_df.groupBy("_stratum", "known", "prefix").count(),
        "hash ranges; use fewer strata",
    ):
        counts[row[0], row[1]].append((row[2], row[3]))
    return {key: sorted(prefix_counts) for key, prefix_counts in counts.items()}


def _refine_boundaries(
    bounds: list[_PartBoundary],
    counts: dict[tuple[Hashable, int], list[tuple[int, int]]],
) -> tuple[list[_PartBoundary], int]:
    """Narrow each boundary to the longer hash prefix that contains it, and count the rows under those prefixes."""
    refined_bounds, n_candidates = [], 0
    for bound in bounds:
        prefix_counts = counts[bound.stratum, bound.prefix]
        cumulative_counts = list(accumulate(count for _, count in prefix_counts))
        index = bisect_left(cumulative_counts, bound.rank)
        prefix, count = prefix_counts[index]
        refined_bounds.append(
            _PartBoundary(
                bound.stratum, prefix, bound.rank - (cumulative_counts[index] - count)
            )
        )
        n_candidates += count
    return refined_bounds, n_candidates
