"""Resamples, represented as one table plus the conditions that select each split's analysis and assessment rows.

Splits are never materialized separately. For fitting, the split number becomes an extra grouping key, so that all
splits share every scan.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from modelframe.functions import sqltext
from modelframe.functions.randomness import random_index
from modelframe.functions.scalar import column
from modelframe.operators.joins import SizedTable
from modelframe.operators.ordering import with_random_positions
from modelframe.operators.splits import PART, TRAIN, VALIDATION, assign_folds
from modelframe.runtime import materialize

SPLIT, COPIES = "_split", "_copies_by_split"
ANALYSIS, ASSESSMENT = "analysis", "assessment"

_EPOCH = datetime.date(1970, 1, 1)
_DAYS_PER_PERIOD = {"day": 1, "week": 7}
_MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}


@dataclass(frozen=True)
class Split:
    """SQL expressions that select the training and evaluation rows. Each is a predicate or a per-row repeat count."""

    analysis: str
    assessment: str = "FALSE"


@dataclass(frozen=True, eq=False)
class Resamples:
    """A table and its splits. Splits are numbered from 1 in results."""

    frame: DataFrame
    splits: Sequence[Split]

    def __len__(self) -> int:
        return len(self.splits)

    def analysis(self, split_number: int) -> DataFrame:
        """Return the training rows of the given split."""
        return self._stacked([self.splits[split_number - 1].analysis]).drop(SPLIT)

    def assessment(self, split_number: int) -> DataFrame:
        """Return the holdout rows of the given split."""
        return self._stacked([self.splits[split_number - 1].assessment]).drop(SPLIT)

    def all_analysis(self) -> DataFrame:
        """Return every split's analysis rows in one scan, with the 0-based split index in ``SPLIT``."""
        return self._stacked([split.analysis for split in self.splits])

    def all_assessment(self) -> DataFrame:
        """Return every split's assessment rows in one scan, with the 0-based split index in ``SPLIT``."""
        return self._stacked([split.assessment for split in self.splits])

    def shared_analysis(self) -> DataFrame:
        """Return each analysis row once, with its repeat count for each split in ``COPIES``."""
        return self._with_copies([split.analysis for split in self.splits])

    def _with_copies(self, membership_exprs: list[str]) -> DataFrame:
        copies_sql = ", ".join(
            f"coalesce(smallint({sql}), 0S)" for sql in membership_exprs
        )
        in_any_split = " OR ".join(f"boolean({sql})" for sql in membership_exprs)
        return self.frame.filter(in_any_split).selectExpr(
            "*", f"array({copies_sql}) AS {COPIES}"
        )

    def _stacked(self, membership_exprs: list[str]) -> DataFrame:
        if not membership_exprs:
            return self.frame.filter("FALSE").withColumn(SPLIT, lit(0))
        if (
            len(membership_exprs) == 1
            and self.frame.selectExpr(*membership_exprs).dtypes[0][1] == "boolean"
        ):
            return self.frame.filter(membership_exprs[0]).withColumn(SPLIT, lit(0))
        return explode_copies(self._with_copies(membership_exprs))


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row by its per-split counts in ``COPIES``, replacing that column with a leading ``SPLIT`` column."""
    other_cols = [sqltext.quote(name) for name in df.columns if name != COPIES]
    per_split_df = df.selectExpr(
        f"posexplode_outer({COPIES}) AS (_position, _times)", *other_cols
    )
    return per_split_df.selectExpr(
        f"explode(array_repeat(_position, int(_times))) AS {SPLIT}", *other_cols
    )


def cross_validation(
    df: DataFrame,
    key_col: str,
    n_folds: int = 10,
    *,
    seed: int,
    strata: str | Column | None = None,
) -> Resamples:
    """Assign rows to folds, stored in the ``fold`` column, and hold out each fold once."""
    folds_df = assign_folds(df, key_col, n_folds, seed=seed, strata=strata)
    return Resamples(
        folds_df,
        [Split(f"fold != {fold}", f"fold = {fold}") for fold in range(1, n_folds + 1)],
    )


def validation_set(split_df: DataFrame) -> Resamples:
    """Create a single resample that fits on the ``train`` rows and holds out the ``validation`` rows."""
    return Resamples(
        split_df, [Split(f"{PART} = '{TRAIN}'", f"{PART} = '{VALIDATION}'")]
    )


def with_bootstrap_draws(
    df: DataFrame, key_col: str, n_resamples: int, *, seed: int
) -> DataFrame:
    """Add ``draws``: for each resample, how often the row was sampled in exactly n draws with replacement."""
    numbered = SizedTable.of(
        with_random_positions(df, [key_col], seed, "_row").drop("_row_total")
    )
    draws_df = (
        df.sparkSession.range(numbered.n_rows)
        .withColumn("resample", explode(sequence(lit(0), lit(n_resamples - 1))))
        .groupBy(
            random_index(
                lit(max(numbered.n_rows, 1)), seed, "bootstrap", "resample", "id"
            ).alias("_row")
        )
        .agg(
            expr(
                f"array({', '.join(f'count_if(resample = {index})' for index in range(n_resamples))}) AS draws"
            )
        )
    )
    zero_counts = array_repeat(lit(0).cast("long"), n_resamples)
    return (
        numbered.frame.join(draws_df, "_row", "left")
        .withColumn("draws", coalesce("draws", zero_counts))
        .drop("_row")
    )


def bootstraps(
    df: DataFrame, key_col: str, n_resamples: int = 25, *, seed: int
) -> Resamples:
    """Create resamples that fit on n rows drawn with replacement and hold out the out-of-bag rows."""
    draws_df = materialize(with_bootstrap_draws(df, key_col, n_resamples, seed=seed))
    return Resamples(
        draws_df,
        [
            Split(f"draws[{index}]", f"draws[{index}] = 0")
            for index in range(n_resamples)
        ],
    )


@dataclass(frozen=True)
class SlidingWindows:
    """Rolling-origin windows over whole calendar periods, counted from 1970-01-01 and including empty periods.

    The window anchored at period p fits on periods ``p - lookback`` to ``p`` and holds out the next ``horizon``.
    Only complete windows are generated, with anchors ``step`` periods apart.
    """

    date: str
    period: str
    lookback: int
    horizon: int = 1
    step: int = 1

    def __post_init__(self) -> None:
        if self.period not in _DAYS_PER_PERIOD | _MONTHS_PER_PERIOD:
            raise ValueError(f"Unknown period {self.period!r}.")

    def resamples(self, df: DataFrame, history: DataFrame | None = None) -> Resamples:
        """Create one split of ``df`` per window, using the date range of ``history`` (``df`` by default)."""
        date_sql = f"date({sqltext.quote(self.date)})"

        def build_date_filter(first_period: int, last_period: int) -> str:
            start, end = (
                sqltext.literal(self._first_day(period))
                for period in (first_period, last_period + 1)
            )
            return f"({date_sql} >= {start} AND {date_sql} < {end})"

        anchors = self._anchors(df if history is None else history)
        windows = [
            Split(
                build_date_filter(p - self.lookback, p),
                build_date_filter(p + 1, p + self.horizon),
            )
            for p in anchors
        ]
        return Resamples(df, windows)

    def summary(self, df: DataFrame) -> DataFrame:
        """Return the row count and date range of both parts of every window. Rows are pre-aggregated by period."""
        anchors = self._anchors(df)
        date_col = column(self.date).cast("date")
        periods = df.groupBy(
            expr(f"{self._period_sql()} - {anchors.start} AS period")
        ).agg(
            count("*").alias("n_rows"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )
        anchor_ranges_sql = f"""stack(2,
            '{ANALYSIS}', period, period + {self.lookback},
            '{ASSESSMENT}', period - {self.horizon}, period - 1) AS (part, first_anchor, last_anchor)"""
        memberships = (
            periods.selectExpr("*", anchor_ranges_sql)
            .withColumn(
                "first_window",
                greatest(ceil(col("first_anchor") / self.step) + 1, lit(1)),
            )
            .withColumn(
                "last_window",
                least(floor(col("last_anchor") / self.step) + 1, lit(len(anchors))),
            )
            .filter("first_window <= last_window")
            .withColumn("window_no", explode(sequence("first_window", "last_window")))
        )
        empty_parts = df.sparkSession.range(1, len(anchors) + 1).selectExpr(
            "id AS window_no",
            f"explode(array('{ANALYSIS}', '{ASSESSMENT}')) AS part",
            "0 AS n_rows",
        )
        agg_exprs = [
            "sum(n_rows) AS n_rows",
            "min(first_date) AS first_date",
            "max(last_date) AS last_date",
        ]
        return (
            memberships.unionByName(empty_parts, allowMissingColumns=True)
            .groupBy(col("window_no").cast("int").alias("window_no"), "part")
            .agg(*map(expr, agg_exprs))
        )

    def _anchors(self, history: DataFrame) -> range:
        first, last = history.selectExpr(
            f"min({self._period_sql()})", f"max({self._period_sql()})"
        ).first()
        return (
            range(0)
            if first is None
            else range(first + self.lookback, last - self.horizon + 1, self.step)
        )

    def _period_sql(self) -> str:
        date_sql = f"date({sqltext.quote(self.date)})"
        if self.period in _DAYS_PER_PERIOD:
            return f"floor(unix_date({date_sql}) / {_DAYS_PER_PERIOD[self.period]})"
        return f"floor(((year({date_sql}) - 1970) * 12 + month({date_sql}) - 1) / {_MONTHS_PER_PERIOD[self.period]})"

    def _first_day(self, period: int) -> datetime.date:
        if self.period in _DAYS_PER_PERIOD:
            return _EPOCH + datetime.timedelta(
                days=period * _DAYS_PER_PERIOD[self.period]
            )
        years, month = divmod(period * _MONTHS_PER_PERIOD[self.period], 12)
        return datetime.date(_EPOCH.year + years, month + 1, 1)
