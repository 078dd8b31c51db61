"""Balance the classes of a training set by random resampling, synthetic oversampling or neighbor-based undersampling."""

from __future__ import annotations

import math
import statistics
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    forall,
    get,
    greatest,
    least,
    lit,
    max_by,
    stddev_samp,
    struct,
    zip_with,
)

from modelframe.functions import sqltext
from modelframe.functions.randomness import normal, random_index, row_hash, uniform
from modelframe.functions.scalar import column
from modelframe.operators.joins import SizedTable, lookup
from modelframe.operators.neighbors import nearest_neighbors
from modelframe.operators.ordering import with_random_positions, with_row_numbers
from modelframe.operators.projection_index import ProjectionIndex
from modelframe.operators.splits import assign_parts
from modelframe.operators.wrangle import drop_incomplete_rows, to_long
from modelframe.runtime import collect_summary, materialize, union_all

EVEN = "even"
BORDERLINE = "borderline"
ADAPTIVE = "adaptive"

_MAX_CLASSES = 1000
_MAX_LEVELS = 200


def with_downsample_counts(
    frame: DataFrame, key: str, label: str | Column, output_col: str, *, seed: int
) -> DataFrame:
    """Add a 0/1 column marking the rows kept by downsampling each class to the smallest. Unlabeled rows are kept."""

    def get_part_sizes(class_counts: dict[Any, int]) -> dict[Any, list[int]]:
        min_count = min(
            (count for level, count in class_counts.items() if level is not None),
            default=0,
        )
        return {
            level: [0, count] if level is None else [count - min_count, min_count]
            for level, count in class_counts.items()
        }

    assigned_df = assign_parts(
        frame,
        row_hash(seed, "downsample", key),
        get_part_sizes,
        output_col,
        column(label),
    )
    return assigned_df.withColumn(output_col, col(output_col).cast("long"))


def with_upsample_counts(
    frame: DataFrame, key: str, label: str | Column, output_col: str, *, seed: int
) -> DataFrame:
    """Add the number of times each row occurs after randomly upsampling every class to the size of the largest."""
    labeled_df = frame.select(column(key), column(label).alias("_class")).filter(
        "_class IS NOT NULL"
    )
    class_counts = dict(
        collect_summary(labeled_df.groupBy("_class").count(), "classes", _MAX_CLASSES)
    )
    deficits = {
        level: max(class_counts.values()) - size
        for level, size in class_counts.items()
        if size < max(class_counts.values())
    }
    if not deficits:
        return frame.withColumn(output_col, lit(1).cast("long"))
    minority_df = with_random_positions(
        labeled_df.filter(col("_class").isin(*deficits)),
        [key],
        seed,
        "_place",
        ["_class"],
    )
    position = random_index(
        _lookup_by_class("_class", class_counts),
        seed,
        "upsample",
        "_class",
        "synthetic_no",
    )
    repeats_df = (
        _generate_synthetic_ids(frame.sparkSession, deficits, "_class")
        .groupBy("_class", position.alias("_place"))
        .agg(F.count("*").alias("_repeats"))
        .join(minority_df, ["_class", "_place"])
        .select(column(key), "_repeats")
    )
    return (
        frame.join(repeats_df, key, "left")
        .withColumn(output_col, coalesce("_repeats", lit(0)) + 1)
        .drop("_repeats")
    )


def repeat_rows(frame: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    return frame.withColumn(
        count_col, explode(array_repeat(lit(0), col(count_col).cast("int")))
    ).drop(count_col)


class LabeledPoints:
    """The complete rows of a DataFrame as labeled points, for nearest-neighbor resampling methods.

    Distance is Euclidean on the unscaled ``numbers`` columns. Each of the ``categories`` in which two rows differ adds
    the squared median of the smallest class's numeric standard deviations to the squared distance (SMOTE-NC, Chawla
    et al. 2002). ``key`` is a unique integer column.
    """

    def __init__(
        self,
        frame: DataFrame,
        key: str,
        label: str,
        numbers: Sequence[str],
        categories: Sequence[str] = (),
        neighbors: int = 5,
    ) -> None:
        self.key = key
        self.label = label
        self.neighbors = neighbors
        self.numbers = list(numbers)
        self.categories = list(categories)
        self.rows = drop_incomplete_rows(frame, [label, *numbers, *categories])
        stddevs = array(
            *[coalesce(stddev_samp(column(name)), lit(0.0)) for name in numbers]
        )
        summary_df = self.rows.groupBy(column(label)).agg(F.count("*"), stddevs)
        class_stats = sorted(collect_summary(summary_df, "classes", _MAX_CLASSES))
        self._labels = {code: row[0] for code, row in enumerate(class_stats)}
        self._sizes = {code: row[1] for code, row in enumerate(class_stats)}
        self._largest = max(self._sizes.values(), default=0)
        # Round for reproducibility: the last digits depend on the order of summation.
        self._deviations = {
            code: [float(f"{sd:.10g}") for sd in row[2]]
            for code, row in enumerate(class_stats)
        }

    def interpolate(self, method: str = EVEN, *, seed: int) -> DataFrame:
        """Generate synthetic rows that oversample each class to the size of the largest.

        Each row is interpolated between a base row and a neighbor of the same class. ``even`` (SMOTE) uses all rows
        as the base equally often. ``borderline`` (Borderline-SMOTE) uses only rows with at least half, but not all,
        of their neighbors in other classes, and ``adaptive`` (ADASYN) weights rows by the number of such neighbors.
        Categorical columns take the mode of the base row's neighbors.
        """
        bases = self._bases
        if method != EVEN:
            n_other_class = col("rivals")
            weights = {
                BORDERLINE: (2 * n_other_class >= self.neighbors)
                & (n_other_class < self.neighbors),
                ADAPTIVE: n_other_class,
            }
            bases = repeat_rows(
                bases.join(self._rivals, "id").withColumn("tickets", weights[method]),
                "tickets",
            )
        bases = SizedTable.of(
            with_random_positions(bases, ["id"], seed, "place", ["group"])
        )
        base_counts = (
            self._sizes
            if method == EVEN
            else dict(bases.frame.groupBy("group").count().collect())
        )
        deficits = {
            code: self._largest - self._sizes[code]
            for code in base_counts
            if self._sizes[code] > 1
        }
        synthetic_ids_df = _generate_synthetic_ids(
            self.rows.sparkSession, deficits, "group"
        )
        assigned_df = synthetic_ids_df.withColumn(
            "place", (col("synthetic_no") - 1) % _lookup_by_class("group", base_counts)
        )
        neighbor_index = random_index(
            F.size("neighbors"), seed, f"{method}/neighbor", "group", "synthetic_no"
        ).cast("int")
        sampled_df = lookup(assigned_df, bases, ["group", "place"]).withColumns(
            {
                "other": get("neighbors", neighbor_index),
                "gap": uniform(seed, f"{method}/gap", "group", "synthetic_no"),
            }
        )
        interpolation_exprs = [
            f"point[{i}] + gap * (other.carried[{i}] - point[{i}]) AS {sqltext.quote(name)}"
            for i, name in enumerate(self.numbers)
        ]
        return sampled_df.select(
            self._label(),
            "synthetic_no",
            col("id").alias("base_id"),
            col("other.id").alias("neighbor_id"),
            "gap",
            *map(expr, interpolation_exprs),
            *map(self._commonest_nearby, self.categories),
        )

    def jitter(self, *, seed: int) -> DataFrame:
        """Return a balanced bootstrap sample with Gaussian kernel noise added (ROSE, Menardi and Torelli 2014)."""
        n_features = len(self.numbers)
        synthetic_ids_df = _generate_synthetic_ids(
            self.rows.sparkSession, dict.fromkeys(self._sizes, self._largest), "group"
        )
        position = random_index(
            _lookup_by_class("group", self._sizes),
            seed,
            "jitter/base",
            "group",
            "synthetic_no",
        )
        bases_df = with_random_positions(
            self._points.drop("carried"), ["id"], seed, "place", ["group"]
        )
        smoothing = {
            code: (4 / ((n_features + 2) * size)) ** (1 / (n_features + 4))
            for code, size in self._sizes.items()
        }

        def add_noise(i: int) -> Column:
            bandwidth = _lookup_by_class(
                "group",
                {
                    code: factor * self._deviations[code][i]
                    for code, factor in smoothing.items()
                },
            )
            return col("point")[i] + bandwidth * normal(
                seed, f"jitter/{i}", "group", "synthetic_no"
            )

        return lookup(
            synthetic_ids_df.withColumn("place", position), bases_df, ["group", "place"]
        ).select(
            self._label(),
            "synthetic_no",
            col("id").alias("base_id"),
            *[add_noise(i).alias(name) for i, name in enumerate(self.numbers)],
        )

    def mutual_rivals(self) -> DataFrame:
        """Find Tomek links: pairs of mutual nearest neighbors in different classes (Tomek 1976).

        Returns each row's ``nearest_id`` and whether the two are ``linked``. ``kept`` is false for a linked row whose
        class is at least as large as its neighbor's.
        """
        nearest_df = self._nearest_of_any_class(self._points, 1).select(
            "id",
            "group",
            get("neighbors", 0)["id"].alias("nearest_id"),
            get("neighbors", 0)["carried"][0].cast("int").alias("nearest_group"),
        )
        pair_window = Window.partitionBy(
            least("id", "nearest_id"), greatest("id", "nearest_id")
        )
        is_tomek_link = (F.count("*").over(pair_window) == 2) & (
            col("group") != col("nearest_group")
        )
        is_majority = _lookup_by_class("group", self._sizes) >= _lookup_by_class(
            "nearest_group", self._sizes
        )
        return nearest_df.withColumn("linked", is_tomek_link).select(
            col("id").alias(self.key),
            "nearest_id",
            "linked",
            (~(col("linked") & is_majority)).alias("kept"),
        )

    def near_misses(self) -> DataFrame:
        """Return each row's ``mean_distance`` to its nearest neighbors in other classes, and a NearMiss ``kept`` flag.

        Each class is undersampled to the size of the smallest, keeping the rows with the lowest mean distance.
        """
        other_groups = array_remove(
            lit(list(self._sizes)).cast("array<int>"), col("group")
        )
        candidates_df = self._points.select(
            explode(other_groups).alias("group"), "id", "point"
        )
        mean_distance = expr(
            "try_divide(aggregate(neighbors.distance, 0D, (sum, each) -> sum + each), size(neighbors))"
        )
        neighbors_df = nearest_neighbors(self._points, candidates_df, self.neighbors)
        distances_df = materialize(
            neighbors_df.select("group", "id", mean_distance.alias("mean_distance"))
        )
        ranked_df = with_row_numbers(
            distances_df, [F.round("mean_distance", 9), "id"], "place", ["group"]
        )
        is_kept = col("place") <= min(self._sizes.values(), default=0)
        return ranked_df.select(
            col("id").alias(self.key),
            self._label(),
            "mean_distance",
            is_kept.alias("kept"),
        )

    @cached_property
    def _levels(self) -> dict[str, list[str]]:
        levels_df = to_long(
            self.rows, [], self.categories, "name", "level", "string"
        ).distinct()
        level_rows = (
            collect_summary(levels_df, "category levels", _MAX_LEVELS)
            if self.categories
            else []
        )
        return {
            name: sorted(row["level"] for row in level_rows if row["name"] == name)
            for name in self.categories
        }

    @cached_property
    def _points(self) -> DataFrame:
        """The encoded rows: class code (``group``), coordinates, and numeric values plus category codes (``carried``)."""
        numeric_exprs = [f"double({sqltext.quote(name)})" for name in self.numbers]
        string_exprs = {
            name: f"string({sqltext.quote(name)})" for name in self.categories
        }
        smallest_class = min(self._sizes, key=self._sizes.get, default=None)
        one_hot_scale = sqltext.literal(
            (statistics.median(self._deviations.get(smallest_class) or [1.0]) or 1.0)
            / math.sqrt(2)
        )
        one_hot_exprs = [
            f"IF({string_exprs[c]} = {sqltext.literal(level)}, {one_hot_scale}, 0D)"
            for c in string_exprs
            for level in self._levels[c]
        ]
        code_exprs = [
            sqltext.case(
                string_exprs[c],
                {level: f"{i}D" for i, level in enumerate(self._levels[c])},
            )
            for c in string_exprs
        ]
        class_codes = {level: str(code) for code, level in self._labels.items()}
        return self.rows.selectExpr(
            f"int({sqltext.case(sqltext.quote(self.label), class_codes)}) AS group",
            f"bigint({sqltext.quote(self.key)}) AS id",
            f"array({', '.join(numeric_exprs + one_hot_exprs)}) AS point",
            f"array({', '.join(numeric_exprs + code_exprs)}) AS carried",
        )

    @cached_property
    def _minority(self) -> DataFrame:
        minority_codes = [
            code for code, size in self._sizes.items() if size < self._largest
        ]
        return self._points.filter(sqltext.is_in("group", minority_codes))

    @cached_property
    def _bases(self) -> DataFrame:
        return materialize(
            nearest_neighbors(
                self._minority, self._minority, self.neighbors, exclude_self=True
            )
        )

    @cached_property
    def _rivals(self) -> DataFrame:
        """The number of each minority row's nearest neighbors that belong to other classes."""
        neighbors_df = self._nearest_of_any_class(self._minority, self.neighbors)
        other_class_neighbors = F.filter(
            "neighbors", lambda neighbor: neighbor["carried"][0] != col("group")
        )
        return materialize(
            neighbors_df.select("id", F.size(other_class_neighbors).alias("rivals"))
        )

    def _nearest_of_any_class(self, points_df: DataFrame, k: int) -> DataFrame:
        candidates_df = self._points.selectExpr(
            "0 AS group", "id", "point", "array(double(group)) AS carried"
        )
        neighbors_df = nearest_neighbors(
            points_df.withColumn("group", lit(0)), candidates_df, k, exclude_self=True
        )
        return neighbors_df.select("id", "neighbors").join(
            points_df.select("id", "group"), "id"
        )

    def _label(self) -> Column:
        return (
            _lookup_by_class("group", self._labels)
            .cast(self.rows.schema[self.label].dataType)
            .alias(self.label)
        )

    def _commonest_nearby(self, name: str) -> Column:
        """Return the mode of a categorical column among the neighbors, breaking ties by the nearest neighbor."""
        codes_sql = f"transform(neighbors, each -> int(each.carried[{len(self.numbers) + self.categories.index(name)}]))"
        votes_sql = f"transform({codes_sql}, (code, at) -> struct(size(array_remove({codes_sql}, code)) AS against, at, code))"
        mode = _lookup_by_class(
            f"array_min({votes_sql}).code", dict(enumerate(self._levels[name]))
        )
        return mode.cast(self.rows.schema[name].dataType).alias(name)


class LabeledVectors:
    """The labeled rows that have a finite vector of the most common length, for balancing high-dimensional data.

    If lengths are equally common, the longest is used. Neighbor search uses a ``ProjectionIndex`` and is approximate,
    so a few neighbors may be missed.
    """

    def __init__(
        self,
        frame: DataFrame,
        key: str,
        label: str,
        vector: str,
        index: ProjectionIndex,
    ) -> None:
        self.index = index
        length = array_size(column(vector)).alias("length")
        length_counts_df = frame.groupBy(length).count().filter("length > 0")
        (modal_length,) = length_counts_df.agg(
            max_by("length", struct("count", "length"))
        ).first()
        is_finite = forall(column(vector), lambda value: F.abs(value) < math.inf)
        valid_df = frame.filter(
            column(label).isNotNull() & (length == modal_length) & is_finite
        )
        selected_cols = (
            column(key).cast("long"),
            column(label),
            column(vector).cast("array<double>"),
        )
        self.rows = materialize(
            valid_df.select(*selected_cols).toDF("id", "label", "point")
        )
        self._sizes = dict(
            sorted(
                collect_summary(
                    self.rows.groupBy("label").count(), "classes", _MAX_CLASSES
                )
            )
        )

    def oversampled(self, neighbors: int = 5) -> DataFrame:
        """Oversample each class of two or more rows to the size of the largest, using SMOTE.

        Returns the original rows, with ``copy_no`` 0, and the synthetic rows. A synthetic ``point`` is interpolated
        at fraction ``gap`` from ``base_id`` to ``neighbor_id``, which is sampled from the base row's nearest neighbors
        in the same class. The rows of a class are used as the base equally often, to within one.
        """
        max_count = max(self._sizes.values(), default=0)
        seed = self.index.seed
        deficits = {
            label: max_count - size
            for label, size in self._sizes.items()
            if 1 < size < max_count
        }
        null_exprs = "bigint(NULL) AS neighbor_id", "double(NULL) AS gap"
        original_df = self.rows.selectExpr(
            "id AS base_id", "0L AS copy_no", "label", *null_exprs, "point"
        )
        if not deficits:
            return original_df
        class_codes = {label: code for code, label in enumerate(deficits)}
        points_df = self.rows.withColumn(
            "group", _lookup_by_class("label", class_codes)
        ).filter("group IS NOT NULL")
        neighbors_df = self.index.nearest(points_df, neighbors).table.select(
            "group", "id", col("neighbors.id").alias("near")
        )
        bases_df = with_random_positions(
            materialize(neighbors_df), ["id"], seed, "place", ["group"]
        )
        synthetic_ids_df = _generate_synthetic_ids(
            points_df.sparkSession,
            {class_codes[label]: count for label, count in deficits.items()},
            "group",
        )
        sample_index = col("synthetic_no") - 1
        class_size = _lookup_by_class(
            "group", {class_codes[label]: self._sizes[label] for label in deficits}
        )
        neighbor_index = random_index(
            F.size("near"), seed, "vectors/neighbor", "group", "synthetic_no"
        ).cast("int")
        sampled_df = lookup(
            synthetic_ids_df.withColumn("place", sample_index % class_size),
            bases_df,
            ["group", "place"],
        ).select(
            col("id").alias("base_id"),
            expr("(synthetic_no - 1) div place_total + 1 AS copy_no"),
            get("near", neighbor_index).alias("neighbor_id"),
            uniform(seed, "vectors/gap", "group", "synthetic_no").alias("gap"),
        )
        vectors = SizedTable.of(points_df.drop("group"))
        base_vectors = vectors.narrowed(
            lambda df: df.withColumnRenamed("id", "base_id")
        )
        neighbor_vectors = vectors.narrowed(
            lambda df: df.selectExpr("id AS neighbor_id", "point AS toward")
        )
        endpoints_df = lookup(
            lookup(sampled_df, base_vectors, ["base_id"]),
            neighbor_vectors,
            ["neighbor_id"],
        )
        interpolated = zip_with(
            "point", "toward", lambda start, end: start + col("gap") * (end - start)
        )
        return original_df.unionByName(
            endpoints_df.withColumn("point", interpolated).drop("toward")
        )

    def with_mutual_rivals(self, oversampled_df: DataFrame) -> DataFrame:
        """Add ``nearest_id``, ``nearest_copy_no``, ``distance`` and ``kept`` to the output of ``oversampled``.

        ``kept`` is false for both rows of a Tomek link, a pair of mutual nearest neighbors in different classes
        (Batista et al. 2004).
        """
        oversampled_df = materialize(
            oversampled_df.withColumn("id", struct("base_id", "copy_no"))
        )
        neighbors_df = self.index.nearest(
            oversampled_df.withColumn("group", lit(0)), 1
        ).table
        nearest_df = neighbors_df.select("id", get("neighbors", 0).alias("nearest"))
        pair_window = Window.partitionBy(
            least("id", "nearest.id"), greatest("id", "nearest.id")
        )
        output_cols = {
            "nearest_id": col("nearest.id.base_id"),
            "nearest_copy_no": col("nearest.id.copy_no"),
            "distance": col("nearest.distance"),
            "kept": F.min("label").over(pair_window)
            == F.max("label").over(pair_window),
        }
        return (
            oversampled_df.join(nearest_df, "id")
            .withColumns(output_cols)
            .drop("id", "nearest")
        )


def _lookup_by_class(class_expr: str, values: Mapping[Any, Any]) -> Column:
    """Build a CASE expression that maps each row's class to its constant in ``values``."""
    literals = {key: sqltext.literal(value) for key, value in values.items()}
    return expr(sqltext.case(class_expr, literals) if literals else "int(NULL)")


def _generate_synthetic_ids(
    spark: SparkSession, counts: Mapping[Any, int], class_col: str
) -> DataFrame:
    """Generate the number of rows given in ``counts`` for each class, with ``synthetic_no`` starting at 1."""
    return union_all(
        spark.range(1, count + 1).select(
            lit(level).alias(class_col), col("id").alias("synthetic_no")
        )
        for level, count in (counts or {0: 0}).items()
    )
