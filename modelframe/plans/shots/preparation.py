"""Sample, split and encode shots. The source feed contains duplicates, but each shot is counted only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from modelframe.operators.balance import (
    repeat_rows,
    with_downsample_counts,
    with_upsample_counts,
)
from modelframe.operators.effects import pooled_log_odds
from modelframe.operators.screening import screen_indicators
from modelframe.operators.splits import (
    PART,
    TEST,
    TRAIN,
    VALIDATION,
    random_split,
    filter_parts,
    sample_rows,
    validation_split,
)
from modelframe.operators.wrangle import (
    drop_incomplete_rows,
    level_dictionary,
    build_safe_column_names,
    to_long,
    nullify_non_finite,
)
from modelframe.plans.outputs import publish_outputs
from modelframe.runtime import materialize_parquet
from modelframe.sources.tables import read_table
from modelframe.steps import Derive, EncodeEffects, MarkNovel, MarkUnknown, PoolRare
from modelframe.steps.categories import hash_bucket_sql
from modelframe.workflow import Preprocessor

KEY, OUTCOME, EVENT = "shot_id", "on_goal", "yes"
PLAYER_COLUMNS = ("shooter", "goaltender")
SITUATION_COLUMNS = ("shooter_type", "strength")
COORDINATE_COLUMNS = ("coord_x", "coord_y")
PREDICTORS = (*PLAYER_COLUMNS, *SITUATION_COLUMNS, *COORDINATE_COLUMNS)

# Rink geometry in feet from the center: the attacked goal is at (89, 0) and the far blue line at x = -25.5.
GEOMETRY_STEP = Derive(
    {
        "angle": "degrees(atan2(abs(coord_y), 89 - coord_x))",
        "defensive_zone": "int(coord_x <= -25.5)",
        "behind_goal_line": "int(coord_x >= 89)",
    }
)
POOL_SHOOTERS_STEP = PoolRare("shooter", threshold=0.001)

HASH_BUCKETS = 64


def read_distinct_shots(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read the shot ID and the given columns, dropping duplicate rows."""
    return read_table(spark, data_dir, "shots").select(KEY, *columns).distinct()


def is_reviewed() -> Column:
    """Return a predicate matching labeled shots, which can be used for training."""
    return col(OUTCOME).isin(EVENT, "no")


def load_complete_shots(
    spark: SparkSession, data_dir: str, predictors: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Load labeled shots with no missing predictors and materialize them for reuse."""
    shots_df = read_distinct_shots(spark, data_dir, [*predictors, OUTCOME])
    return materialize_parquet(
        drop_incomplete_rows(shots_df.filter(is_reviewed()), predictors)
    )


def split_train_validation_test(shots_df: DataFrame) -> DataFrame:
    """Hold out 25% of the shots as ``test`` and 20% of the remainder as ``validation``."""
    return validation_split(
        random_split(shots_df, KEY, 0.75, seed=23), KEY, 0.8, seed=234
    )


def three_way_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each complete shot to a split. Writes ``train``, ``validation`` and ``test`` with all input columns."""
    complete_df = drop_incomplete_rows(
        read_table(spark, data_dir, "shots").filter(is_reviewed()), PREDICTORS
    )
    assignments_df = split_train_validation_test(
        materialize_parquet(complete_df.select(KEY).distinct())
    )

    def build_outputs() -> dict[str, DataFrame]:
        shots_df = materialize_parquet(complete_df.distinct().join(assignments_df, KEY))
        return {
            part: filter_parts(shots_df, part).drop(PART)
            for part in (TRAIN, VALIDATION, TEST)
        }

    return publish_outputs(assignments_df, output_dir, build_outputs)


def random_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 100
) -> DataFrame:
    """Return a random sample of exactly ``size`` shots for exploration."""
    shots_df = read_distinct_shots(
        spark, data_dir, ["shooter_type", *COORDINATE_COLUMNS, OUTCOME]
    )
    return sample_rows(shots_df, KEY, size, seed=seed)


def class_rebalance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 9
) -> DataFrame:
    """Return each shot's row count after downsampling and after upsampling. Both are 1 for unlabeled shots.

    Writes the balanced training tables ``downsampled`` and ``upsampled``. The equivalent workflow steps are
    ``Downsample`` and ``Upsample``, which are skipped at scoring time.
    """
    shots_df = materialize_parquet(read_distinct_shots(spark, data_dir, [OUTCOME]))
    label = when(is_reviewed(), col(OUTCOME))
    counts_df = with_downsample_counts(shots_df, KEY, label, "n_down", seed=seed)
    counts_df = with_upsample_counts(counts_df, KEY, label, "n_up", seed=seed)

    def build_outputs() -> dict[str, DataFrame]:
        labeled_df = (
            read_table(spark, data_dir, "shots")
            .filter(is_reviewed())
            .distinct()
            .join(counts_df.drop(OUTCOME), KEY)
        )
        return {
            "downsampled": repeat_rows(labeled_df.drop("n_up"), "n_down"),
            "upsampled": repeat_rows(labeled_df.drop("n_down"), "n_up"),
        }

    return publish_outputs(counts_df, output_dir, build_outputs)


def level_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of categorical levels with counts, shares and integer codes for three orderings."""
    categorical_columns = [*PLAYER_COLUMNS, *SITUATION_COLUMNS, OUTCOME]
    shots_df = materialize_parquet(
        read_distinct_shots(spark, data_dir, [*categorical_columns, "coord_x"])
    )
    levels_df = level_dictionary(
        shots_df,
        categorical_columns,
        seen_by=KEY,
        median_of="coord_x",
        first={OUTCOME: EVENT},
    )
    return levels_df.withColumnRenamed("n_rows", "n_shots")


def indicator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a readable, unique and storage-safe indicator column name for each categorical level."""
    return build_safe_column_names(
        read_table(spark, data_dir, "shots"), [*PLAYER_COLUMNS, *SITUATION_COLUMNS]
    )


def rare_shooter_pooling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace shooters who account for under 0.1% of labeled shots with ``other``. Writes ``kept_shooters``."""
    shots_df = materialize_parquet(
        read_distinct_shots(spark, data_dir, ["shooter", OUTCOME])
    )
    fitted = Preprocessor(predictors=["shooter"], steps=[POOL_SHOOTERS_STEP]).fit(
        shots_df.filter(is_reviewed())
    )
    frequent_shooters = [entry.level for entry in fitted.steps[0].learned]
    flagged_df = shots_df.withColumn(
        "pooled", col("shooter").isNotNull() & ~col("shooter").isin(frequent_shooters)
    )
    pooled_df = fitted.transform(flagged_df).select(
        KEY, col("shooter").alias("shooter_level"), "pooled"
    )
    return publish_outputs(
        pooled_df, output_dir, lambda: {"kept_shooters": fitted.learned(spark)}
    )


def unknown_novel_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shot's players, mapping nulls to ``unknown`` and players with no labeled shots to ``new``."""
    shots_df = read_table(spark, data_dir, "shots")
    fitted = Preprocessor(
        predictors=PLAYER_COLUMNS, steps=[MarkNovel(), MarkUnknown()]
    ).fit(shots_df.filter(is_reviewed()))
    return fitted.transform(read_distinct_shots(spark, data_dir, PLAYER_COLUMNS)).toDF(
        KEY, "shooter_level", "goaltender_level"
    )


def player_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each player's partially pooled on-goal log-odds. Writes all shots, effect-encoded, as ``encoded``."""
    shots_df = read_distinct_shots(spark, data_dir, [*PLAYER_COLUMNS, OUTCOME])
    players_df = to_long(
        shots_df, [OUTCOME], PLAYER_COLUMNS, "variable", "player", "string"
    ).filter("player IS NOT NULL")
    effects_df = pooled_log_odds(
        players_df, "player", when(is_reviewed(), col(OUTCOME) == EVENT), ["variable"]
    ).levels

    def build_outputs() -> dict[str, DataFrame]:
        encoder = Preprocessor(
            outcome=OUTCOME,
            event=EVENT,
            predictors=PLAYER_COLUMNS,
            steps=[EncodeEffects(PLAYER_COLUMNS)],
        )
        all_shots_df = materialize_parquet(
            read_table(spark, data_dir, "shots").distinct()
        )
        return {
            "encoded": encoder.fit(all_shots_df.filter(is_reviewed())).transform(
                all_shots_df
            )
        }

    columns = [
        "variable",
        "player",
        "n_rows AS n_shots",
        "n_events AS n_on_goal",
        "effect",
        "mu",
        "tau2",
    ]
    return publish_outputs(effects_df.selectExpr(*columns), output_dir, build_outputs)


def player_hashing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each shot's shooter and goaltender into 64 indicator buckets. Feature hashing needs no lookup table."""
    bucket_exprs = [
        f"{hash_bucket_sql(column, HASH_BUCKETS)} AS {column}_bucket"
        for column in PLAYER_COLUMNS
    ]
    return read_distinct_shots(spark, data_dir, PLAYER_COLUMNS).selectExpr(
        "*", *bucket_exprs
    )


def geometry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shot's angle to the goal and flag shots from the defensive zone or behind the goal line."""
    shots_df = nullify_non_finite(
        read_distinct_shots(spark, data_dir, COORDINATE_COLUMNS)
    )
    return (
        Preprocessor(predictors=COORDINATE_COLUMNS, steps=[GEOMETRY_STEP])
        .fit(shots_df)
        .transform(shots_df)
        .drop(*COORDINATE_COLUMNS)
    )


def indicator_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each coordinate and indicator, and flag redundant features."""
    return screen_indicators(
        load_complete_shots(spark, data_dir),
        COORDINATE_COLUMNS,
        [*PLAYER_COLUMNS, *SITUATION_COLUMNS],
        threshold=0.9,
    )
