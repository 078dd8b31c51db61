"""Features, train/test split and sliding windows for daily station ridership. All stations share one model."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from modelframe.operators import splits
from modelframe.operators.ordering import with_row_numbers
from modelframe.operators.resamples import Resamples, SlidingWindows
from modelframe.operators.splits import PART, TEST, TRAIN, filter_parts
from modelframe.operators.wrangle import drop_incomplete_rows
from modelframe.plans.outputs import publish_outputs
from modelframe.runtime import ensure_min_partitions, union_all
from modelframe.sources.tables import read_table
from modelframe.steps import DateParts, HolidayFlags, Indicators, PrincipalComponents
from modelframe.steps.dates import MONTHS, WEEKDAYS
from modelframe.workflow import Preprocessor

KEY = "record_id"
DATE = "ride_date"
OUTCOME = "ridership"
LAG_COLUMNS = tuple(f"lag_{number:02d}" for number in range(1, 11))
WEATHER_COLUMNS = ("temp_min", "temp_max", "humidity", "wind", "precip")
GAME_COLUMNS = ("team_a_home", "team_a_away", "team_b_home", "team_b_away")
MEASUREMENT_COLUMNS = (*LAG_COLUMNS, *WEATHER_COLUMNS, *GAME_COLUMNS)
PCA_COLUMNS = ("pc1", "pc2", "pc3", "pc4")

TEST_DAYS = 14
MONTHLY_WINDOWS = SlidingWindows(DATE, "month", lookback=14 * 12)
WEEKLY_WINDOWS = SlidingWindows(DATE, "week", lookback=15 * 52, horizon=2, step=2)

# The date is an ID column: it is required at scoring time, but the model only uses features derived from it.
CALENDAR_PREPROCESSOR = Preprocessor(
    outcome=OUTCOME,
    predictors=MEASUREMENT_COLUMNS,
    ids=[DATE],
    steps=[
        DateParts(DATE),
        HolidayFlags(DATE),
        Indicators(levels={"dow": WEEKDAYS, "month": MONTHS}),
    ],
)


class Backtest(NamedTuple):
    """Complete records split into train and test (the last two weeks), with two-week forecast windows over train."""

    train: DataFrame
    test: DataFrame
    windows: Resamples


def read_daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all daily station records. Recounts are kept as separate records."""
    return read_table(spark, data_dir, "station_days")


def filter_complete_records(daily_df: DataFrame) -> DataFrame:
    """Drop records with a missing outcome or measurement."""
    return drop_incomplete_rows(daily_df, [OUTCOME, *MEASUREMENT_COLUMNS]).select(
        KEY, DATE, OUTCOME, *MEASUREMENT_COLUMNS
    )


def build_backtest(spark: SparkSession, data_dir: str) -> Backtest:
    """Build the backtest, deriving split and window boundaries from all records, including incomplete ones."""
    split_df = splits.time_split(read_daily_records(spark, data_dir), DATE, TEST_DAYS)
    train_df, test_df = (
        filter_complete_records(filter_parts(split_df, part)) for part in (TRAIN, TEST)
    )
    return Backtest(
        train_df,
        test_df,
        WEEKLY_WINDOWS.resamples(
            ensure_min_partitions(train_df), history=filter_parts(split_df, TRAIN)
        ),
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's chronological row number and split, holding out the last two weeks for testing."""
    split_df = splits.time_split(
        read_daily_records(spark, data_dir).select(KEY, DATE), DATE, TEST_DAYS
    )
    return with_row_numbers(split_df, [DATE, KEY], "position").select(
        KEY, DATE, "position", PART
    )


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of the analysis and assessment sets in each monthly and weekly window.

    Use ``MONTHLY_WINDOWS.resamples`` or ``WEEKLY_WINDOWS.resamples`` to get a window's rows.
    """
    split_df = splits.time_split(read_daily_records(spark, data_dir), DATE, TEST_DAYS)
    summaries = {
        "monthly": MONTHLY_WINDOWS.summary(split_df),
        "weekly": WEEKLY_WINDOWS.summary(filter_parts(split_df, TRAIN)),
    }
    return union_all(
        summary_df.select(lit(scheme).alias("scheme"), "*")
        for scheme, summary_df in summaries.items()
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the weekday, month, year and holiday flags for each record."""
    dates_df = read_daily_records(spark, data_dir).select(KEY, DATE)
    return (
        Preprocessor(ids=[KEY, DATE], steps=[DateParts(DATE), HolidayFlags(DATE)])
        .fit(dates_df)
        .transform(dates_df)
    )


def station_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reduce the ten correlated lag columns to four principal components, fitted on the training set.

    Writes the ``loadings`` and each component's explained variance.
    """
    split_df = splits.time_split(read_daily_records(spark, data_dir), DATE, TEST_DAYS)
    fitted = Preprocessor(
        predictors=LAG_COLUMNS,
        steps=[PrincipalComponents(LAG_COLUMNS, len(PCA_COLUMNS))],
    ).fit(filter_parts(split_df, TRAIN))
    scores_df = fitted.transform(split_df).select(KEY, *PCA_COLUMNS)
    return publish_outputs(
        scores_df, output_dir, lambda: {"loadings": fitted.learned(spark)}
    )
