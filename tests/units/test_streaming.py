import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from modelframe.models import RandomForest
from modelframe.operators.joins import lookup
from modelframe.plans import score_logs
from modelframe.sources.tables import SchemaError
from modelframe.steps import EncodeEffects
from modelframe.streaming.files import append_to_table, read_stream
from modelframe.streaming.scoring import score_stream
from modelframe.workflow import FittedWorkflow, Preprocessor, Workflow
from tests.support import assert_same_rows, to_pandas, to_spark


def make_input_columns(ids):
    ids = np.asarray(ids)
    return {"id": ids, "x": np.sin(ids), "who": (ids % 7).astype(str)}


def write_input_file(folder, table_name, file_name, columns):
    (folder / f"{table_name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        pa.table(columns), folder / f"{table_name}.parquet" / f"{file_name}.parquet"
    )


def inject_failure_after_next_append(monkeypatch):
    """Simulate a crash after a micro-batch's output is written but before the batch is committed."""
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path, mode=None):
        original_write(writer, path, mode)
        if mode == "append":
            monkeypatch.undo()
            raise RuntimeError("made-up crash")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_fail)


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    df = to_spark(
        spark,
        **make_input_columns(range(200)),
        y=np.sin(np.arange(200)) + np.arange(200) % 7,
    )
    path = str(tmp_path_factory.mktemp("saved") / "model")
    Workflow(
        Preprocessor(outcome="y", ids=["id"], steps=[EncodeEffects("who")]),
        RandomForest(5),
    ).fit(df).save(path)
    return path


def score_in_batch(spark, model_path, ids):
    return to_pandas(
        FittedWorkflow.load(model_path).transform(
            to_spark(spark, **make_input_columns(ids))
        )
    )


def test_restarted_stream_processes_only_new_files(spark, model_path, tmp_path):
    for file_idx, ids in enumerate([range(10), range(10, 30)]):
        write_input_file(tmp_path, "feed", file_idx, make_input_columns(ids))
        scored_df = score_stream(
            spark, model_path, str(tmp_path), "feed", str(tmp_path / "out")
        )
        assert_same_rows(
            to_pandas(scored_df), score_in_batch(spark, model_path, range(ids.stop))
        )


def test_merge_handles_duplicates_late_data_and_crash_recovery(
    spark, model_path, tmp_path, monkeypatch
):
    def run_scoring():
        return score_stream(
            spark,
            model_path,
            str(tmp_path),
            "feed",
            str(tmp_path / "out"),
            "id",
            files_per_batch=1,
        )

    write_input_file(tmp_path, "feed", "first", make_input_columns([5, 6, 6, 7]))
    inject_failure_after_next_append(monkeypatch)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_scoring()
    write_input_file(tmp_path, "feed", "late", make_input_columns([0, 1, 7]))
    write_input_file(tmp_path, "feed", "repeat", make_input_columns([1, 5]))
    assert_same_rows(
        to_pandas(run_scoring()), score_in_batch(spark, model_path, [0, 1, 5, 6, 7])
    )


def test_stream_with_missing_predictor_is_rejected(spark, model_path, tmp_path):
    write_input_file(tmp_path, "feed", "first", {"id": [1], "x": [0.5]})
    with pytest.raises(SchemaError, match="who is missing"):
        score_stream(spark, model_path, str(tmp_path), "feed", str(tmp_path / "out"))


def test_running_recall_counts_rows_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    def update_recall():
        return score_logs.multiclass_stream_recall(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    write_input_file(
        tmp_path,
        "multiclass_scores",
        "a",
        {"resample": ["f", None], "obs": ["F", "M"], "pred": ["F", "M"]},
    )
    inject_failure_after_next_append(monkeypatch)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        update_recall()
    write_input_file(
        tmp_path,
        "multiclass_scores",
        "b",
        {"resample": ["f"], "obs": ["F"], "pred": ["L"]},
    )
    assert set(map(tuple, update_recall().collect())) == {
        ("f", "F", 2, 1, 1, 0.5, 1.0),
        ("f", "L", 0, 1, 0, None, 0.0),
        (None, "M", 1, 1, 1, 1.0, 1.0),
    }


def test_streaming_lookup_distributes_hot_key_across_partitions(
    spark, tmp_path, as_if_huge
):
    write_input_file(
        tmp_path, "feed", "first", {"id": np.arange(400), "who": ["hot"] * 399 + [None]}
    )
    stream_df = read_stream(
        spark, str(tmp_path), "feed", to_spark(spark, who=[""]).schema
    )
    joined_df = lookup(
        stream_df,
        to_spark(spark, who=["hot", "cold"], effect=[1.0, 2.0]).drop("id"),
        ["who"],
    )
    actual = to_pandas(
        append_to_table(
            joined_df.selectExpr("*", "spark_partition_id() AS task"),
            str(tmp_path),
            "out",
        )
    )
    assert (len(actual), actual.effect.sum()) == (
        400,
        399,
    ) and actual.task.value_counts().max() < 200
