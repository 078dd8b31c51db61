"""Tests for physical plan properties that affect performance on large tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from modelframe.operators.joins import lookup
from modelframe.plans import hatching, homes, ridership
from modelframe.runtime import (
    run_concurrently,
    releasing_tables,
    get_shared_dir,
    materialize_parquet,
)
from tests.support import settings, to_spark


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", [homes.stratified_split, hatching.stratified_folds, hatching.tree_model]
)
def test_splitting_and_scoring_avoid_shuffles_and_python_udfs(
    spark, tables, plan_of, job
):
    plan = plan_of(job(spark, str(tables.folder)))
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tables, plan_of):
    plan = plan_of(homes.trend_by_type(spark, str(tables.folder)))
    assert "GreaterThan(sale_price,0.0)" in plan
    assert (
        "ReadSchema: struct<sale_price:double,bldg_type:string,gr_liv_area:double>"
        in plan
    )


def test_large_lookup_table_is_shuffled_except_for_hot_keys(spark, plan_of, as_if_huge):
    df = to_spark(spark, key=["a", "a", "b"])
    plan = plan_of(lookup(df, df.groupBy("key").count(), ["key"]))
    assert "SortMergeJoin LeftOuter" in plan and "BroadcastHashJoin LeftAnti" in plan


def test_shared_dir_uses_session_checkpoint_dir(spark, tmp_path):
    original_dir = get_shared_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        spark.conf.set("spark.checkpoint.dir", str(tmp_path))
        actual = get_shared_dir(spark)
        spark.conf.set("spark.checkpoint.dir", original_dir)
    assert actual == str(tmp_path)


def test_releasing_tables_deletes_only_tables_created_in_scope(spark):
    def materialize_table():
        return Path(urlparse(materialize_parquet(spark.range(3)).inputFiles()[0]).path)

    existing_path = materialize_table()
    with releasing_tables(spark):
        scoped_paths = [
            materialize_table(),
            *run_concurrently(spark, [materialize_table, materialize_table]),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert (
        existing_path.exists()
        and materialize_table().exists()
        and not any(path.exists() for path in scoped_paths)
    )
