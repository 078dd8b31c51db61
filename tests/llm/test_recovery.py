"""Tests that results are unchanged when shuffle output is lost mid-job, as happens on executor failure."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from modelframe.llm import jobs
from tests.llm.corpus import assert_rows
from tests.support import settings

SHUFFLING_JOBS = [
    name for name in jobs.__all__ if name not in ("periodic_runs", "sequence_packing")
]


@contextmanager
def losing_shuffle_output(spark):
    """Unregister every second map output of each new shuffle, once, as soon as a later stage is running.

    Yields the set of shuffle IDs affected so far.
    """
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    status_tracker = sc.statusTracker()
    output_tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    baseline_shuffle_id = sc._jsc.sc().newShuffleId()
    affected_shuffles = set()
    stop_event = threading.Event()
    to_java = sc._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def drop_map_outputs():
        while not stop_event.wait(0.01):
            for shuffle_id in (
                set(to_java(output_tracker.shuffleStatuses().keySet()))
                - affected_shuffles
            ):
                status = (
                    output_tracker.shuffleStatuses().get(shuffle_id)
                    if shuffle_id > baseline_shuffle_id
                    else None
                )
                is_complete = (
                    status
                    and status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                )
                if is_complete and status_tracker.getActiveStageIds():
                    for map_index in range(0, status.get().numAvailableMapOutputs(), 2):
                        status.get().removeMapOutput(map_index, shuffle_server_id)
                    if status.get().findMissingPartitions().nonEmpty():
                        affected_shuffles.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield affected_shuffles
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize("name", SHUFFLING_JOBS)
def test_job_recovers_from_shuffle_output_loss(spark, odd, name):
    job = getattr(jobs, name)
    expected = odd.run(job).collect()
    # With more tasks than cores, some read a shuffle before the loss and the rest read it after it is recomputed.
    multi_wave_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism + 3),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, multi_wave_conf), losing_shuffle_output(
        spark
    ) as affected_shuffles:
        assert_rows(odd.run(job), expected)
    assert affected_shuffles
