"""All-to-all exchange between numbered tasks with bounded fan-out.

If each of n tasks sent a row to every other task, the number of rows and shuffle blocks would grow quadratically.
Instead, messages are bundled and routed through a butterfly network. Each hop replaces the next digit of the sender ID
with the corresponding digit of the receiver ID, and the resulting node (``station``) re-bundles the messages. A hop
shuffles at most about ``n * fan_out`` rows, and each node holds about as much data as one sender. A single hop is
enough for up to ``fan_out`` tasks.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from modelframe.llm.ragged import run_start_mask

FAN_OUT_KEY = "spark.modelframe.fanOut"
DEFAULT_FAN_OUT = 1024
BUNDLE_SCHEMA = "station int, bundle binary"

_MESSAGE_SCHEMA = pa.schema(
    {
        "sender": pa.int32(),
        "receiver": pa.int32(),
        "lengths": pa.binary(),
        "entries": pa.binary(),
    }
)


@dataclass(frozen=True)
class RoutingPlan:
    """Multi-hop routing for ``count`` tasks. After hop i, each node serves a block of ``strides[i]`` receivers."""

    count: int
    strides: tuple[int, ...]

    @classmethod
    def between(cls, n_tasks: int, fan_out: int) -> RoutingPlan:
        """Build a plan with the fewest hops that ``fan_out`` allows, using the smallest radix for that hop count."""
        if fan_out < 2:
            raise ValueError("A task must be able to write to at least two others.")
        n_hops = next(n for n in itertools.count(1) if fan_out**n >= n_tasks)
        radix = next(base for base in itertools.count(1) if base**n_hops >= n_tasks)
        return cls(n_tasks, tuple(radix**power for power in reversed(range(n_hops))))

    def bundled(self, messages: pa.Table, hop: int = 0) -> pa.Table:
        """Serialize a task's messages into ``BUNDLE_SCHEMA`` rows, one per destination node of this hop."""
        stride = self.strides[hop]
        messages = messages.cast(_MESSAGE_SCHEMA)
        node_ids = (
            messages["receiver"].to_numpy() // stride * stride
            + messages["sender"].to_numpy() % stride
        )
        order = np.argsort(node_ids, kind="stable")
        group_starts = np.flatnonzero(run_start_mask(node_ids[order]))
        batches = messages.combine_chunks().to_batches()
        bundles = [
            batches[0].take(indices).serialize().to_pybytes()
            for indices in np.split(order, group_starts)[1:]
        ]
        return pa.table(
            {
                "station": node_ids[order[group_starts]],
                "bundle": pa.array(bundles, pa.binary()),
            }
        )

    def delivered(self, bundles_df: DataFrame) -> DataFrame:
        """Route bundles through the remaining hops until each one's ``station`` is the receiver of all its messages."""
        for hop in range(1, len(self.strides)):
            bundles_df = self._forwarded(bundles_df, hop)
        return bundles_df

    def _forwarded(self, bundles_df: DataFrame, hop: int) -> DataFrame:
        stride = self.strides[hop - 1]
        grouped = bundles_df.repartitionById(
            -(-self.count // stride) * stride, "station"
        ).groupBy("station")
        return grouped.applyInArrow(
            lambda bundles: self.bundled(unpack_bundles(bundles), hop), BUNDLE_SCHEMA
        )


def unpack_bundles(bundles: pa.Table) -> pa.Table:
    """Deserialize bundles into a table of messages sorted by sender."""
    batches = [
        pa.ipc.read_record_batch(pa.py_buffer(bundle.as_py()), _MESSAGE_SCHEMA)
        for bundle in bundles["bundle"]
    ]
    return pa.Table.from_batches(batches, _MESSAGE_SCHEMA).sort_by("sender")
