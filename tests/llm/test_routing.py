"""Tests for multi-hop message routing between blocks and buckets."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from modelframe.llm.routing import FAN_OUT_KEY, RoutingPlan, unpack_bundles
from modelframe.llm.substring_dedup import remove_repeated_spans
from tests.llm.brute_force import duplicate_span_masks, words
from tests.llm.corpus import assert_rows
from tests.support import settings


def run_all_to_all_exchange(n_tasks, fan_out):
    """Simulate an all-to-all exchange. Return messages by receiver, row counts per hop and peak messages per node."""
    plan = RoutingPlan.between(n_tasks, fan_out)
    messages_by_node = {}
    rows_by_hop = []
    peak_load = 0
    for sender in range(n_tasks):
        payloads = [f"{sender}>{receiver}".encode() for receiver in range(n_tasks)]
        address_columns = {
            "sender": np.full(n_tasks, sender),
            "receiver": np.arange(n_tasks),
        }
        messages_by_node[sender] = pa.table(
            address_columns | {"lengths": [b""] * n_tasks, "entries": payloads}
        )
    for hop in range(len(plan.strides)):
        incoming_rows = defaultdict(list)
        for messages in messages_by_node.values():
            bundles = plan.bundled(messages, hop)
            assert len(bundles) <= fan_out
            for row in bundles.to_pylist():
                incoming_rows[row["station"]].append(row)
        messages_by_node = {
            node: unpack_bundles(pa.Table.from_pylist(rows))
            for node, rows in incoming_rows.items()
        }
        rows_by_hop.append(sum(map(len, incoming_rows.values())))
        peak_load = max(peak_load, *map(len, messages_by_node.values()))
    return messages_by_node, rows_by_hop, peak_load


@pytest.mark.parametrize(
    ("count", "fan_out"), [(1, 2), (7, 7), (8, 7), (17, 2), (50, 4)]
)
def test_delivers_each_message_exactly_once_with_bounded_node_load(count, fan_out):
    received, _, peak_load = run_all_to_all_exchange(count, fan_out)
    assert {
        receiver: messages["entries"].to_pylist()
        for receiver, messages in received.items()
    } == {
        receiver: [f"{sender}>{receiver}".encode() for sender in range(count)]
        for receiver in range(count)
    }
    assert peak_load <= 2 * count


def test_shuffle_rows_grow_subquadratically_with_block_count():
    small_counts, large_counts = (
        run_all_to_all_exchange(n_tasks, 16)[1] for n_tasks in (50, 200)
    )
    assert max(large_counts) <= 200 * 16
    assert sum(large_counts) < 9 * sum(small_counts)


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="at least two"):
        RoutingPlan.between(5, 1)


def test_substring_dedup_matches_brute_force_with_multi_hop_routing(spark, odd):
    sequences = [(doc_id, tuple(words(text))) for doc_id, text in odd.rows]
    expected = [
        (doc_id, sum(mask))
        for (doc_id, _), mask in zip(sequences, duplicate_span_masks(sequences, 13))
    ]
    with settings(spark, {FAN_OUT_KEY: "5"}):
        assert_rows(
            remove_repeated_spans(odd.docs).select("doc_id", "n_removed"), expected
        )
