"""Tests for document quality rules and host-level filtering."""

import pytest

from modelframe.llm import jobs
from modelframe.llm.quality import QualityRules, drop_low_quality, evaluate_hosts
from tests.llm.brute_force import quality_counts
from tests.llm.corpus import assert_rows, prose
from tests.support import to_spark


def test_counts_match_brute_force_on_edge_cases(odd):
    result_df = odd.run(jobs.quality_rules)
    counts = [(doc_id, *quality_counts(text)) for doc_id, text in odd.rows]
    assert_rows(
        result_df.select(result_df.columns[:8]), [(*row, not row[-1]) for row in counts]
    )


def test_rejects_host_only_with_sufficient_evidence(corpus_of, any_size):
    # The hosts are fictitious, and the spam text deliberately has a high symbol ratio.
    spam_text = prose("junk", 40).replace(" ", "### ")
    rejected_rows = [(i, spam_text, f"https://www.Spam.example/{i}") for i in range(40)]
    rejected_rows += [
        (40, prose(40, 50), "spam.example"),
        (41, "short", "tiny.example"),
        (42, "", "tiny.example"),
    ]
    valid_rows = [(43, prose(43, 50), "tiny.example"), (44, prose(44, 50), None)]
    valid_rows += [(i, prose(i, 50), f"good{i % 3}.example") for i in range(50, 110)]
    corpus = corpus_of([*rejected_rows, *valid_rows, (45, None, None)])
    assert_rows(
        drop_low_quality(corpus.docs).select("doc_id", "text", "source"), valid_rows
    )
    host_rejected_df = corpus.run(jobs.quality_rules).filter(
        "NOT kept AND NOT base_failed"
    )
    assert_rows(
        host_rejected_df.select("doc_id", "host"),
        [(i, "spam.example") for i in range(41)],
    )


def test_skips_host_filtering_without_source_column(corpus_of):
    rows = [(1, prose(1, 50)), (2, "short")]
    assert_rows(
        drop_low_quality(corpus_of(rows).docs.select("doc_id", "text")), rows[:1]
    )


def test_failure_rates_shrink_toward_method_of_moments_prior(spark):
    failures = {"a": 1, "b": 3, "c": 8}
    metrics_df = to_spark(
        spark,
        host=[host for host in failures for _ in range(10)],
        any_failed=[i < n_failed for n_failed in failures.values() for i in range(10)],
    )
    # The failure rates have mean 0.4 and variance 0.13, of which 0.4 * 0.6 / 10 is sampling variance.
    prior_weight = 0.9 / (0.13 / 0.24 - 0.1) - 1
    host_stats = evaluate_hosts(
        metrics_df, QualityRules(min_prior_documents=0)
    ).collect()
    expected = {
        host: (n_failed + 0.4 * prior_weight) / (10 + prior_weight)
        for host, n_failed in failures.items()
    }
    assert {row.host: row.host_failure_rate for row in host_stats} == pytest.approx(
        expected
    )
    assert [row.host for row in host_stats if row.host_rejected] == ["c"]


@pytest.mark.parametrize("hosts", [["a", "a"], ["a", "b"], ["a", "a", "b", "b"]])
def test_prior_is_defined_for_degenerate_samples(spark, hosts):
    metrics_df = to_spark(
        spark, host=hosts, any_failed=[True, False] * (len(hosts) // 2)
    )
    assert all(
        0.4 < row.host_failure_rate < 0.6
        for row in evaluate_hosts(metrics_df).collect()
    )
