"""Tests for pipeline stages, in isolation and end to end, and for invariants shared by all jobs."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from modelframe.llm import jobs
from modelframe.llm.__main__ import main
from tests.llm.brute_force import (
    connected_components,
    fingerprint,
    quality_counts,
    rank,
    duplicate_span_masks,
    token_ids,
    words,
)
from tests.llm.corpus import CLASHING_COLUMNS

JOBS = [*(getattr(jobs, name) for name in jobs.__all__), corpus_pipeline.run]


@pytest.fixture(scope="module")
def outputs(spark, odd, tmp_path_factory):
    """Run the pipeline on the edge-case corpus and return the output rows by stage name."""
    output_dir = tmp_path_factory.mktemp("stages")
    odd.run(corpus_pipeline.run, str(output_dir))
    return {
        name: spark.read.parquet(f"{output_dir}/{name}.parquet").collect()
        for name, _ in corpus_pipeline.STAGES
    }


@pytest.fixture(params=["in the pipeline", "on raw rows"])
def around(request, odd, outputs):
    """Return a getter for a stage's input and output rows, run in the pipeline or on the raw edge-case corpus."""
    stages = dict(corpus_pipeline.STAGES)

    def get_stage_rows(name):
        if request.param == "on raw rows":
            return (
                odd.docs.collect(),
                stages[name](odd.spark, odd.docs, odd.folder).collect(),
            )
        return outputs[list(stages)[list(stages).index(name) - 1]], outputs[name]

    return get_stage_rows


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(empty, job):
    result_df = empty.run(job)
    assert result_df.columns[0] == "doc_id" and result_df.collect() == []


def test_cli_writes_token_records_and_report(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr("modelframe.llm.__main__.build_session", lambda: spark)
    main(["token_records", "--input", odd.folder, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "result.parquet")).count() == len(odd.rows)
    assert list((tmp_path / "records").glob("*.bin"))


def test_resume_skips_completed_stages(spark, odd, tmp_path, monkeypatch):
    calls = []

    def make_stage(name):
        def run_stage(spark, docs, data_dir):
            calls.append(name)
            if calls == ["first", "second"]:
                raise RuntimeError("A failure made up for the test.")
            return docs

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("first"), make_stage("second")]
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    args = ["--input", odd.folder, "--output", str(tmp_path)]
    with pytest.raises(RuntimeError):
        corpus_pipeline.main(args)
    corpus_pipeline.main([*args, "--resume"])
    assert calls == ["first", "second", "second"]
    assert spark.read.parquet(str(tmp_path / "second.parquet")).count() == len(odd.rows)


def test_resume_fails_on_incomplete_stage_output(odd, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, data_dir: docs)]
    )
    (tmp_path / "copy.parquet").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.run(odd.spark, odd.folder, str(tmp_path), resume=True)


def test_filter_stages_preserve_input_columns(odd, outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        for row in outputs[name]:
            assert list(row.asDict()) == odd.docs.columns
            assert [row[column] for column in CLASHING_COLUMNS] == CLASHING_COLUMNS
            assert row.n_chars == len(row.text)


def test_quality_rules_drop_only_failing_documents(odd, outputs):
    expected = Counter(row for row in odd.rows if not quality_counts(row[1])[-1])
    assert Counter(row[:2] for row in outputs["quality_rules"]) == expected


def test_exact_dedup_keeps_max_doc_id_per_text(around):
    before, after = around("exact_dedup")
    sorted_rows = sorted(
        before, key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )
    expected = {row.text or "": row.doc_id for row in sorted_rows}
    assert Counter((row.text or "", row.doc_id) for row in after) == Counter(
        expected.items()
    )


def test_simhash_dedup_keeps_min_doc_id_per_cluster(around):
    before, after = around("simhash_near_dedup")
    fingerprints = {row.text: fingerprint(row.text) for row in before}
    roots = connected_components(
        set(fingerprints.values()), lambda a, b: (a ^ b).bit_count() <= 2
    )
    expected = {
        roots[fingerprints[row.text]]: row.doc_id
        for row in sorted(before, key=lambda row: -rank(row.doc_id))
    }
    assert Counter(
        (roots[fingerprints[row.text]], row.doc_id) for row in after
    ) == Counter(expected.items())
    assert len(after) < len(before)


def test_substring_dedup_considers_only_stage_input(around):
    before, after = (
        [(row.doc_id, tuple(words(row.text))) for row in rows]
        for rows in around("substring_dedup")
    )
    expected = Counter(
        (
            doc_id,
            tuple(
                word for word, is_duplicate in zip(all_words, mask) if not is_duplicate
            ),
        )
        for (doc_id, all_words), mask in zip(before, duplicate_span_masks(before, 13))
    )
    assert Counter(after) == expected
    assert expected != Counter(before)


def test_packing_uses_cleaned_texts(around, byte_tokenizer):
    before, after = around("packing")
    expected = Counter(
        (row.doc_id, len(token_ids(byte_tokenizer, row.text)) + 1) for row in before
    )
    assert (
        Counter((row.doc_id, row.doc_tokens) for row in after if row.start == 0)
        == expected
    )
    assert all(len(row.id_bytes) == 4 * row.length for row in after)
