"""Fixtures for small edge-case corpora and tokenizers."""

from __future__ import annotations

import pytest

from modelframe.llm import jobs
from modelframe.llm.tokenizer import Tokenizer
from tests.llm.corpus import Corpus, make_edge_case_rows
from tests.support import settings


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return Corpus(spark, make_edge_case_rows(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Corpus(spark, [], tmp_path_factory.mktemp("empty"))


@pytest.fixture
def corpus_of(spark, tmp_path_factory):
    return lambda rows: Corpus(spark, list(rows), tmp_path_factory.mktemp("corpus"))


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that groups and texts span batch boundaries."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer.from_file(jobs.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer.from_file(jobs.WORD_TOKENIZER_FILE)
