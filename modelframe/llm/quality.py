"""Rule-based document quality filtering, including rejection of hosts with high failure rates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_parse_url,
    var_samp,
    when,
    xxhash64,
)

from modelframe.llm.rows import (
    WORD_PATTERN,
    select_keyed_rows,
    select_keyed_texts,
    bind_once,
    optional_text,
    extract_words,
)
from modelframe.operators.joins import lookup
from modelframe.runtime import materialize

# Characters typical of markup and decorative text.
SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    The base rules (too few words, or too many words in repeated windows) reject a document outright. The other rules
    (symbol ratio, duplicate lines and mean word length) can also flag valid code and tables, so they only count toward
    the host's failure rate.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    mean_word_chars: tuple[float, float] = (3.0, 12.0)
    max_host_failure_rate: float = 0.5
    min_prior_documents: float = 10.0
    host_column: str = "source"


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and flag each row as ``kept`` if it passes the base rules and its host is not rejected.

    Returns ``key``, ``doc_id``, ``host``, the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``,
    ``n_dup_lines`` and ``n_repeat_words``, then ``base_failed``, ``any_failed``, ``host_failure_rate`` and ``kept``.
    Null and empty texts have no words and fail. If a row's host is null or the host column is missing, only the base
    rules apply. IDs do not affect the result, each duplicate row counts toward its host's failure rate, other columns
    are ignored, and empty input produces empty output.
    """
    metrics_df = materialize(_compute_quality_metrics(docs, rules))
    hosts_df = evaluate_hosts(metrics_df, rules).select(
        "host", "n_docs", "host_failure_rate", "host_rejected"
    )
    return (
        lookup(metrics_df, hosts_df, ["host"], frequency="n_docs")
        .withColumn(
            "kept", ~col("base_failed") & ~coalesce("host_rejected", lit(False))
        )
        .drop("n_docs", "host_rejected")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` flags as ``kept``, unchanged and including duplicates."""
    rejected_df = (
        evaluate_documents(docs, rules)
        .filter(~col("kept"))
        .select(struct("key", "host").alias("case"))
    )
    keyed_df = select_keyed_rows(docs, _extract_host(docs, rules)).select(
        struct("key", "host").alias("case"), "document"
    )
    return keyed_df.join(rejected_df.distinct(), "case", "left_anti").select(
        "document.*"
    )


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``any_failed`` by ``host`` into counts, a smoothed failure rate and a ``host_rejected`` flag.

    The rate is the posterior mean under a beta prior fitted to all hosts by the method of moments (Kleinman 1973).
    The lower the variance between hosts, the more each rate shrinks toward the prior mean. The prior's weight is at
    least ``min_prior_documents``.
    """
    hosts = metrics_df.filter(col("host").isNotNull()).groupBy("host")
    hosts = hosts.agg(
        count("*").alias("n_docs"), count_if("any_failed").alias("n_failed")
    )
    prior_mean, prior_weight = _fit_beta_prior(hosts, rules.min_prior_documents)
    rate = (col("n_failed") + prior_mean * prior_weight) / (
        col("n_docs") + prior_weight
    )
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )


def _fit_beta_prior(hosts_df: DataFrame, min_weight: float) -> tuple[float, float]:
    """Return the prior's mean and weight (in documents). Hosts are weighted equally so a large one cannot dominate."""
    rate = col("n_failed") / col("n_docs")
    mean, variance, sampling_noise, n_docs = hosts_df.agg(
        avg(rate), var_samp(rate), avg(1 / col("n_docs")), F.sum("n_docs")
    ).first()
    if not variance or sampling_noise >= 1:
        return mean or 0.0, min_weight
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, max(1 / max(correlation, 1 / n_docs) - 1, min_weight)


def _extract_host(docs: DataFrame, rules: QualityRules) -> Column:
    """Return the URL's host (or the raw value if not a URL), lowercased and without ``www.``, or null if empty."""
    source = trim(optional_text(docs, rules.host_column))
    domain = regexp_replace(
        lower(coalesce(try_parse_url(source, lit("HOST")), source)), r"^www\.", ""
    )
    return nullif(domain, lit("")).alias("host")


def _compute_quality_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    text = col("text")

    def build_metrics(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeats(words, rules.repeat_window),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in fields.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = bind_once(
        extract_words(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    min_mean_chars, max_mean_chars = rules.mean_word_chars
    any_failed = (
        base_failed
        | (col("n_symbols") > rules.max_symbols_per_word * n_words)
        | (col("n_dup_lines") > rules.max_dup_line_share * col("n_lines"))
        | ~col("word_chars").between(min_mean_chars * n_words, max_mean_chars * n_words)
    )
    return (
        select_keyed_texts(docs, _extract_host(docs, rules))
        .select("key", "doc_id", "host", inline(array(metrics)))
        .withColumns({"base_failed": base_failed, "any_failed": any_failed})
    )


def _count_words_in_repeats(words: Column, window_size: int) -> Column:
    """Count the words covered by repeated windows. Candidates are found by hash, then verified by comparing words."""
    starts = sequence(lit(1), size(words) - window_size + 1)

    def hash_windows(word_hashes: Column) -> Column:
        return transform(
            starts, lambda start: xxhash64(F.slice(word_hashes, start, window_size))
        )

    def count_covered_words(sorted_starts: Column) -> Column:
        lengths = transform(
            sorted_starts,
            lambda start, i: least(get(sorted_starts, i + 1) - start, lit(window_size)),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        candidates = _filter_repeated_starts(
            starts, lambda start: element_at(hashes, start)
        )
        verified = _filter_repeated_starts(
            candidates,
            lambda start: array_join(F.slice(words, start, window_size), " "),
        )
        return when(
            size(array_distinct(hashes)) < size(hashes),
            bind_once(sort_array(verified), count_covered_words),
        ).otherwise(0)

    hashes = bind_once(transform(words, lambda word: xxhash64(word)), hash_windows)
    return when(
        size(words) > window_size, bind_once(hashes, count_repeated_words)
    ).otherwise(0)


def _filter_repeated_starts(
    starts: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the start positions whose ``key_fn`` value occurs more than once."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            value = entry["value"]
            return (value == get(sorted_entries, i - 1)["value"]) | (
                value == get(sorted_entries, i + 1)["value"]
            )

        return F.filter(sorted_entries, is_duplicate)["start"]

    entries = transform(
        starts, lambda start: struct(key_fn(start).alias("value"), start.alias("start"))
    )
    return bind_once(sort_array(entries), filter_duplicates)
