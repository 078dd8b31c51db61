"""Match each line to one earlier line within a small edit distance, using a partition-based similarity join.

Each line is split into ``max_edits + 1`` segments, so any near-duplicate contains at least one segment unchanged and at
nearly the same position (Li, Deng, Wang and Feng 2011). Lines probe the segment index with only those substrings.
Three optimizations avoid quadratic cost in skewed buckets of the index:

- Each line is first compared with its bucket's earliest line. Matched lines stop probing but remain in the index.
- Removing the shared segment and the common prefix and suffix keeps near-duplicates within the threshold. A bucket with
  too many unmatched lines is therefore split again, using segments of only the part where its lines differ.
- The remaining buckets are split by character-class subsequence hashes (``strands``) and joined in tiles. Each line is
  verified against its most likely candidate first.

The implementation uses only DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_position,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    encode,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    overlay,
    pmod,
    posexplode,
    reverse,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from modelframe.llm.edit_distance import banded_edit_distance, to_code_points
from modelframe.llm.rows import bind_once
from modelframe.operators.joins import SizedTable, lookup
from modelframe.runtime import materialize_and_release, union_all

_SEGMENT_WIDTH_STEP = 4
# For lines that differ throughout, further splits would multiply the entries faster than they shrink the buckets.
_MAX_SPLITS = 3


def find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, bucket_lines: int
) -> DataFrame:
    """Return the ``place`` of each near-duplicate of an earlier line, with one match's ``earlier_place`` and ``n_edits``.

    ``lines`` must be a materialized table of distinct ``line`` values, each with a sortable ``place`` and a ``line_id``.
    """
    candidate_lines = _find_candidate_lines(lines, max_edits)
    entries = _generate_probes(_whole(candidate_lines), max_edits).filter(
        array_contains("hits", col("bucket"))
    )
    entries = entries.drop("hits").withColumn("open", lit(True))
    match_dfs = []
    unsplit_dfs = []
    for splits_left in range(_MAX_SPLITS, -1, -1):
        entries = _with_bucket_totals(entries)
        match_dfs.append(
            _verified(
                _pair_with_earliest(entries, max_edits), candidate_lines, max_edits
            )
        )
        should_split = expr(
            f"least(n_open, n_indexed) > {bucket_lines} AND width > 0 AND {splits_left} > 0"
        )
        unsplit_dfs.append(
            entries.filter(~should_split).select("own", "bucket", "indexed")
        )
        entries_to_split = SizedTable.of(
            _flag_unresolved(_remove_segment(entries.filter(should_split)), match_dfs)
        )
        if not entries_to_split.n_rows:
            break
        entries = _generate_probes(
            _strip_common_affixes(entries_to_split.frame), max_edits
        )

    remaining_entries = materialize_and_release(
        _flag_unresolved(union_all(unsplit_dfs), match_dfs)
    )
    pairs = materialize_and_release(
        _candidates(remaining_entries, max_edits, bucket_lines).distinct()
    )
    best_pairs = pairs.groupBy("line_id").agg(
        F.min(struct("unlike", "earlier_id"))["earlier_id"].alias("earlier_id")
    )
    match_dfs.append(_verified(best_pairs, candidate_lines, max_edits))
    match_dfs.append(
        _verified(
            pairs.join(match_dfs[-1], "line_id", "left_anti"),
            candidate_lines,
            max_edits,
        )
    )
    return union_all(match_dfs).drop("line_id")


def _whole(lines: DataFrame) -> DataFrame:
    """Convert lines to index entries in a single initial bucket, with the full line as ``text``."""
    return lines.withColumns(
        {"bucket": lit(0), "indexed": lit(True)}
    ).withColumnRenamed("line", "text")


def _find_candidate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return lines that share an index bucket with another line, with those buckets (``hits``) and a signature (``own``)."""
    probes = _generate_probes(_whole(lines), max_edits).select(
        "line_id", "bucket", "indexed"
    )
    shared_buckets = materialize_and_release(
        probes.groupBy("bucket")
        .agg(
            count("*").alias("n_probes"),
            expr("any(indexed) AND min(line_id) < max(line_id)").alias("shared"),
        )
        .filter("shared")
        .drop("shared")
    )
    hits = lookup(probes, shared_buckets, ["bucket"], frequency="n_probes").filter(
        col("n_probes").isNotNull()
    )
    hits = materialize_and_release(
        hits.groupBy("line_id").agg(collect_set("bucket").alias("hits"))
    )
    signature = bind_once(
        to_code_points(col("line")), lambda codes: _summary(codes, max_edits)
    )
    return materialize_and_release(
        lines.join(hits, "line_id").select("line", "hits", signature.alias("own"))
    )


def _generate_probes(entries: DataFrame, max_edits: int) -> DataFrame:
    """Emit one entry, hashed to a new ``bucket``, per substring of ``text`` that could be a near-duplicate's segment.

    Texts of similar length share a segment ``width``, so one or two length classes cover all near-duplicates of equal
    or shorter length. At least one unchanged segment has no more edits on each side than it has segments on that side.
    Each segment is therefore positioned from the nearer end, and its ``start`` shifts by at most that many characters.
    Only a text's own segments remain ``indexed``. They are empty only if the text has fewer characters than segments.
    """
    n_segments = max_edits + 1
    n_chars = col("n_chars")
    width = col("width")
    segment = col("segment")
    lengths = n_chars, greatest(n_chars - max_edits, lit(0))
    max_widths = [floor(length / n_segments).cast("int") for length in lengths]
    widths = [
        when(w < _SEGMENT_WIDTH_STEP, w).otherwise(w - w % _SEGMENT_WIDTH_STEP)
        for w in max_widths
    ]
    max_shifts = [
        min(segment_index, max_edits - segment_index)
        for segment_index in range(n_segments)
    ]
    probe_positions = [
        struct(lit(segment_index).alias("segment"), lit(shift).alias("shift"))
        for segment_index, max_shift in enumerate(max_shifts)
        for shift in range(-max_shift, max_shift + 1)
    ]
    start = when(2 * segment <= max_edits, segment * width).otherwise(
        n_chars - (n_segments - segment) * width
    )
    # Slice fixed-width UTF-32, because slicing UTF-8 by character offset requires scanning the text.
    substring = F.substring("utf32", 4 * col("start") + 1, 4 * width)
    return (
        entries.select("*", explode(array(encode("text", "UTF-32"))).alias("utf32"))
        .withColumn("n_chars", shiftright(octet_length("utf32"), 2))
        .select(
            "*", posexplode(array_distinct(array(*widths))).alias("class_no", "width")
        )
        .select("*", inline(array(*probe_positions)))
        .withColumn("start", start + col("shift"))
        .withColumn("bucket", xxhash64("bucket", width, segment, substring))
        .withColumn("indexed", expr("indexed AND class_no = 0 AND shift = 0"))
        .drop("utf32", "n_chars", "class_no", "segment", "shift")
    )


def _summary(codes: Column, max_edits: int) -> Column:
    """Build a line's signature: its position, id and filter features, which rely on an edit affecting at most two characters.

    ``strands``: a subsequence hash for each of ``2 * max_edits + 1`` character classes; at least one is unchanged.
    ``parity``: a bitmask of the characters (modulo 64) that occur an odd number of times; an edit flips at most two bits.
    ``pair_parity``: the same for character bigrams; an edit flips at most four bits.
    """
    n_classes = 2 * max_edits + 1

    def hash_subsequence(char_class: int) -> Column:
        return xxhash64(
            lit(char_class),
            F.filter(codes, lambda code: code % n_classes == char_class),
        )

    def build_parity_mask(values: Column) -> Column:
        zero = lit(0).cast("long")
        one = lit(1).cast("long")
        return aggregate(
            values,
            zero,
            lambda acc, x: acc.bitwiseXOR(call_function("shiftleft", one, x)),
        )

    return struct(
        "place",
        "line_id",
        size(codes).alias("n_chars"),
        build_parity_mask(codes).alias("parity"),
        build_parity_mask(
            transform(codes, lambda code, i: F.hash(code, get(codes, i + 1)))
        ).alias("pair_parity"),
        array(*map(hash_subsequence, range(n_classes))).alias("strands"),
    )


def _parity_distance(signature: Column, other: Column, parity_field: str) -> Column:
    return bit_count(signature[parity_field].bitwiseXOR(other[parity_field]))


def _is_candidate_pair(signature: Column, other: Column, max_edits: int) -> Column:
    """Check from the signatures whether the other line is earlier and could be within ``max_edits``."""
    return (
        (F.abs(signature["n_chars"] - other["n_chars"]) <= max_edits)
        & (_parity_distance(signature, other, "parity") <= 2 * max_edits)
        & (_parity_distance(signature, other, "pair_parity") <= 4 * max_edits)
        & (other["place"] < signature["place"])
    )


def _with_bucket_totals(entries: DataFrame) -> DataFrame:
    """Keep entries in buckets that can still yield a match, adding the bucket's counts and ``earliest`` indexed line."""
    totals = entries.groupBy("bucket").agg(
        count("*").alias("n_entries"),
        count_if("open").alias("n_open"),
        count_if("indexed").alias("n_indexed"),
        F.min(when(col("indexed"), col("own"))).alias("earliest"),
    )
    active_buckets = totals.filter("n_entries > 1 AND n_open > 0 AND n_indexed > 0")
    return lookup(entries, active_buckets, ["bucket"], frequency="n_entries").filter(
        "n_entries IS NOT NULL"
    )


def _pair_with_earliest(entries: DataFrame, max_edits: int) -> DataFrame:
    candidate_entries = entries.filter(
        col("open") & _is_candidate_pair(col("own"), col("earliest"), max_edits)
    )
    return candidate_entries.select(
        "own.line_id", col("earliest.line_id").alias("earlier_id")
    ).distinct()


def _flag_unresolved(entries: DataFrame, match_dfs: list[DataFrame]) -> DataFrame:
    """Add an ``open`` flag that is true for entries whose line has no match yet."""
    matched_ids = union_all(match_dfs).select("line_id")
    joined_df = entries.join(matched_ids, col("own.line_id") == col("line_id"), "left")
    return joined_df.withColumn("open", col("line_id").isNull()).drop("line_id")


def _remove_segment(entries: DataFrame) -> DataFrame:
    remaining_text = overlay("text", lit(""), col("start") + 1, col("width"))
    return entries.select("own", "bucket", "indexed", remaining_text.alias("text"))


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all entries in a bucket from each ``text``."""

    def common_prefix_length(text: Column) -> Column:
        char_matches = zip_with(
            to_code_points(F.min(text)),
            to_code_points(F.max(text)),
            lambda a, b: a.eqNullSafe(b),
        )
        return array_position(array_append(char_matches, False), False).cast("int") - 1

    affix_lengths = entries.groupBy("bucket").agg(
        common_prefix_length(col("text")).alias("head"),
        common_prefix_length(reverse("text")).alias("tail"),
        F.min(F.length("text")).alias("shortest"),
        count("*").alias("n_entries"),
    )
    stripped_text_expr = "substr(text, head + 1, length(text) - head - least(tail, shortest - head)) AS text"
    joined_df = lookup(entries, affix_lengths, ["bucket"], frequency="n_entries")
    return joined_df.selectExpr("own", "bucket", "indexed", "open", stripped_text_expr)


def _candidates(entries: DataFrame, max_edits: int, bucket_lines: int) -> DataFrame:
    """Pair each unmatched line with earlier lines that share a bucket and a ``strand``, if either entry is indexed."""
    target_indexed = explode(array_distinct(array(lit(True), ~col("indexed"))))
    probes = (
        entries.filter("open")
        .withColumn("indexed", target_indexed)
        .withColumn("asks", lit(True))
    )
    rows = (
        probes.unionByName(entries.withColumn("asks", lit(False)))
        .withColumn("strand", explode("own.strands"))
        .select(
            "own",
            "asks",
            "strand",
            xxhash64("bucket", "indexed", "strand").alias("bucket"),
        )
    )
    side_filters = {"row": col("asks"), "column": ~col("asks")}
    tile_counts = [
        ceil(count_if(condition) / bucket_lines).alias(f"n_{name}s")
        for name, condition in side_filters.items()
    ]
    large_buckets = (
        rows.groupBy("bucket")
        .agg(*tile_counts)
        .filter("greatest(n_rows, n_columns) > 1")
    )
    rows = lookup(
        rows, large_buckets, ["bucket"], frequency="n_rows + n_columns"
    ).fillna({"n_rows": 1, "n_columns": 1})

    def assign_tiles(side: str, other: str) -> DataFrame:
        side_df = rows.filter(side_filters[side]).filter(f"n_{other}s > 0")
        side_df = side_df.withColumn(side, pmod(xxhash64("own.line_id"), f"n_{side}s"))
        return side_df.withColumn(
            other, explode(sequence(lit(0), col(f"n_{other}s") - 1))
        )

    signature, other = col("a.own"), col("b.own")
    hash_pairs = [
        (signature["strands"][i], other["strands"][i]) for i in range(2 * max_edits + 1)
    ]
    first_shared_hash = coalesce(
        *[when(left == right, left) for left, right in hash_pairs]
    )
    return (
        assign_tiles("row", "column")
        .alias("a")
        .join(assign_tiles("column", "row").alias("b"), ["bucket", "row", "column"])
        .filter(
            _is_candidate_pair(signature, other, max_edits)
            & first_shared_hash.eqNullSafe(col("a.strand"))
        )
        .select(
            "a.own.line_id",
            other["line_id"],
            _parity_distance(signature, other, "pair_parity"),
        )
        .toDF("line_id", "earlier_id", "unlike")
    )


def _verified(pairs: DataFrame, suspects: DataFrame, max_edits: int) -> DataFrame:
    """Return the earliest candidate within ``max_edits`` for each ``line_id``. The join is salted to spread hot keys."""
    n_salts = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.withColumn("lane", pmod(xxhash64("line_id"), n_salts))
    texts = suspects.select("own.line_id", "own.place", "line")
    earlier_lines = pairs.select("earlier_id", "lane").distinct()
    earlier_lines = earlier_lines.join(
        texts.toDF("earlier_id", "earlier_place", "earlier_line"), "earlier_id"
    )
    n_edits = banded_edit_distance(col("line"), col("earlier_line"), max_edits)
    return materialize_and_release(
        pairs.join(texts, "line_id")
        .join(earlier_lines, ["earlier_id", "lane"])
        .select(
            "line_id",
            "place",
            "earlier_place",
            explode_outer(array(n_edits)).alias("n_edits"),
        )
        .filter(col("n_edits") <= max_edits)
        .groupBy("line_id", "place")
        .agg(F.min(struct("earlier_place", "n_edits")).alias("match"))
        .select("line_id", "place", "match.*")
    )
