"""Exact Jaccard similarity self-join on word shingles using parity sketches, returning connected components.

1. Deduplicate the texts, then sketch each one for its own size band and for the band of its smaller candidates.
2. Bucket sketches that share an identical part. Prefix filtering skips each sketch's most frequent parts as far as the
   pigeonhole principle allows, so boilerplate does not pair up unrelated texts. All parts with the same minimum sketch
   id form one bucket (the ``circle`` column), so a long text is shuffled a few times instead of once per part.
3. Split buckets into tiles of bounded size, where a Hamming distance filter prunes nearly all dissimilar pairs.
4. Verify the remaining candidate pairs against the actual shingles.

A component only needs enough edges to connect it. Each text therefore tries one candidate first, which resolves a group
of mutual near-duplicates of any size in linear work. Later rounds consider only pairs that are not yet connected, with
a growing quota, and stop when no unchecked candidates remain.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import lru_cache, partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from modelframe.functions.randomness import uniform
from modelframe.llm.components import find_connected_components
from modelframe.llm.parity_sketch import SKETCH_SCHEMA, SimilarityConfig, sketch_texts
from modelframe.llm.ragged import rebatch_by_text_size
from modelframe.llm.rows import rank_to_id, select_keyed_texts, select_one_row_per_key
from modelframe.operators.joins import SizedTable, lookup
from modelframe.runtime import materialize, materialize_and_release, ship_package

_BATCH_BYTES = 1 << 19
_TILE_BYTES = 1 << 24
_SAMPLE_FRACTION = 1 / 64
_MAX_FREQUENT_PARTS = 50_000
_QUOTA_GROWTH = 64
_OUTPUT_BATCH_ROWS = 1 << 14
_TILE_COLUMNS = (
    "band",
    "tile",
    "node",
    "root",
    "n_shingles",
    "asks",
    "answers",
    "sketch",
)
_PAIRS_SCHEMA = pa.schema(
    {"a": pa.int64(), "b": pa.int64(), "tile": pa.int64(), "has_more": pa.bool_()}
)


def find_similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_rows: int = 1024,
) -> DataFrame:
    """Group rows into connected components, linking shingle sets with a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id, or null if it has none) and
    ``group_size`` for each row. A-Z are lowercased, and a text with fewer words than a shingle counts as one shingle.
    Null and blank texts have no shingles and match nothing, including each other. Rows are matched on text only: a
    shared id does not link them, and non-blank duplicate rows fall in the same group. Other columns are ignored, and
    empty input produces empty output. ``tile_rows`` limits how many sketches a task compares pairwise and does not
    affect the result.
    """
    rows = _with_component_roots(docs, shingle_words, threshold, tile_rows)
    groups = rows.groupBy("root").agg(
        rank_to_id(F.min("key.rank")).alias("first_id"), F.count("*").alias("size")
    )
    return lookup(
        rows, groups.where("size > 1"), ["root"], frequency="size"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "IF(n_shingles > 0 AND size > 1, first_id, doc_id) AS component_id",
        "IF(n_shingles > 0 AND size > 1, size, 1L) AS group_size",
    )


def drop_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_rows: int = 1024,
) -> DataFrame:
    """Keep one unchanged row with the smallest id per ``find_similar_groups`` group. Also drops exact duplicate rows."""
    rows = _with_component_roots(docs, shingle_words, threshold, tile_rows)
    singleton_key = when(col("n_shingles") == 0, col("key")).alias("alone")
    return select_one_row_per_key(
        docs, rows.groupBy("root", singleton_key).agg(F.min("key").alias("key"))
    )


def _with_component_roots(
    docs: DataFrame, shingle_words: int, threshold: float, tile_rows: int
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_shingles`` and the ``root`` of its connected component."""
    similarity = SimilarityConfig(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000)
    )
    ship_package(docs.sparkSession)
    rows = select_keyed_texts(docs).withColumn("digest", unhex(sha2("text", 256)))
    sketches = _sketch_distinct_texts(rows, similarity)
    members = _build_candidate_buckets(sketches, tile_rows)
    candidate_nodes = members.select("digest", "node").distinct()
    texts = lookup(rows.select("digest", "text"), candidate_nodes, ["digest"]).where(
        "node IS NOT NULL"
    )
    texts = materialize_and_release(
        texts.select("node", "text").dropDuplicates(["node"])
    )
    roots = _find_verified_components(members, texts, similarity)
    nodes = (
        sketches.where("is_home")
        .select("digest", "node", "n_shingles")
        .join(roots, "node", "left")
    )
    nodes = nodes.select("digest", "n_shingles", coalesce("root", "node").alias("root"))
    return materialize(
        lookup(materialize(rows.drop("text")), nodes, ["digest"]).drop("digest")
    )


def _sketch_distinct_texts(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Sketch each distinct text, assigning a ``node`` id per text and an ``entry`` id per sketch."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            for row_indices, columns in sketch_texts(batch["text"], similarity):
                yield pa.record_batch(
                    {name: batch[name].take(row_indices) for name in ("digest", "node")}
                    | columns
                )

    distinct_texts = rows.select("digest", "text").dropDuplicates(["digest"])
    nodes = distinct_texts.withColumn("node", monotonically_increasing_id())
    sketches = nodes.mapInArrow(
        sketch_batches, f"digest binary, node long, {SKETCH_SCHEMA}"
    )
    return materialize_and_release(
        sketches.withColumn("entry", monotonically_increasing_id())
    )


def _build_candidate_buckets(sketches: DataFrame, tile_rows: int) -> DataFrame:
    """Return one row per sketch and bucket (``circle``), omitting singleton buckets. Any two similar sets share a bucket.

    Uses prefix filtering: all sketches sort their parts in the same global order, by frequency. Two sketches that
    differ in d parts must share one of their first d + 1, so each can skip its last ``n_spare`` parts.
    """
    shared_parts = _find_shared_parts(sketches)
    rarest_first = sort_array(collect_list(struct("n_entries", "part", "least")))
    ranked = materialize_and_release(
        shared_parts.groupBy("entry").agg(rarest_first["least"].alias("leaders"))
    )
    prefix = F.slice(
        "leaders", 1, greatest(F.size("leaders") - col("n_spare"), lit(0)).cast("int")
    )
    tile_size = greatest(
        least(lit(tile_rows), floor(_TILE_BYTES / octet_length("sketch"))), lit(1)
    )
    members = materialize_and_release(
        sketches.join(ranked, "entry")
        .withColumn("leader", explode(array_distinct(prefix)))
        .select(
            struct("band", "leader").alias("circle"),
            "digest",
            "node",
            "n_shingles",
            "sketch",
        )
        .withColumn("tile_size", tile_size)
    )
    bucket_sizes = members.groupBy("circle").agg(
        F.count("*").alias("n_members"), F.min("node").alias("first_node")
    )
    sized_members = lookup(
        members, bucket_sizes.where("n_members > 1"), ["circle"], frequency="n_members"
    )
    return materialize(sized_members.where("n_members IS NOT NULL"))


def _find_shared_parts(sketches: DataFrame) -> DataFrame:
    """Return ``entry`` and ``part`` for shared parts, with each part's ``n_entries`` and minimum entry (``least``).

    Parts are shuffled once. To avoid skew, the most frequent parts skip the shuffle and get their aggregates through a
    broadcast join. They are identified from a sample, which affects load balancing but never the result.
    """
    part = explode("parts").alias("part")
    aggregates = {"n_entries": F.count("*"), "least": F.min("entry")}
    sampled = sketches.where(
        uniform(0, "frequent parts", "entry") < _SAMPLE_FRACTION
    ).select(part)
    counts = sampled.groupBy("part").count().where("count > 1")
    frequent_parts = broadcast(
        materialize(
            counts.orderBy(desc("count")).limit(_MAX_FREQUENT_PARTS).select("part")
        )
    )
    parts = sketches.select("entry", part)
    frequent_stats = parts.join(frequent_parts, "part", "left_semi").groupBy("part")
    frequent_stats = frequent_stats.agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    rare_parts = parts.join(frequent_parts, "part", "left_anti")
    rare_parts = rare_parts.withColumns(
        {name: agg.over(Window.partitionBy("part")) for name, agg in aggregates.items()}
    )
    return (
        parts.join(broadcast(frequent_stats), "part")
        .unionByName(rare_parts)
        .where("n_entries > 1")
    )


def _find_verified_components(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each ``node`` connected to a smaller one by verified edges to its component's minimum node, ``root``."""
    checked_pairs = _close_pairs(_build_initial_tiles(members), similarity, quota=1)
    roots = find_connected_components(_verified(checked_pairs, texts, similarity))
    quota = 1
    while True:
        quota *= _QUOTA_GROWTH
        pairs = _close_pairs(
            _build_unconnected_tiles(members, roots), similarity, quota
        )
        edges = SizedTable.of(
            _verified(
                pairs.join(checked_pairs, ["a", "b"], "left_anti"), texts, similarity
            )
        )
        if edges.n_rows:
            roots = find_connected_components(edges.frame.union(roots))
        if pairs.where("has_more").isEmpty():
            return roots
        checked_pairs = checked_pairs.union(pairs)


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Split each bucket into tiles, replicating its first member to every tile."""
    n_slices = _n_slices("n_members")
    slices = when(
        col("node") == col("first_node"), _all_slice_indices(n_slices)
    ).otherwise(array(_hashed_slice_index(n_slices)))
    role_columns = {"root": col("node"), "asks": lit(True), "answers": lit(True)}
    return members.withColumn("row", explode(slices)).withColumns(
        {"tile": xxhash64("circle", "row"), **role_columns}
    )


def _build_unconnected_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles that pair the members outside a bucket's largest component with every member of the bucket."""
    labeled = materialize(
        members.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    component_sizes = labeled.groupBy("circle", "root").count()
    bucket_stats = component_sizes.groupBy("circle").agg(
        F.max(struct("count", "root"))["root"].alias("main_root"),
        (F.sum("count") - F.max("count")).alias("n_outside"),
        F.sum("count").alias("n_rows"),
    )
    unresolved = lookup(
        labeled, bucket_stats.where("n_outside > 0"), ["circle"], frequency="n_rows"
    ).where("n_outside > 0")
    n_rows = _n_slices("n_outside")
    n_columns = _n_slices("n_members")
    probe_side = unresolved.where("root != main_root").withColumns(
        {"row": _hashed_slice_index(n_rows), "asks": lit(True)}
    )
    build_side = unresolved.withColumns(
        {"column": _hashed_slice_index(n_columns), "asks": lit(False)}
    )
    return (
        probe_side.withColumn("column", explode(_all_slice_indices(n_columns)))
        .unionByName(build_side.withColumn("row", explode(_all_slice_indices(n_rows))))
        .withColumns(
            {"tile": xxhash64("circle", "row", "column"), "answers": ~col("asks")}
        )
    )


def _n_slices(count: str) -> Column:
    return ceil(col(count) / col("tile_size"))


def _hashed_slice_index(n_slices: Column) -> Column:
    return pmod(xxhash64("node"), n_slices)


def _all_slice_indices(n_slices: Column) -> Column:
    return sequence(lit(0).cast("long"), n_slices - 1)


def _close_pairs(
    tiles: DataFrame, similarity: SimilarityConfig, quota: int
) -> DataFrame:
    """Return up to ``quota`` candidates ``b`` per tile for each probe node ``a``; ``has_more`` flags truncation."""

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        pairs = (
            pair
            for _, tile in groupby(rows, itemgetter(0, 1))
            for pair in _find_candidate_pairs(tile, similarity, quota)
        )
        for chunk in batched(pairs, _OUTPUT_BATCH_ROWS):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=_PAIRS_SCHEMA)

    partitioned = (
        tiles.withColumn("band", col("circle.band"))
        .select(*_TILE_COLUMNS)
        .repartition("tile")
    )
    candidates = partitioned.sortWithinPartitions("tile", "band").mapInArrow(
        compare_tiles, from_arrow_schema(_PAIRS_SCHEMA)
    )
    return materialize(
        candidates.groupBy("a", "b").agg(
            F.min("tile").alias("tile"), F.max("has_more").alias("has_more")
        )
    )


def _find_candidate_pairs(
    members: Iterable[tuple], similarity: SimilarityConfig, quota: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield pairs that pass the size and Hamming filters. Smaller nodes come first, so one edge per node forms a tree."""
    _, (tile, *_), *columns, sketches = zip(*members)
    node, root, size, is_probe, is_build = map(np.array, columns)
    bits = np.frombuffer(b"".join(sketches), np.uint32).reshape(len(node), -1)
    for probe_idx in np.flatnonzero(is_probe):
        size_compatible = similarity.allows(
            abs(size - size[probe_idx]), size + size[probe_idx]
        )
        build_indices = np.flatnonzero(
            is_build & size_compatible & (root != root[probe_idx])
        )
        distance = np.bitwise_count(bits[build_indices] ^ bits[probe_idx]).sum(
            axis=1, dtype=np.int64
        )
        is_close = similarity.allows(distance, size[build_indices] + size[probe_idx])
        candidates = node[build_indices[is_close]]
        for candidate in candidates[
            np.lexsort((candidates, distance[is_close], candidates > node[probe_idx]))[
                :quota
            ]
        ].tolist():
            yield int(node[probe_idx]), candidate, tile, len(candidates) > quota


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs ``a``, ``b`` that meet the Jaccard threshold. Joining per tile limits skew from high-degree nodes."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=2)(similarity.shingles)
        for batch in batches:
            shingle_sets = (
                (get_shingles(a.as_py()), get_shingles(b.as_py()))
                for a, b in zip(batch["text_a"], batch["text_b"])
            )
            is_similar = [
                similarity.allows(len(a) + len(b) - 2 * len(a & b), len(a) + len(b))
                for a, b in shingle_sets
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    text_a, text_b = (
        texts.selectExpr(f"node AS {side}", f"binary(text) AS text_{side}")
        for side in "ab"
    )
    candidate_texts = pairs.select("b", "tile").distinct().join(text_b, "b")
    return (
        pairs.join(text_a, "a")
        .join(candidate_texts, ["b", "tile"])
        .mapInArrow(verify_batches, "a long, b long")
    )
