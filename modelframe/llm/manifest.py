"""Merkle manifests: a root digest that commits to the whole corpus, plus an inclusion proof for each row.

Leaves are appended in order. A subtree stays pending until all its siblings are added, and each completed sibling group
extends the proofs of the leaves below it. Tasks build subtrees for aligned blocks of leaves. The block roots are then
combined recursively in the same way, and their proofs are appended to those of their leaves.

A proof (the ``witness`` column) lists the sibling digests ``before`` and ``after`` the row's node at each level, from
the leaf up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    sha2,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelframe.llm.rows import optional_text
from modelframe.operators.joins import lookup
from modelframe.operators.ordering import with_running_totals
from modelframe.runtime import materialize, ship_package, materialize_parquet

_APPENDED_SCHEMA = (
    "tree binary, position long, size long, name binary, doc_id long, leaf string, "
    "witness array<struct<before: string, after: string>>, top string"
)
_OUTPUT_BATCH_ROWS = 2048

MerkleProof = list[tuple[str, str]]


@dataclass(frozen=True)
class ManifestLayout:
    """Configuration for the columns a manifest hashes and the shape of its trees.

    A leaf is the SHA-256 of ``fields``, each encoded as its byte length, a colon and its text, or as ``-`` if null or
    missing. Each value of the ``group`` column gets its own tree. An internal node is the SHA-256 of the concatenated
    hex digests of up to ``fan_out`` children. A task builds ``block_levels`` levels at a time, which does not affect
    any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fan_out: int = 8
    block_levels: int = 3

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "A node has room for at least two children, and a block has at least one level."
            )

    @property
    def block_leaves(self) -> int:
        return self.fan_out**self.block_levels


class _Subtree(NamedTuple):
    digest: str
    witnesses: list[MerkleProof]


class MerkleTreeBuilder:
    """Incrementally builds a fixed-height Merkle tree, holding fewer than ``fan_out`` pending subtrees per level."""

    def __init__(self, fan_out: int, height: int) -> None:
        self._fan_out, self._height = fan_out, height
        self._open: list[list[_Subtree]] = [[] for _ in range(height + 1)]

    def append(self, leaf: str) -> MerkleProof:
        """Add a leaf and return its proof, which later calls extend in place and ``close`` completes."""
        proof: MerkleProof = []
        self._attach(0, _Subtree(leaf, [proof]))
        return proof

    def close(self) -> str:
        """Finalize the partial sibling group at each level and return the root digest."""
        for level in range(self._height):
            if self._open[level]:
                self._complete(level)
        (root,) = self._open[-1]
        return root.digest

    def _attach(self, level: int, subtree: _Subtree) -> None:
        self._open[level].append(subtree)
        if len(self._open[level]) == self._fan_out:
            self._complete(level)

    def _complete(self, level: int) -> None:
        siblings, self._open[level] = self._open[level], []
        digests = [subtree.digest for subtree in siblings]
        for index, sibling in enumerate(siblings):
            step = "".join(digests[:index]), "".join(digests[index + 1 :])
            for proof in sibling.witnesses:
                proof.append(step)
        parent_digest = hashlib.sha256("".join(digests).encode()).hexdigest()
        self._attach(
            level + 1,
            _Subtree(
                parent_digest,
                [proof for subtree in siblings for proof in subtree.witnesses],
            ),
        )


def build_manifest(
    docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Return each row's ``doc_id``, ``leaf``, group ``subroot``, corpus ``root`` and inclusion proof (``witness``).

    Leaves are sorted by id within a group, and subroots by the bytes of the group value, nulls first. A single node is
    its own root. Unlike in other operators, null and empty texts are distinct and bytes are hashed as stored. Null ids
    sort last, rows sharing an id are ordered by leaf digest, and each duplicate row gets its own position. Columns not
    named in the layout are ignored, and empty input produces empty output.
    """
    ship_package(docs.sparkSession)
    # The prefix byte makes a null group sort before an empty one.
    tree_key = coalesce(
        concat(lit(b"\x01"), optional_text(docs, layout.group).cast("binary")), lit(b"")
    )
    leaves = materialize(
        docs.select(
            tree_key.alias("tree"), lit(b"").alias("name"), *_leaf_columns(docs, layout)
        )
    )
    leaf_proofs, subroots = _build_trees(
        _with_leaf_positions(leaves, col("doc_id").asc_nulls_last(), col("leaf")),
        layout,
    )
    subroot_leaves = subroots.selectExpr(
        "X'' AS tree", "tree AS name", "bigint(NULL) AS doc_id", "top AS leaf"
    )
    subroot_proofs, _ = _build_trees(
        _with_leaf_positions(subroot_leaves, col("name")), layout
    )
    subroot_proofs = subroot_proofs.selectExpr(
        "name AS tree", "witness AS rest", "top AS root"
    )
    subroot_proofs = subroot_proofs.join(leaves.groupBy("tree").count(), "tree")
    return lookup(leaf_proofs, subroot_proofs, ["tree"], frequency="count").selectExpr(
        "doc_id", "leaf", "top AS subroot", "root", "concat(witness, rest) AS witness"
    )


def verify_manifest(
    manifest: DataFrame, docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Verify each entry against ``docs``, adding ``found_leaf``, the recomputed ``folded_root`` and ``verified``.

    An entry matches a row with the same leaf, falling back to the row from ``find_unlisted_rows`` with the same id and
    the smallest leaf. If neither exists, both digests are null and ``verified`` is false. A single row verifies all of
    its exact duplicates in the manifest.
    """
    expected = _distinct_leaves(manifest)
    actual = materialize(_distinct_leaves(docs.select(*_leaf_columns(docs, layout))))
    fallback_leaves = (
        actual.join(expected, "leaf", "left_anti")
        .groupBy("doc_id")
        .agg(F.min("leaf").alias("found_leaf"))
    )
    missing = lookup(
        expected.join(actual, "leaf", "left_anti"), fallback_leaves, ["doc_id"]
    )
    changes = missing.select("leaf", "found_leaf", lit(True).alias("_lost"))
    return (
        lookup(manifest, changes, ["leaf"])
        .withColumn(
            "found_leaf", when(col("_lost"), col("found_leaf")).otherwise(col("leaf"))
        )
        .withColumn(
            "folded_root", compute_root_from_proof(col("found_leaf"), col("witness"))
        )
        .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
        .drop("_lost")
    )


def find_unlisted_rows(
    manifest: DataFrame, docs: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> DataFrame:
    """Return the distinct ``doc_id`` and ``leaf`` of rows added or changed since the manifest was built."""
    actual = _distinct_leaves(docs.select(*_leaf_columns(docs, layout)))
    return actual.join(_distinct_leaves(manifest), "leaf", "left_anti").select(
        "doc_id", "leaf"
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all sibling digests in a proof, ordered from the leaf up and from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        ),
        256,
    )


def _leaf_columns(docs: DataFrame, layout: ManifestLayout) -> list[Column]:
    values = [optional_text(docs, name) for name in layout.fields]
    length_prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    encoded = [coalesce(value, lit("-")) for value in length_prefixed]
    return [
        col("doc_id").cast("long").alias("doc_id"),
        sha2(concat(*encoded), 256).alias("leaf"),
    ]


def _distinct_leaves(df: DataFrame) -> DataFrame:
    return df.select("doc_id", "leaf").distinct()


def _with_leaf_positions(leaves: DataFrame, *order_by: Column) -> DataFrame:
    """Add each leaf's zero-based ``position`` in its tree and the tree's ``size``."""
    numbered = with_running_totals(leaves, order_by, {"count": lit(1)}, by=["tree"])
    return numbered.selectExpr(
        "tree", "count - 1 AS position", "count_total AS size", "name", "doc_id", "leaf"
    )


def _build_trees(
    leaves: DataFrame, layout: ManifestLayout
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered leaves with their proof (``witness``) and root (``top``), and each ``tree`` with its root."""
    block_size = layout.block_leaves
    schema = StructType.fromDDL(_APPENDED_SCHEMA)
    block = expr(f"position div {block_size}")
    sorted_leaves = leaves.repartition("tree", block).sortWithinPartitions(
        "tree", "position"
    )
    build_blocks = partial(
        _append_blocks, layout=layout, schema=to_arrow_schema(schema)
    )
    leaf_proofs = materialize_parquet(sorted_leaves.mapInArrow(build_blocks, schema))
    block_roots = leaf_proofs.where(f"position % {block_size} = 0")
    final_roots = block_roots.where(f"size <= {block_size}").select("tree", "top")
    pending_roots = block_roots.where(f"size > {block_size}")
    if pending_roots.isEmpty():
        return leaf_proofs, final_roots
    n_blocks = expr(f"(size + {block_size - 1}) div {block_size}")
    next_tier = pending_roots.withColumns(
        {"position": block, "size": n_blocks, "leaf": col("top")}
    )
    upper_proofs, upper_roots = _build_trees(next_tier.select(leaves.columns), layout)
    upper_proofs = upper_proofs.selectExpr(
        "tree", "position AS block", "witness AS rest", "top AS root"
    )
    joined = lookup(
        leaf_proofs.withColumn("block", block),
        upper_proofs,
        ["tree", "block"],
        frequency=str(block_size),
    )
    merged_columns = {
        "witness": coalesce(concat("witness", "rest"), "witness"),
        "top": coalesce("root", "top"),
    }
    return joined.withColumns(merged_columns).select(
        leaf_proofs.columns
    ), final_roots.union(upper_roots)


def _append_blocks(
    batches: Iterable[pa.RecordBatch], layout: ManifestLayout, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def generate_proof_rows() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (_, size), tree_rows in groupby(rows, itemgetter(0, 2)):
            height = sum(
                layout.fan_out**level < size for level in range(layout.block_levels)
            )
            for _, block_rows in groupby(
                tree_rows, lambda row: row[1] // layout.block_leaves
            ):
                builder = MerkleTreeBuilder(layout.fan_out, height)
                buffered_rows = [(*row, builder.append(row[-1])) for row in block_rows]
                block_root = builder.close()
                yield from ((*row, block_root) for row in buffered_rows)

    for rows in batched(generate_proof_rows(), _OUTPUT_BATCH_ROWS):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)
