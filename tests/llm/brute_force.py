"""Brute-force reference implementations of the corpus operators, over lists of ``(doc_id, text)``."""

from __future__ import annotations

import hashlib
import math
import os
import re
import struct
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def utf8(text):
    return (text or "").encode()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def rank(doc_id):
    return math.inf if doc_id is None else doc_id


def token_ids(tokenizer, text):
    return tokenizer.model.encode(text or "", add_special_tokens=False).ids


def id_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def sliding_windows(sequence, width):
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def duplicate_span_masks(rows, width):
    """Yield a mask per ``(doc_id, sequence)`` covering the windows that also occur in a document with a smaller ID."""
    min_rank_by_window = {}
    for doc_id, sequence in rows:
        for window in sliding_windows(sequence, width):
            min_rank_by_window[window] = min(
                min_rank_by_window.get(window, math.inf), rank(doc_id)
            )
    for doc_id, sequence in rows:
        mask = [False] * len(sequence)
        for start, window in enumerate(sliding_windows(sequence, width)):
            if min_rank_by_window[window] < rank(doc_id):
                mask[start : start + width] = [True] * width
        yield mask


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def fingerprint(text, width=3):
    tokens = utf8(text).lower().split()
    shingles = sliding_windows(tokens, min(width, len(tokens))) if tokens else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    roots = {}
    for root in sorted(nodes):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in roots:
                roots[node] = root
                frontier += [
                    other
                    for other in nodes
                    if other not in roots and has_edge(node, other)
                ]
    return roots


def quality_counts(text):
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)`` for a text."""
    all_words = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(all_words, 8))
    repeat_starts = [
        start
        for start, ngram in enumerate(sliding_windows(all_words, 8))
        if ngram_counts[ngram] > 1
    ]
    n_repeat = len({start + offset for start in repeat_starts for offset in range(8)})
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(all_words) < 20 or 100 * n_repeat > 30 * len(all_words)
    return (
        len(all_words),
        sum(map(len, all_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def periodic_runs(sequence, min_repeats=4, min_words=6):
    """Return periodic runs as ``(start, length, period)`` by comparing the sequence with shifted copies of itself."""
    codes = np.unique(np.array(sequence, dtype=object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(codes) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(np.r_[False, codes[period:] == codes[:-period], False])
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end - start + period >= max(min_words, min_repeats * period):
                period_by_span.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def remove_runs(sequence, runs):
    drop_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return [token for index, token in enumerate(sequence) if index not in drop_indices]


def merkle_leaf(*fields):
    return sha256(
        utf8(
            "".join(
                "-" if field is None else f"{len(utf8(str(field)))}:{field}"
                for field in fields
            )
        )
    )


def merkle_tree(leaves, fan_out=8):
    """Return the Merkle root and each leaf's inclusion proof: the left and right sibling hashes at every level."""
    nodes, proofs, leaves_per_node = list(leaves), [[] for _ in leaves], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_idx, proof in enumerate(proofs):
            group_idx, offset = divmod(leaf_idx // leaves_per_node, fan_out)
            proof.append(
                (
                    "".join(groups[group_idx][:offset]),
                    "".join(groups[group_idx][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            sha256("".join(group).encode()) for group in groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def manifest(entries, fan_out=8):
    """Build ``(doc_id, leaf, subroot, root, proof)`` manifest rows from ``(doc_id, group, leaf)`` entries."""
    names = sorted(
        {group for _, group, _ in entries},
        key=lambda name: (name is not None, utf8(name)),
    )
    groups = [
        sorted(
            (rank(doc_id), leaf, doc_id)
            for doc_id, group, leaf in entries
            if group == name
        )
        for name in names
    ]
    subtrees = [
        merkle_tree([leaf for _, leaf, _ in group], fan_out) for group in groups
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (doc_id, leaf, subroot, root, (*leaf_proof, *subroot_proof))
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for (_, leaf, doc_id), leaf_proof in zip(group, leaf_proofs)
    ]


def shingle_set(text, width):
    tokens = tuple(words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")))
    return set(sliding_windows(tokens, min(width, len(tokens)))) if tokens else set()


def jaccard_groups(rows, width, threshold_pct):
    """Return ``(doc_id, n_shingles, component_id, group_size)`` for each row, using all-pairs Jaccard similarity."""
    shingle_sets = [shingle_set(text, width) for _, text in rows]
    group_by_row = [{index} for index in range(len(rows))]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and j not in group_by_row[i]
            and 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b))
        ):
            merged = group_by_row[i] | group_by_row[j]
            for member in merged:
                group_by_row[member] = merged
    component_ids = [
        min((rows[member][0] for member in group), key=rank) for group in group_by_row
    ]
    return [
        (row[0], len(shingles), component_id, len(group))
        for row, shingles, component_id, group in zip(
            rows, shingle_sets, component_ids, group_by_row
        )
    ]


def is_within_edit_distance(a, b, max_edits):
    """Return whether the edit distance is at most ``max_edits``, trying each edit operation at the first mismatch."""
    if a == b or abs(len(a) - len(b)) > max_edits or max_edits == 0:
        return a == b
    prefix_len = len(os.path.commonprefix([a, b]))
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )
