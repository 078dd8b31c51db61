"""Synthetic documents for tests."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key rank document block position size shard slot kept host fingerprint root n_words n_removed line cuts case "
    "content start length offset copy_no _key _part _arrival odd.name"
).split()

_SYLLABLES = "ka lo mi Tur en sha ri vö na pe dus qui".split()


class Corpus:
    """Rows of ``(doc_id, text)`` or ``(doc_id, text, source)``, stored as a three-file ``documents`` Parquet table."""

    def __init__(self, spark, rows, folder):
        self.spark = spark
        self.folder = str(folder)
        self.rows = [row[:2] for row in rows]
        columns = {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "source": pa.array(
                [row[2] if len(row) > 2 else None for row in rows], pa.string()
            ),
            "n_chars": pa.array(
                [None if row[1] is None else len(row[1]) for row in rows], pa.int64()
            ),
        }
        table = pa.table(
            columns
            | {
                name: pa.array([name] * len(rows), pa.string())
                for name in CLASHING_COLUMNS
            }
        )
        (folder / "documents.parquet").mkdir()
        for partition in range(3):
            row_indices = pa.array(range(partition, len(rows), 3), pa.int64())
            pq.write_table(
                table.take(row_indices),
                folder / "documents.parquet" / f"part-{partition}.parquet",
            )
        self.docs = spark.read.parquet(str(folder / "documents.parquet"))

    def run(self, job, *args):
        return job(self.spark, self.folder, *args)


def prose(seed, n_words):
    """Generate seeded random text with about twelve words per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 10 + [", ", ".\n"]) for word in words
    ).rstrip()


def make_edge_case_rows():
    passage = prose("passage", 60)
    duplicate_text = prose("copied", 300)
    long_text = prose("long", 12_000)
    rows = [(100 + i, prose(i, 25 + 9 * i)) for i in range(12)]
    rows += [(200 + i, duplicate_text) for i in range(20)]
    rows += [
        (300 + i, f"{prose(-i, 30)} {passage}\n{prose(i + 0.5, 30)}")
        for i in range(1, 5)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "two WORDS"),
        (
            6,
            "no break   em　 \x85 \x1c\x00 nul 😀😀 漢字 é İΣ  \n\n<|endoftext|>\n\n x's 'll",
        ),
        (7, "echo " * 400),
        (8, "echo " * 30 + "stop"),
        (9, "a" * 300),
        (10, "a" * 51 + "é"),
        (11, "\n".join([prose("line", 9)] * 6)),
        (12, passage.replace(" ", "  \t")),
        (13, duplicate_text.upper()),
        (14, duplicate_text + " extra"),
        (15, f" {passage[:200]} break {passage[150:]} "),
        (-7, long_text),
        (2**62, long_text[20_000:60_000]),
        (None, duplicate_text),
        (None, prose("nameless", 40)),
        (None, prose("nameless", 40)),
        (None, None),
        (400, prose("twice", 40)),
        (400, prose("twice", 40)),
        (401, prose("one id", 40)),
        (401, prose("one id", 40) + " " + prose("other text", 40)),
    ]
    random.Random(0).shuffle(rows)
    return [(*row, [None, "a", "b", "b"][i % 4]) for i, row in enumerate(rows)]


def assert_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    assert Counter(map(tuple, df.collect())) == Counter(map(tuple, expected))
