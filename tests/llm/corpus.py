"""Small test corpora. All languages, words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import length, lit

from daypanel.sources.storage import create_small_df

SYLLABLES = {
    "aa": "ka ti lo mu ra sen pi vo".split(),
    "bb": "sch ung ber ei öl tz ach en".split(),
    "cc": "жа ри ко му ле да ны со".split(),
}

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row digest words lines kept score votes component_id hub band weight length start ids rank "
    "group label draw found removed n_removed_lines is_target chunk matches item threshold"
).split()


def generate_text(seed: int, n_words: int, lang: str = "aa", per_line: int = 12) -> str:
    """Generate seeded random text with one sentence per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    lines = (" ".join(words[i : i + per_line]) for i in range(0, n_words, per_line))
    return "\n".join(f"{line.capitalize()}." for line in lines)


LONG_TEXT = generate_text(999, 40_000)

# Nulls, empty and blank texts, special characters, a very long text, and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r \n"),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "É é é \x00 😀 <|endoftext|> 日本語\r\n\r\n"),
    (9007, "123 456 !!!"),
    (9008, LONG_TEXT),
    (9009, "x" * 20_000),
    (9010, generate_text(10_001, 60)),
    (9010, generate_text(10_001, 60)),
    (9011, generate_text(10_002, 60)),
    (9011, generate_text(10_003, 60)),
    (None, generate_text(10_004, 60)),
    (None, None),
    (-5, generate_text(10_005, 60)),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang])`` tuples.

    Extra columns are added to test for name collisions with the operators' internal columns.
    """
    padded_rows = [(*row, None)[:3] for row in rows]
    docs_df = create_small_df(
        spark, padded_rows, "doc_id long, text string, lang string"
    ).repartition(3)
    colliding_columns = {name: lit("extra") for name in COLLIDING_COLUMN_NAMES}
    return docs_df.withColumns(
        {"n_chars": length("text").cast("long"), **colliding_columns}
    )


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    return {row.doc_id: row for row in df.collect()}


def in_order(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(words: list[str], shingle_size: int = 5) -> set[tuple[str, ...]]:
    n_shingles = max(len(words) - shingle_size + 1, min(len(words), 1))
    return {tuple(words[i : i + shingle_size]) for i in range(n_shingles)}


def unpack(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
