"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
from pathlib import Path

import numpy as np
from pyspark.sql.functions import create_map, lit

from playloom.llm.corpus import SCHEMAS, WORD_PATTERN
from playloom.sources.tables import create_small_table

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "draw",
    "key",
    "size",
    "bucket",
    "content",
    "group",
    "kept",
    "copies",
    "scan",
    "spans",
    "a.b",
)


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def random_words(seed, count: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


def text_from(*parts) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(words: list[str], positions, prefix="x") -> list[str]:
    return [f"{prefix}{i}" if i in positions else word for i, word in enumerate(words)]


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def make_document(doc_id, text, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    return create_small_table(
        spark, [make_document(*row) for row in rows], SCHEMAS["documents"]
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMNS}
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long text, extreme IDs, and duplicate rows and IDs."""
    return [
        (None, text_from(random_words("no id", 60))),
        (None, None, None, None),
        (-(2**63), text_from(random_words("least", 70)), None, None),
        (2**63 - 1, text_from(random_words("least", 70)), "de", None),
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "Ünï cödé 🎵 İ\x00  x"),
        (5, text_from(random_words("long", 120_000))),
        *[(6, text_from(random_words("twice", 80)))] * 3,
        (7, text_from(random_words("one", 60))),
        (7, text_from(random_words("other", 60))),
    ]


def embeddings(spark, rows, element_type: str = "float"):
    """Create an embeddings DataFrame from ``(vec_id, vector, label)`` rows."""
    return create_small_table(
        spark, rows, SCHEMAS["embeddings"].replace("float", element_type)
    )


def random_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(count, dimensions))
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def inner(left, right):
    """Return the dot product, treating the shorter vector as zero-padded."""
    return sum(x * y for x, y in zip(left, right))


def invalid_embeddings() -> list[tuple]:
    vectors = (
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("inf")],
        [-float("inf")],
    )
    return [
        (None, [1.0, 1.0], 0),
        *((1000 + i, vector, 0) for i, vector in enumerate(vectors)),
    ]
