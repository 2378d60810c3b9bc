"""Made-up texts and plain-Python statements that the corpus tests compare with."""

from __future__ import annotations

import os
import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lowered(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def prose(seed: int, n: int, vocabulary: int = 3000) -> list[str]:
    """Random made-up words."""
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, rows):
    """A document table of (doc_id, text[, source]) rows."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


#: Rows that any job must take: null, empty and blank texts, repeats, wide characters, one very long word.
ODD_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r "),
    (903, "one two"),
    (904, "One  TWO"),
    (905, "one two"),
    (905, "one two"),
    (906, "naïve 𝒳𝒴   words here 💡"),
    (907, "x" * 300_000),
    (908, "the same line\nthe same line\n\nthe same line\n" * 5),
]


def tokenizer_file() -> str:
    """The tokenizer file that the jobs use, from the folder named by TOKENIZER_DIR."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from plantwatch.llm.tokens import vocabulary_path

    return vocabulary_path()
