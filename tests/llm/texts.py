"""Synthetic text data for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  they'll\n\n  we'VE 12345 <|endoftext|>  ",
    "Größe naïve 日本語 \U0001f600‍\U0001f525 ١٢٣ é\x00\x1c\x1f\x85  ﻿ end",
]

_SYLLABLES = "ka lo mi ne su ta ri po ve da fu ge bi zo xa ju".split()
_COMMON_WORDS = "the of and to in a is that it for".split()


def generate_words(n_words: int, seed: int) -> list[str]:
    """Generate random pseudo-words mixed with about 30% English stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]


def replace_random_words(words: list[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with new, unique words at ``n_edits`` random positions."""
    edit_positions = set(random.Random(seed).sample(range(len(words)), n_edits))
    return [
        f"new{seed}x{position}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | list[str] | None]]
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame. Each text may be a string or a list of words."""
    text_rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return make_df(spark, "doc_id BIGINT, text STRING", text_rows)
