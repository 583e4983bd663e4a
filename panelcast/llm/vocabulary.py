"""A byte-level BPE vocabulary: its rank file and pre-tokenization pattern."""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from pathlib import Path

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern for the rank files. Each match is a pre-token and is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The number of characters after a pre-token that can affect where it ends.
LOOKAHEAD = 2


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the rank of each byte sequence from a local ``.tiktoken`` file, by default the one in ``$TOKENIZER_DIR``.

    A rank is both a token's id and its merge priority.
    """
    rank_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    lines = filter(None, map(bytes.split, rank_file.read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(
            f"{rank_file} is no byte-level vocabulary: it lacks a single byte."
        )
    return ranks


def broadcast_encoder(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Broadcast[tiktoken.Encoding]:
    """Broadcast an encoder for counting tokens in tasks, so each Python worker initializes it only once."""
    encoder = tiktoken.Encoding(
        "panelcast",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=dict(ranks),
        special_tokens={},
    )
    return spark.sparkContext.broadcast(encoder)
