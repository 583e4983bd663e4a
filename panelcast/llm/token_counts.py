"""Incremental token counts, updated after edits without re-encoding the whole document.

Each document stores a segment tree over its pre-tokens. A leaf is a short run of whole pre-tokens, and every node
stores the character and token counts of its subtree. An edit locates the affected leaves by their character sums,
re-encodes only those and any context that could merge with them, and updates the sums on their paths to the root.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.blocks import map_rows
from panelcast.llm.vocabulary import LOOKAHEAD, SPLIT_PATTERN, broadcast_encoder

LEAF_PRE_TOKENS = 32

# When insertions grow a leaf beyond this size, the tree is rebuilt with more leaves.
_MAX_LEAF_PRE_TOKENS = 4 * LEAF_PRE_TOKENS

_CACHED_PRE_TOKENS = 1 << 18

_TREE_SCHEMA = "doc_id BIGINT, text STRING, n_tokens BIGINT, char_sums ARRAY<INT>, token_sums ARRAY<INT>"
_EDIT = ("edit_no", "position", "n_deleted", "text")

_SPLIT = regex.compile(SPLIT_PATTERN)

TokenCounter = Callable[[str], int]


def build_count_trees(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Build each document's tree as (doc_id, text, n_tokens, char_sums, token_sums), to store and edit later.

    A null text is treated as empty and has no tokens. Every input row produces one output row, including duplicates
    and null ids. Other columns are ignored, and empty input produces empty output.
    """
    encoder = broadcast_encoder(docs.sparkSession, ranks)

    def build_trees(rows):
        count_tokens = make_token_counter(encoder.value)
        return (
            CountTree.of(row["text"] or "", count_tokens).as_row(row["doc_id"])
            for row in rows
        )

    return map_rows(docs.select("doc_id", "text"), build_trees, _TREE_SCHEMA)


def apply_edits(
    trees: DataFrame, edits: DataFrame, ranks: Mapping[bytes, int]
) -> DataFrame:
    """Apply ``edits`` to ``trees``, adding ``n_edits`` and ``n_reencoded`` (the number of re-encoded characters).

    ``edits`` has columns (doc_id, edit_no, position, n_deleted, inserted); others are ignored. A document's edits are
    ordered by edit_no, with nulls first and ties broken by the other columns, and each applies to the result of the
    previous one. Positions are zero-based code point offsets, clamped to the text. A null position means the end of
    the text, a null n_deleted means 0, and a null insertion is empty. Duplicate edit rows are applied once. Edits with
    unknown or null ids are ignored, and trees that share an id each receive its edits. Edits are streamed, so there
    is no limit per document.
    """
    encoder = broadcast_encoder(trees.sparkSession, ranks)
    valid_edits = edits.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", *_EDIT[:-1], F.col("inserted").alias("text")
    )
    trees_and_edits = (
        trees.select("doc_id", "text", "char_sums", "token_sums")
        .unionByName(valid_edits, allowMissingColumns=True)
        .repartition(F.coalesce("doc_id", F.xxhash64("text")))
        .sortWithinPartitions("doc_id", F.col("char_sums").isNull(), *_EDIT)
    )

    def update_trees(rows):
        count_tokens = make_token_counter(encoder.value)
        # Rows with a null id are separate documents, so each gets a unique grouping key.
        for _, doc_rows in groupby(
            rows, lambda row: object() if row["doc_id"] is None else row["doc_id"]
        ):
            doc_trees, last_edit, n_edits = [], None, 0
            for row in doc_rows:
                if row["char_sums"] is not None:
                    doc_trees.append(
                        CountTree(row["text"], row["char_sums"], row["token_sums"])
                    )
                elif (current_edit := itemgetter(*_EDIT)(row)) != last_edit:
                    last_edit, n_edits = current_edit, n_edits + 1
                    for tree in doc_trees:
                        position = (
                            len(tree.text)
                            if row["position"] is None
                            else row["position"]
                        )
                        tree.edit(
                            position,
                            row["n_deleted"] or 0,
                            row["text"] or "",
                            count_tokens,
                        )
            yield from (
                (*tree.as_row(row["doc_id"]), n_edits, tree.n_reencoded)
                for tree in doc_trees
            )

    return map_rows(
        trees_and_edits,
        update_trees,
        f"{_TREE_SCHEMA}, n_edits BIGINT, n_reencoded BIGINT",
    )


def make_token_counter(encoder: tiktoken.Encoding) -> TokenCounter:
    """Return an LRU-cached function that counts the tokens in a pre-token."""
    return lru_cache(_CACHED_PRE_TOKENS)(
        lambda pre_token: len(encoder.encode_ordinary(pre_token))
    )


@dataclass
class CountTree:
    """A text and its segment tree. The root is node 1, node ``i`` has children ``2i`` and ``2i + 1``, leaves are last."""

    text: str
    char_sums: list[int]
    token_sums: list[int]
    n_reencoded: int = 0

    @classmethod
    def of(cls, text: str, count_tokens: TokenCounter) -> CountTree:
        """Build a tree by encoding the full text."""
        char_counts, token_counts = _build_leaves(
            _SPLIT.findall(text, concurrent=False), LEAF_PRE_TOKENS, count_tokens
        )
        return cls(text, _build_sum_tree(char_counts), _build_sum_tree(token_counts))

    @property
    def n_tokens(self) -> int:
        """The total token count of the text."""
        return self.token_sums[1]

    def as_row(self, doc_id: int | None) -> tuple:
        """Serialize the tree to a row matching ``_TREE_SCHEMA``."""
        return doc_id, self.text, self.n_tokens, self.char_sums, self.token_sums

    def edit(
        self, position: int, n_deleted: int, inserted: str, count_tokens: TokenCounter
    ) -> None:
        """Replace ``n_deleted`` characters at ``position`` with ``inserted``."""
        start = min(max(position, 0), len(self.text))
        end = min(start + max(n_deleted, 0), len(self.text))
        first_leaf, scan_start = self._leaf_at(max(start - LOOKAHEAD, 0))
        self.text = self.text[:start] + inserted + self.text[end:]
        length_delta = len(inserted) - (end - start)

        # The pattern has no lookbehind: once a pre-token ends at the start of an unedited leaf, the rest is unchanged.
        pre_tokens, end_leaf = [], len(self.char_sums)
        for match in _SPLIT.finditer(self.text, scan_start):
            pre_tokens.append(match[0])
            self.n_reencoded += len(match[0])
            if end <= (old_end := match.end() - length_delta) < self.char_sums[1]:
                leaf, leaf_start = self._leaf_at(old_end)
                if leaf_start == old_end:
                    end_leaf = leaf
                    break
        self._replace(first_leaf, end_leaf, pre_tokens, count_tokens)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing the character at ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.char_sums):
            node *= 2
            if start + self.char_sums[node] <= position:
                start += self.char_sums[node]
                node += 1
        return node, start

    def _replace(
        self,
        start: int,
        end: int,
        pre_tokens: Sequence[str],
        count_tokens: TokenCounter,
    ) -> None:
        """Distribute ``pre_tokens`` over leaves [start, end), rebuilding with more leaves if they do not fit."""
        n_leaves = end - start
        fits = len(pre_tokens) <= n_leaves * _MAX_LEAF_PRE_TOKENS
        leaf_size = (
            max(-(-len(pre_tokens) // n_leaves), LEAF_PRE_TOKENS)
            if fits
            else LEAF_PRE_TOKENS
        )
        for sums, values in zip(
            (self.char_sums, self.token_sums),
            _build_leaves(pre_tokens, leaf_size, count_tokens),
        ):
            if fits:
                sums[start:end] = values + [0] * (n_leaves - len(values))
                _update_ancestors(sums, start, end - 1)
            else:
                sums[:] = _build_sum_tree(
                    [*filter(None, sums[len(sums) // 2 : start] + values + sums[end:])]
                )


def _build_leaves(
    pre_tokens: Sequence[str], leaf_size: int, count_tokens: TokenCounter
) -> tuple[list[int], list[int]]:
    """Return the character and token counts for each chunk of ``leaf_size`` pre-tokens."""
    leaves = [
        pre_tokens[start : start + leaf_size]
        for start in range(0, len(pre_tokens), leaf_size)
    ]
    return [sum(map(len, leaf)) for leaf in leaves], [
        sum(map(count_tokens, leaf)) for leaf in leaves
    ]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build a segment tree of sums over ``leaves``, zero-padding their number to a power of two."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    _update_ancestors(sums, width, 2 * width - 1)
    return sums


def _update_ancestors(sums: list[int], first: int, last: int) -> None:
    """Recompute the ancestor sums of leaves ``first`` to ``last``, inclusive."""
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]
