"""Exact substring deduplication across the corpus, using one FM-index per shard.

Anchors avoid searching every shard for every document. The *anchor* of a window of words is its minimum n-gram
hash (its minimizer), so equal windows have equal anchors. Each anchor that occurs more than once is assigned a home,
the location of its first occurrence, and all surrounding text is routed to that home's shard. Each shard indexes its
passages and streams them through the index; matching statistics that reach the window length mark the duplicates.
Hashes are used only for routing: duplicates are detected by comparing the words themselves.

A skewed anchor with too much text for one shard is salted across several. Windows with no earlier match in their own
shard are then searched again, with the whole window as the anchor, until no anchor is salted.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.llm.blocks import Columns, map_blocks, map_groups, materialize
from panelcast.llm.fm_index import FMIndex
from panelcast.llm.ragged import lengths_to_row_indices, concat_ranges, runs, to_lists
from panelcast.llm.words import Words, hash_ngrams, mix64, split_words, to_strings
from panelcast.operators.skew import join_lookup

ANCHOR_WORDS = 8

# Routing and home assignment use chunks of this many windows, so a long document is spread across many shards.
_STRETCH = 128

_SHARD_BYTES = 3 << 20

_PASSAGE_SCHEMA = "doc_id BIGINT, version BIGINT, start BIGINT, text STRING"
_ADDED_COLUMNS_SCHEMA = (
    "n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start BIGINT, end BIGINT>>"
)


def remove_repeated_substrings(
    docs: DataFrame, window: int = 20, max_anchor_load: int = 2048
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also starts earlier in the input.

    Words are split on ASCII whitespace and compared without normalization. Earlier means in a document with a smaller
    doc_id, or at a smaller offset in the same one. A word is removed with its trailing whitespace; all other text is
    preserved. Adds ``n_words``, ``n_removed`` and ``removed`` (half-open word intervals), replacing input columns of
    those names. ``max_anchor_load`` limits the words routed to a shard per anchor, and never affects results.

    A null text has no words and stays null. Rows with a null id are excluded from matching and keep their text.
    Duplicate rows are not matched against each other and get the same result. Different texts with the same id are
    ordered by hash. Empty input produces empty output.
    """
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    base_docs = docs.drop(*added_schema.names)
    intervals = (
        find_repeated_intervals(docs, window, max_anchor_load)
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("start", "end")).alias("removed"))
    )
    join_cond = (base_docs["doc_id"] == intervals["doc_id"]) & (
        F.xxhash64(base_docs["text"]) == intervals["version"]
    )
    joined = base_docs.join(intervals, join_cond, "left").select(
        base_docs["*"], intervals["removed"]
    )
    return map_blocks(
        joined, _remove_intervals, StructType([*base_docs.schema, *added_schema])
    )


def find_repeated_intervals(
    docs: DataFrame, window: int, max_anchor_load: int
) -> DataFrame:
    """Return (doc_id, version, start, end) for word intervals that occurred earlier. Intervals may overlap.

    ``version`` is the ``xxhash64`` of the document's text.
    """
    if not 1 <= window <= max_anchor_load // 8:
        raise ValueError(
            "window must be at least 1, and max_anchor_load at least eight windows."
        )
    passages = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("version"),
        F.lit(0).cast("long").alias("start"),
        "text",
    )
    results = [
        materialize(
            _search_passages(
                passages, window, min(ANCHOR_WORDS, window), max_anchor_load
            )
        )
    ]
    while not (
        unresolved := results[-1].filter(F.col("text").isNotNull()).drop("end")
    ).isEmpty():
        results.append(
            materialize(_search_passages(unresolved, window, window, max_anchor_load))
        )
    return (
        reduce(DataFrame.unionByName, results)
        .filter(F.col("text").isNull())
        .drop("text")
    )


class _Windows(NamedTuple):
    """The sliding windows in a block, each with its passage index and its word offsets in the block and document."""

    words: Words
    passage: np.ndarray
    word: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch, window: int) -> _Windows:
        words = split_words(block["text"])
        counts = np.maximum(words.counts - window + 1, 0)
        block_offsets = concat_ranges(words.offsets[:-1], counts)
        doc_offsets = concat_ranges(block["start"].to_numpy(), counts)
        return cls(words, lengths_to_row_indices(counts), block_offsets, doc_offsets)

    def anchors(self, window: int, anchor_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor, and all n-gram hashes the anchors are selected from."""
        ngram_hashes = hash_ngrams(self.words.hashes(), anchor_words).view(np.int64)
        min_hashes, span = ngram_hashes, anchor_words
        while span < window:
            step = min(span - anchor_words + 1, window - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        return min_hashes[self.word], ngram_hashes

    def passages(
        self, block: pa.RecordBatch, window_idx: np.ndarray, n_words: np.ndarray
    ) -> dict:
        """Extract passages of ``n_words`` words starting at the windows in ``window_idx``."""
        word_idx = self.word[window_idx]
        passage_idx = self.passage[window_idx]
        return {
            "doc_id": block["doc_id"].take(passage_idx),
            "version": block["version"].take(passage_idx),
            "start": self.start[window_idx],
            "text": self.words.cut(
                self.words.starts[word_idx], self.words.ends[word_idx + n_words - 1]
            ),
        }


def _search_passages(
    passages: DataFrame, window: int, anchor_words: int, max_anchor_load: int
) -> DataFrame:
    """Return duplicate intervals (with null text) and intervals left unresolved by salting (with their text)."""
    anchors = map_blocks(
        passages.drop("version"),
        partial(_list_anchors, window, anchor_words),
        "doc_id BIGINT, start BIGINT, anchor BIGINT, place BIGINT, n_words BIGINT",
    )
    n_salts = F.pow(
        2, F.greatest(F.ceil(F.log2(F.col("load") / max_anchor_load)), F.lit(0))
    ).cast("long")
    anchor_routes = (
        anchors.groupBy("anchor")
        .agg(
            F.min("place").alias("home"),
            F.sum("n_words").alias("load"),
            F.count("*").alias("n_runs"),
        )
        .filter("n_runs > 1")
        .select("anchor", "home", n_salts.alias("n_salts"))
    )
    passage_routes = (
        join_lookup(anchors, anchor_routes, ["anchor"])
        .groupBy("doc_id", "start")
        .agg(F.collect_set(F.struct("anchor", "home", "n_salts")).alias("routes"))
    )
    routed = map_blocks(
        passages.join(materialize(passage_routes), ["doc_id", "start"]),
        partial(_route_to_shards, window, anchor_words),
        f"shard BIGINT, salted BOOLEAN, {_PASSAGE_SCHEMA}",
    )
    return map_groups(
        routed,
        "shard",
        partial(_match_passages, window),
        f"{_PASSAGE_SCHEMA}, end BIGINT",
        _SHARD_BYTES,
    )


def _list_anchors(window: int, anchor_words: int, block: pa.RecordBatch) -> Columns:
    """Emit one row per run of windows sharing an anchor, or two if the run could contain duplicate windows."""
    windows = _Windows.of(block, window)
    anchors, ngram_hashes = windows.anchors(window, anchor_words)
    run_starts, n_windows = runs(windows.passage, anchors)

    # Windows within a run can be equal only if the anchor occurs more than once in that run.
    n_grams = n_windows + window - anchor_words
    is_anchor = ngram_hashes[
        concat_ranges(windows.word[run_starts], n_grams)
    ] == np.repeat(anchors[run_starts], n_grams)
    n_rows = np.minimum(
        np.bincount(
            lengths_to_row_indices(n_grams)[is_anchor], minlength=len(run_starts)
        ),
        2,
    )
    run_starts, n_words = np.repeat(run_starts, n_rows), np.repeat(
        n_windows + window - 1, n_rows
    )

    doc_id, start = (
        block[name].to_numpy()[windows.passage[run_starts]]
        for name in ("doc_id", "start")
    )
    chunk_id = (doc_id << 16) + windows.start[run_starts] // _STRETCH
    return {
        "doc_id": doc_id,
        "start": start,
        "anchor": anchors[run_starts],
        "place": chunk_id,
        "n_words": n_words,
    }


def _route_to_shards(window: int, anchor_words: int, block: pa.RecordBatch) -> Columns:
    """Extract a passage for each run of windows routed to the same shard."""
    windows = _Windows.of(block, window)
    anchors, _ = windows.anchors(window, anchor_words)
    routes = block["routes"].flatten()
    anchor_starts, anchor_counts = runs(anchors)
    route_idx = np.repeat(
        pc.index_in(anchors[anchor_starts], routes.field("anchor"))
        .fill_null(-1)
        .to_numpy(),
        anchor_counts,
    )
    home, n_salts = (
        np.append(routes.field(name).to_numpy(), 0)[route_idx]
        for name in ("home", "n_salts")
    )

    chunk_idx = windows.start // _STRETCH
    run_starts, n_windows = runs(windows.passage, chunk_idx, home, n_salts)
    run_starts, n_windows = (
        run_starts[route_idx[run_starts] >= 0],
        n_windows[route_idx[run_starts] >= 0],
    )
    passages = windows.passages(block, run_starts, n_windows + window - 1)
    salt = (
        _hash_columns(
            passages["doc_id"].to_numpy(),
            passages["version"].to_numpy(),
            chunk_idx[run_starts],
        )
        % n_salts[run_starts]
    )
    return {
        "shard": _hash_columns(home[run_starts], n_salts[run_starts], salt),
        "salted": n_salts[run_starts] > 1,
        **passages,
    }


def _match_passages(window: int, block: pa.RecordBatch) -> Columns:
    """Index the distinct passages in corpus order, and stream all passages through the index."""
    sort_keys = ("doc_id", "version", "start")
    block = block.sort_by([(name, "ascending") for name in sort_keys])
    block = block.take(runs(*(block[name].to_numpy() for name in sort_keys))[0])
    windows = _Windows.of(block, window)
    symbols = windows.words.codes()
    lengths = windows.words.counts

    # Dictionary codes follow first-occurrence order. A duplicate is positioned just after its first occurrence's start.
    text_codes = block["text"].dictionary_encode().indices.to_numpy()
    is_duplicate = np.diff(np.maximum.accumulate(text_codes), prepend=-1) == 0
    index = FMIndex(symbols[np.repeat(~is_duplicate, lengths)], lengths[~is_duplicate])
    has_match = (
        index.matching_statistics(
            symbols, lengths, index.starts[text_codes] + is_duplicate
        )[windows.word]
        >= window
    )

    run_starts, n_windows = runs(windows.passage, has_match)
    should_emit = (
        has_match[run_starts]
        | block["salted"].to_numpy(zero_copy_only=False)[windows.passage[run_starts]]
    )
    run_starts = run_starts[should_emit]
    n_words = n_windows[should_emit] + window - 1
    result = windows.passages(
        block, run_starts, np.where(has_match[run_starts], 1, n_words)
    )
    return {
        **result,
        "end": result["start"] + n_words,
        "text": pc.if_else(has_match[run_starts], None, result["text"]),
    }


def _remove_intervals(block: pa.RecordBatch) -> Columns:
    words = split_words(block["text"])
    intervals = block["removed"]
    base_offsets = np.repeat(
        words.offsets[:-1], intervals.value_lengths().fill_null(0).to_numpy()
    )
    start, end = (bound.to_numpy() for bound in intervals.flatten().flatten())
    is_removed = np.zeros(len(words.starts), bool)
    is_removed[concat_ranges(base_offsets + start, end - start)] = True

    row_indices = lengths_to_row_indices(words.counts)
    run_starts, n_words = runs(row_indices, is_removed)
    run_starts, n_words = (
        run_starts[is_removed[run_starts]],
        n_words[is_removed[run_starts]],
    )
    text_idx = row_indices[run_starts]
    n_texts = block.num_rows
    start = run_starts - words.offsets[text_idx]
    merged_intervals = pa.StructArray.from_arrays(
        [start, start + n_words], ["start", "end"]
    )

    # The sorted text and removal boundaries delimit byte ranges that alternate between kept and dropped.
    text_ends = (
        words.text_starts + pc.binary_length(block["text"]).fill_null(0).to_numpy()
    )
    drop_starts = words.starts[run_starts]
    drop_ends = np.minimum(
        np.append(words.starts, len(words.data))[run_starts + n_words],
        text_ends[text_idx],
    )
    boundaries = np.sort(
        np.concatenate((words.text_starts, text_ends, drop_starts, drop_ends))
    )
    keep_mask = np.repeat(
        np.arange(len(boundaries)) % 2 == 0, np.diff(boundaries, append=len(words.data))
    )
    n_dropped_bytes = np.bincount(text_idx, drop_ends - drop_starts, n_texts).astype(
        np.int64
    )
    texts = to_strings(
        words.data[keep_mask], text_ends - words.text_starts - n_dropped_bytes
    )
    return {
        **dict(zip(block.schema.names, block.columns)),
        "text": pc.if_else(block["text"].is_null(), None, texts),
        "n_words": words.counts,
        "n_removed": np.bincount(text_idx, n_words, n_texts).astype(np.int64),
        "removed": to_lists(merged_intervals, np.bincount(text_idx, minlength=n_texts)),
    }


def _hash_columns(*columns: np.ndarray) -> np.ndarray:
    return reduce(
        lambda acc, column: mix64(acc + column.view(np.uint64)), columns, np.uint64(0)
    ).view(np.int64)
