"""Detect copied or paraphrased benchmark items in a corpus using latent semantic retrieval.

The first pass counts terms across all passages, and the second computes a randomized SVD of their TF-IDF matrix.
The third compares every passage with the benchmark passages by cosine similarity in that latent space. For each
similar pair, the text around the passage is aligned with the full item. No text is shuffled.

Cosine similarity alone misses some short or reworded items, because the rest of the passage dilutes the score. The
third pass therefore also applies prefix filtering: it looks up enough of each item's rarest terms that any match must
contain at least one, and aligns the text around each hit. Excerpts are found similarly, by n-gram lookup.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.blocks import Columns, map_blocks, materialize, sum_over_texts
from panelcast.llm.latent import randomized_svd, normalize_rows
from panelcast.llm.passages import (
    N_CELLS,
    N_FEATURES,
    STRIDE,
    Passages,
    hash_to_cells,
    compute_signed_idf,
)
from panelcast.llm.ragged import concat_ranges
from panelcast.llm.term_index import (
    POSITION_BITS,
    TermBags,
    Postings,
    build_positional_index,
)

_MATCH_SCHEMA = "doc_id BIGINT, item_id BIGINT, lcs_share DOUBLE, answer_share DOUBLE"

# Batch sizes: passages per side of the latent cosine matrix product, and pairs per exact cosine computation.
_PASSAGES_PER_BATCH = 512
_PAIRS_PER_BATCH = 4096

# If an item has no explicit answer, its last quarter is used as the answer.
_ANSWER_PART = 4

# Maximum span of a match that is not supported by cosine similarity, as a multiple of the item length.
_MAX_SPAN_RATIO = 1.5

# Floating-point tolerance for ratios of summed weights.
_SHARE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a text contains a benchmark item.

    A passage is a candidate if its latent cosine is at least ``min_latent_cosine`` and its TF-IDF cosine is at least
    ``min_cosine``. Other text is a candidate if the match is unlikely to be coincidental: it spans at most 1.5 item
    lengths and contains either all of the item's terms, or a subset that is as unlikely to occur in that span as the
    corpus' rarest term is to occur in one stride.

    The text around a candidate is a copy if it contains ``copy_share`` of the item's terms in order. It is a
    paraphrase if it contains ``paraphrase_share`` of them in order, plus ``answer_share`` of the answer's terms
    (IDF-weighted, in any order). Any text that shares ``excerpt_terms`` consecutive terms with an item is an excerpt,
    regardless of the item's length. Items with fewer than ``min_terms`` terms are ignored, as they can match by chance.
    """

    min_latent_cosine: float = 0.35
    min_cosine: float = 0.2
    copy_share: float = 0.7
    paraphrase_share: float = 0.45
    answer_share: float = 0.6
    min_terms: int = 8
    excerpt_terms: int = 13


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    answer_column: str | None = None,
    rank: int = 128,
    max_benchmark_bytes: int = 4 << 20,
) -> DataFrame:
    """Return (doc_id, item_id, lcs_share, answer_share) for each ``benchmark`` item found in a document.

    ``docs`` has columns (doc_id, text), and ``benchmark`` has (item_id, text) plus an optional ``answer_column``.
    Other columns are ignored. Terms are case-insensitive runs of letters and digits. ``lcs_share`` is the longest
    common subsequence length divided by the item length. Texts are searched in full. The benchmark is sent to tasks
    in shards of about ``max_benchmark_bytes``, with one pass over the documents per shard.

    Null and empty texts never match. The result has one row per (doc_id, item_id) with its best match, even if the
    match or the input rows are duplicated. Null ids are treated like any other id. If either input is empty, the
    result is empty.
    """
    answer = F.col(answer_column) if answer_column else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    ).distinct()
    texts = docs.select("text").union(items.select("text"))
    weights = compute_signed_idf(
        sum_over_texts(texts, lambda block: Passages(block).frequencies(), (N_CELLS,))
    )
    basis = randomized_svd(
        texts,
        lambda probes, block: Passages(block).gram_product(weights, probes),
        N_FEATURES,
        rank,
        n_passes=1,
    )

    n_bytes = (
        items.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text", "answer")))
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(n_bytes / max_benchmark_bytes)
    matches = []
    for shard_id in range(n_shards):
        shard = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_shards)) == shard_id
        ).toArrow()
        index = _BenchmarkIndex(shard, weights, basis, rule)
        matches.append(
            materialize(
                map_blocks(docs.select("doc_id", "text"), index.matches, _MATCH_SCHEMA)
            )
        )
    best = F.max(F.struct("lcs_share", "answer_share")).alias("best")
    return (
        reduce(DataFrame.union, matches)
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.*")
    )


def common_subsequence_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length, bit-parallel over the elements of ``first`` (Hyyro, 2004)."""
    match_masks: dict[int, int] = {}
    for position, value in enumerate(first):
        match_masks[value] = match_masks.get(value, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for value in filter(match_masks.__contains__, second):
        matched = unmatched & match_masks[value]
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(first) - unmatched.bit_count()


class _BenchmarkIndex:
    """Search index over one benchmark shard, embedded in the corpus' latent space."""

    def __init__(
        self, items: pa.Table, weights: np.ndarray, basis: np.ndarray, rule: MatchRule
    ) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        self.weights = weights
        self.basis = basis
        self.rule = rule
        self.items, self.answers = (
            Passages(items[name].combine_chunks()) for name in ("text", "answer")
        )
        self.vectors = normalize_rows(self.items.times(weights, basis))

        # The comparison window extends from ``slack`` terms before an alignment's start to ``reach`` terms after it.
        self.sizes = np.diff(self.items.offsets)
        self.slack = STRIDE + self.sizes // 2
        self.reach = self.sizes + np.diff(self.answers.offsets) + self.slack

        idf = np.abs(weights)
        item_idxs = range(len(self.sizes))
        terms = list(map(self.items.terms_of, item_idxs))
        self.by_count = TermBags(terms, idf, lambda count, *_: count)
        self.by_surprise = TermBags(
            terms, idf, lambda _, weight, size: _compute_surprisal(weight, size)
        )
        self.min_surprise = np.minimum(
            (idf.max() - 1) / np.maximum(self.by_surprise.totals, _SHARE_TOLERANCE), 1
        )
        self.by_answer = TermBags(
            list(map(self._answer_of, item_idxs)),
            idf,
            lambda count, weight, _: count * weight,
        )
        min_share = (
            rule.copy_share
            if rule.answer_share > 0
            else min(rule.copy_share, rule.paraphrase_share)
        )
        copy_anchors = self.by_count.rarest(min_share - _SHARE_TOLERANCE)
        paraphrase_anchors = self.by_answer.rarest(rule.answer_share - _SHARE_TOLERANCE)
        anchor_terms, anchor_items = map(
            np.concatenate, zip(copy_anchors, paraphrase_anchors)
        )
        has_min_terms = self.sizes[anchor_items] >= max(rule.min_terms, 1)
        self.clues = Postings(anchor_terms[has_min_terms])
        self.clue_items = anchor_items[has_min_terms]

        self.gram_places, ngrams = self.items.grams(rule.excerpt_terms)
        self.grams = Postings(ngrams)

    def matches(self, block: pa.RecordBatch) -> Columns:
        """Return the best match for each (document, item) pair in a block of documents."""
        passages = Passages(block["text"])
        rule = self.rule
        cosine_hits = set()
        for doc_passages, item_passages in self._close_pairs(passages):
            starts = passages.start[doc_passages] - self.items.start[item_passages]
            cosine_hits.update(
                zip(
                    passages.text_no[doc_passages],
                    self.items.text_no[item_passages],
                    starts,
                )
            )
        excerpts = set(self._excerpts(passages))
        alignments = dict(self._around_clues(passages)) | dict.fromkeys(
            cosine_hits | excerpts, 1
        )

        best_scores = {}
        for (doc_idx, item_idx, start), upper_bound in sorted(
            alignments.items(), key=itemgetter(1), reverse=True
        ):
            item = self.items.terms_of(item_idx)
            current_best = best_scores.get((doc_idx, item_idx), ())
            if len(item) < rule.min_terms or current_best >= (upper_bound, 1):
                continue
            window = passages.terms_of(doc_idx)[
                max(start - self.slack[item_idx], 0) : start + self.reach[item_idx]
            ]
            lcs_share = common_subsequence_length(item.tolist(), window.tolist()) / len(
                item
            )
            is_excerpt = (doc_idx, item_idx, start) in excerpts
            if is_excerpt or lcs_share >= min(rule.copy_share, rule.paraphrase_share):
                answer_share = self._share_found(self._answer_of(item_idx), window)
                min_share = min(
                    rule.copy_share,
                    (
                        rule.paraphrase_share
                        if answer_share >= rule.answer_share
                        else math.inf
                    ),
                )
                if not is_excerpt and lcs_share < min_share:
                    continue
                if (
                    is_excerpt
                    or (doc_idx, item_idx, start) in cosine_hits
                    or self._beyond_chance(item_idx, window, min_share)
                ):
                    best_scores[doc_idx, item_idx] = max(
                        current_best, (lcs_share, answer_share)
                    )
        rows = [(*pair, *shares) for pair, shares in best_scores.items()]
        doc_idxs, item_idxs, lcs_shares, answer_shares = np.array(rows).reshape(-1, 4).T
        return {
            "doc_id": block["doc_id"].take(doc_idxs.astype(np.int64)),
            "item_id": self.item_ids.take(item_idxs.astype(np.int64)),
            "lcs_share": lcs_shares,
            "answer_share": answer_shares,
        }

    def _answer_of(self, item_idx: int) -> np.ndarray:
        item = self.items.terms_of(item_idx)
        answer = self.answers.terms_of(item_idx)
        return answer if len(answer) else item[-len(item) // _ANSWER_PART :]

    def _excerpts(self, passages: Passages) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, item index, start) for each alignment with a shared excerpt-length n-gram."""
        positions, ngrams = passages.grams(self.rule.excerpt_terms)
        for doc_hits, item_hits in self.grams.find(ngrams):
            doc_idxs, doc_offsets = passages.locate(positions[doc_hits])
            item_idxs, item_offsets = self.items.locate(self.gram_places[item_hits])
            yield from zip(doc_idxs, item_idxs, doc_offsets - item_offsets)

    def _around_clues(
        self, passages: Passages
    ) -> Iterator[tuple[tuple[int, int, int], float]]:
        """Yield ((document index, item index, start), term overlap) for alignments that match ignoring term order."""
        index = build_positional_index(passages.terms)
        rule = self.rule

        def filter_candidates(doc_idxs, item_idxs, first_strides, last_strides):
            doc_starts = passages.offsets[doc_idxs]
            doc_ends = passages.offsets[doc_idxs + 1]
            starts = np.maximum(
                doc_starts + STRIDE * first_strides - self.slack[item_idxs], doc_starts
            )
            ends = np.minimum(
                doc_starts + STRIDE * last_strides + self.reach[item_idxs], doc_ends
            )
            overlap = self.by_count.shares(item_idxs, index, starts, ends)
            valid = np.flatnonzero(
                overlap >= min(rule.copy_share, rule.paraphrase_share)
            )
            answer_shares = self.by_answer.shares(
                item_idxs[valid], index, starts[valid], ends[valid]
            )
            valid = valid[
                (overlap[valid] >= rule.copy_share)
                | (answer_shares >= rule.answer_share - _SHARE_TOLERANCE)
            ]
            surprisal_shares = self.by_surprise.shares(
                item_idxs[valid], index, starts[valid], ends[valid]
            )
            valid = valid[
                surprisal_shares
                >= self.min_surprise[item_idxs[valid]] - _SHARE_TOLERANCE
            ]
            return valid, overlap[valid]

        for doc_hits, anchor_hits in self.clues.find(passages.terms):
            (doc_idxs, offsets), item_idxs = (
                passages.locate(doc_hits),
                self.clue_items[anchor_hits],
            )
            # Bin nearby anchor term hits, and prefilter all alignments that overlap a bin as a single span.
            bin_offsets = offsets % self.slack[item_idxs]
            distinct = np.unique(
                item_idxs << POSITION_BITS | doc_hits - bin_offsets, return_index=True
            )[1]
            doc_idxs, item_idxs, bin_starts = (
                doc_idxs[distinct],
                item_idxs[distinct],
                (offsets - bin_offsets)[distinct],
            )
            first_strides = (bin_starts - self.reach[item_idxs]) // STRIDE + 1
            last_strides = (bin_starts + 2 * self.slack[item_idxs]) // STRIDE
            valid, _ = filter_candidates(
                doc_idxs, item_idxs, first_strides, last_strides
            )

            counts = (last_strides - first_strides + 1)[valid]
            doc_idxs, item_idxs = np.repeat(doc_idxs[valid], counts), np.repeat(
                item_idxs[valid], counts
            )
            strides = concat_ranges(first_strides[valid], counts)
            valid, overlap = filter_candidates(doc_idxs, item_idxs, strides, strides)
            yield from zip(
                zip(doc_idxs[valid], item_idxs[valid], STRIDE * strides[valid]), overlap
            )

    def _close_pairs(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (document passage indices, benchmark passage indices) that meet both cosine thresholds."""
        doc_vectors = normalize_rows(passages.times(self.weights, self.basis))
        for doc_start in range(0, len(doc_vectors), _PASSAGES_PER_BATCH):
            for item_start in range(0, len(self.vectors), _PASSAGES_PER_BATCH):
                item_vectors = self.vectors[
                    item_start : item_start + _PASSAGES_PER_BATCH
                ]
                cosines = (
                    doc_vectors[doc_start : doc_start + _PASSAGES_PER_BATCH]
                    @ item_vectors.T
                )
                pairs = np.flatnonzero(cosines >= self.rule.min_latent_cosine)
                for pair_start in range(0, len(pairs), _PAIRS_PER_BATCH):
                    rows, cols = np.divmod(
                        pairs[pair_start : pair_start + _PAIRS_PER_BATCH],
                        len(item_vectors),
                    )
                    rows, cols = rows + doc_start, cols + item_start
                    is_similar = (
                        self._cosines(passages.cells(rows), self.items.cells(cols))
                        >= self.rule.min_cosine
                    )
                    yield rows[is_similar], cols[is_similar]

    def _cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each passage pair, treating passages as IDF-weighted sets of hash cells."""

        def squared_norm(cells: np.ndarray) -> np.ndarray:
            cells = np.sort(cells, axis=1)
            return (
                self.weights[cells] ** 2 * (np.diff(cells, axis=1, prepend=0) > 0)
            ).sum(axis=1)

        left_sq = squared_norm(left)
        right_sq = squared_norm(right)
        return (left_sq + right_sq - squared_norm(np.hstack((left, right)))) / np.sqrt(
            left_sq * right_sq
        )

    def _beyond_chance(
        self, item_idx: int, window: np.ndarray, min_share: float
    ) -> bool:
        """Return whether a short span contains ``min_share`` of the item in order and meets the surprisal threshold."""
        item = self.items.terms_of(item_idx)
        step = math.ceil(self.sizes[item_idx] / STRIDE)
        distinct = np.unique(item)
        surprisals = _compute_surprisal(
            np.abs(self.weights[hash_to_cells(distinct)]).astype(np.float64), len(item)
        )
        span_length = int(_MAX_SPAN_RATIO * len(item)) + step - 1
        spans = (
            window[start : start + span_length] for start in range(0, len(window), step)
        )
        return any(
            common_subsequence_length(item.tolist(), span.tolist()) / len(item)
            >= min_share
            and np.average(np.isin(distinct, span), weights=surprisals)
            >= self.min_surprise[item_idx] - _SHARE_TOLERANCE
            for span in spans
        )

    def _share_found(self, answer: np.ndarray, window: np.ndarray) -> float:
        weights = np.abs(self.weights[hash_to_cells(answer)]).astype(np.float64)
        return weights[np.isin(answer, window)].sum() / weights.sum()


def _compute_surprisal(idf: np.ndarray, item_size: np.ndarray | int) -> np.ndarray:
    """Return each term's negative log probability of occurring in an item's maximum span, clipped to stay positive."""
    expected_count = np.exp(1 - idf) * _MAX_SPAN_RATIO * item_size / STRIDE
    return np.maximum(-np.log(-np.expm1(-expected_count)), _SHARE_TOLERANCE)
