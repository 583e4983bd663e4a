"""Single-machine reference implementations of the operators."""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
import tiktoken

from panelcast.llm.vocabulary import SPLIT_PATTERN


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def build_encoder(ranks: Mapping[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_duplicate_spans(
    texts: Mapping[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, words_by_doc = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, duplicate_positions = words_of(text), set()
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        words_by_doc[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
    return words_by_doc


def get_shingles(text: str | None, size: int) -> frozenset[tuple[str, ...]]:
    words = words_of((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def find_near_duplicates(
    texts: Mapping[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple[int, int, int, bool]]:
    shingle_sets = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    # Prefix filtering: similar sets share a prefix shingle under any fixed ordering, so compare only those pairs.
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in sorted(shingles, key=hash)[
            : len(shingles) * (100 - threshold_pct) // 100 + 1
        ]:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in {
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    }:
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        if (
            100 * n_shared
            >= threshold_pct
            * (len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared)
            and right not in components[left]
        ):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in components.items()
    ]


def nearest(
    vectors: Mapping[int, Sequence[float]], query_ids: Sequence[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * np.array(vectors[query_id], np.float64), axis=1)[
            :, -1
        ]
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(top_k, 1)
        ]
    return neighbours


def extract_article_text(markup: str | None) -> str:
    """Extract the text blocks of a page's single ``article`` element, one per line."""
    article = "".join(re.findall(r"(?s)<article>(.*)</article>", markup or ""))
    blocks = (
        html.unescape(re.sub(r"<[^>]*>", "", block))
        for block in re.split(r"</?(?:p|h1|br)>", article)
    )
    return "\n".join(filter(None, (" ".join(block.split()) for block in blocks)))
