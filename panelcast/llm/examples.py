"""Sample labelled documents for classifier training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.blocks import materialize, with_text_columns
from panelcast.llm.ragged import lengths_to_row_indices, concat_ranges
from panelcast.llm.words import hash_ngrams, split_words

_MINHASH_SHINGLE_SIZE = 3


def sample_examples(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by hash and materialize them as (example_id, text, label).

    ``labels`` has columns (doc_id, label). Labels other than 0 and 1, and labels with no matching document, are
    ignored. A document with both labels yields one example per label. Exact duplicates and most near-duplicates
    are collapsed into one example, so a large duplicate group cannot dominate training.
    """
    valid_labels = labels.filter(F.col("label").isin(0, 1)).select(
        "doc_id", F.col("label").cast("int")
    )
    matched_labels = valid_labels.distinct().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    # Prefilter by hash bucket to keep the sort small regardless of the number of labels.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(matched_labels.count(), 1)))
    sampled = (
        matched_labels.filter(bucket < 2 * max_examples)
        .orderBy(bucket, "doc_id", "label")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    example_id = F.xxhash64(F.coalesce("family", F.xxhash64("text")), "label").alias(
        "example_id"
    )
    duplicate_groups = with_text_columns(
        texts, _compute_minhashes, "family BIGINT"
    ).groupBy(example_id, "label")
    return materialize(duplicate_groups.agg(F.min("text").alias("text")))


def _compute_minhashes(texts: pa.Array) -> dict[str, pa.Array]:
    """Return each text's MinHash, which its near-duplicates usually share, or null if it has no shingles."""
    words = split_words(texts)
    n_shingles = np.maximum(words.counts - _MINHASH_SHINGLE_SIZE + 1, 0)
    shingles = hash_ngrams(words.hashes(), _MINHASH_SHINGLE_SIZE)[
        concat_ranges(words.offsets[:-1], n_shingles)
    ]
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hashes, lengths_to_row_indices(n_shingles), shingles.view(np.int64)
    )
    return {"family": pa.array(min_hashes, mask=n_shingles == 0)}
