"""Near-duplicate detection using HyperMinHash LSH, verified by exact Jaccard similarity of shingle sets.

1. Documents with identical shingle sets are deduplicated and linked to the one with the smallest id.
2. LSH banding assigns the sets to buckets. Buckets with the same minimum document id form one *group*.
3. Each group is processed by one task. Pairs that match in a band, are not yet connected and pass the
   collision-corrected Jaccard estimate are verified. The task emits only the resulting component merges.
4. A skewed bucket that is too large for one task is first salted, with a representative document replicated to
   every salt. If it still spans several components, its documents are regrouped by prefix filtering on their rarest
   shingles, which has no false negatives, and compared in tiles of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.blocks import (
    Columns,
    map_groups,
    materialize,
    sum_over_texts,
    with_text_columns,
)
from panelcast.llm.components import connected_components
from panelcast.llm.hyperminhash import Banding, estimate_jaccard, build_sketches
from panelcast.llm.ragged import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    runs,
    to_lists,
)
from panelcast.llm.shingles import Shingles
from panelcast.operators.skew import join_lookup

# LSH false negative probability for a pair exactly at the threshold. It drops quickly for more similar pairs.
MISS_CHANCE = 1e-6

# Skip verification if a pair's Jaccard estimate is more than this many standard errors below the threshold.
_ESTIMATE_MARGIN = 6

# A document's load is its shingle count clamped to these bounds, so a bucket is skewed above 8 to 128 documents.
_MIN_LOAD, _MAX_LOAD = 256, 4096
BUCKET_LOAD = 32_768

# A tile compares two blocks, each sized at this multiple of the bucket load limit.
_BUCKETS_PER_BLOCK = 4

_FREQUENCY_CELLS = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near-duplicates if their shingle sets have a Jaccard similarity of at least ``percent`` / 100."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"{self} is out of range.")

    @property
    def banding(self) -> Banding:
        """The LSH banding scheme for this similarity threshold."""
        return Banding.for_similarity(self.percent / 100, MISS_CHANCE)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    max_bucket_load: int = BUCKET_LOAD,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each (doc_id, text) row; other columns are ignored.

    ``component_id`` is the smallest id in a document's connected component, and ``kept`` flags the document with
    that id. Texts are compared in full. Null texts and texts without words match nothing. Rows with a null id are
    excluded from matching, get a null component and are kept. Rows with the same id are treated as one document,
    which can match on any of its texts. Empty input gives empty output. ``max_bucket_load`` limits the work per
    task and does not affect results.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
    sketches = materialize(
        with_text_columns(texts, partial(_sketch_texts, similarity), schema).drop(
            "text"
        )
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    canonical_ids = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original")
    )
    signatures = join_lookup(valid_sketches, canonical_ids, ["digest"])

    members = materialize(
        _find_candidate_buckets(
            materialize(
                signatures.filter("doc_id = original").select(
                    "doc_id", "n_shingles", "buckets"
                )
            )
        )
    )
    candidates = materialize(
        texts.join(
            members.select("doc_id").distinct(), "doc_id", "left_semi"
        ).distinct()
    )
    skewed = members.filter(F.col("bucket_load") > max_bucket_load)
    groups = members.filter(F.col("bucket_load") <= max_bucket_load).select(
        F.xxhash64("home").alias("group"), "doc_id"
    )
    groups = groups.distinct().unionByName(
        _salt_skewed_buckets(skewed, max_bucket_load)
    )
    components = connected_components(
        _link(
            groups.withColumn("component_id", F.col("doc_id")), candidates, similarity
        )
    )

    exact_duplicates = signatures.filter("doc_id > original").selectExpr(
        "doc_id AS copy_id", "original AS doc_id"
    )
    edges = components.union(
        _with_component(exact_duplicates, components).drop("doc_id")
    )
    unresolved = _filter_multi_component_buckets(
        _with_component(skewed.select("bucket", "doc_id", "load"), components)
    )
    unresolved = materialize(
        candidates.join(
            unresolved.select("doc_id", "load", "component_id").distinct(), "doc_id"
        )
    )
    if not unresolved.isEmpty():
        edges = edges.union(
            _find_remaining_links(unresolved, similarity, max_bucket_load)
        )
    assignments = _with_component(
        sketches.select("doc_id", "n_shingles"), connected_components(edges)
    )
    return assignments.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def _sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> Columns:
    hashes, sizes = Shingles(texts, similarity.shingle_words).hashed()
    band_keys = similarity.banding.keys(build_sketches(hashes, sizes))
    return {
        "n_shingles": sizes,
        "digest": [
            xxhash.xxh3_128_digest(doc_hashes)
            for doc_hashes in np.split(hashes, lengths_to_offsets(sizes)[1:-1])
        ],
        "buckets": to_lists(band_keys.ravel(), np.full(*band_keys.shape)),
    }


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, load, home, bucket_load) for LSH buckets with more than one document."""
    load = F.least(F.greatest("n_shingles", F.lit(_MIN_LOAD)), F.lit(_MAX_LOAD))
    members = signatures.select(
        "doc_id", load.alias("load"), F.explode("buckets").alias("bucket")
    )
    bucket_stats = (
        members.groupBy("bucket")
        .agg(
            F.min("doc_id").alias("home"),
            F.sum("load").alias("bucket_load"),
            F.count("*").alias("size"),
        )
        .filter("size > 1")
    )
    return join_lookup(members, bucket_stats.drop("size"), ["bucket"])


def _salt_skewed_buckets(skewed: DataFrame, max_bucket_load: int) -> DataFrame:
    """Split skewed buckets into salted groups, assigning each document a salt in its two largest buckets.

    Each bucket's representative, the document with the highest total bucket load, is replicated to every salt.
    """
    n_salts = F.ceil(F.col("bucket_load") / max_bucket_load).alias("n_parts")
    doc_buckets = skewed.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(n_salts, "bucket")), asc=False).alias(
            "buckets"
        ),
        F.sum("bucket_load").alias("company"),
    )
    salted = doc_buckets.selectExpr("doc_id", "inline(slice(buckets, 1, 2))")
    salted = salted.selectExpr(
        "bucket", "doc_id", "pmod(xxhash64(doc_id, bucket), n_parts) AS part"
    )
    representatives = (
        doc_buckets.select("doc_id", "company", F.inline("buckets"))
        .groupBy("bucket", "n_parts")
        .agg(F.expr("max(struct(company, doc_id)).doc_id AS doc_id"))
    )
    replicated = representatives.selectExpr(
        "bucket", "doc_id", "explode(sequence(0, n_parts - 1)) AS part"
    )
    return salted.union(replicated).select(
        F.xxhash64("bucket", "part").alias("group"), "doc_id"
    )


def _find_remaining_links(
    texts: DataFrame, similarity: SimilarityConfig, max_bucket_load: int
) -> DataFrame:
    """Use prefix filtering to find all remaining edges between the components in skewed buckets."""
    frequencies = sum_over_texts(
        texts, partial(_count_shingles, similarity), (_FREQUENCY_CELLS,)
    )
    schema = (
        "n_shingles BIGINT, rarest ARRAY<STRUCT<bucket BIGINT, largest_partner BIGINT>>"
    )
    prefixes = with_text_columns(
        texts, partial(_select_prefix_shingles, similarity, frequencies), schema
    )
    members = prefixes.select(
        "doc_id", "load", "component_id", "n_shingles", F.inline("rarest")
    )
    unresolved = _filter_multi_component_buckets(
        members, F.min("n_shingles").alias("smallest")
    )
    candidates = unresolved.filter("smallest <= largest_partner").select(
        "home", "doc_id", "load", "component_id"
    )
    tiles = _build_comparison_tiles(
        materialize(candidates.distinct()), _BUCKETS_PER_BLOCK * max_bucket_load
    )
    return materialize(_link(tiles, texts.select("doc_id", "text"), similarity))


def _filter_multi_component_buckets(
    members: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Keep members of buckets that span multiple components, adding each bucket's minimum doc_id as ``home``."""
    is_multi_component = (F.min("component_id") < F.max("component_id")).alias("mixed")
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("home"), is_multi_component, *extra_aggs
    )
    return join_lookup(members, bucket_stats.filter("mixed").drop("mixed"), ["bucket"])


def _count_shingles(similarity: SimilarityConfig, texts: pa.Array) -> np.ndarray:
    hashes, _ = Shingles(texts, similarity.shingle_words).hashed()
    return np.bincount(
        hashes.view(np.int64) % _FREQUENCY_CELLS, minlength=_FREQUENCY_CELLS
    )


def _select_prefix_shingles(
    similarity: SimilarityConfig, frequencies: np.ndarray, texts: pa.Array
) -> Columns:
    """Select each set's prefix: its rarest shingles, one more than a matching set can be missing.

    Under any global shingle ordering, two matching sets share a prefix shingle (Chaudhuri, Ganti and Kaushik, 2006).
    Ordering by estimated frequency only improves selectivity. Shingles before the first shared one cannot be in the
    intersection, which gives an upper bound on the size of the other set (Xiao et al., 2008).
    """
    hashes, sizes = Shingles(texts, similarity.shingle_words).hashed()
    shingles = hashes.view(np.int64)
    order = np.lexsort(
        (frequencies[shingles % _FREQUENCY_CELLS], lengths_to_row_indices(sizes))
    )
    prefix_lengths = np.minimum(sizes * (100 - similarity.percent) // 100 + 1, sizes)
    positions = concat_ranges(0, prefix_lengths)
    set_sizes = np.repeat(sizes, prefix_lengths)
    prefixes = {
        "bucket": shingles[
            order[concat_ranges(lengths_to_offsets(sizes)[:-1], prefix_lengths)]
        ],
        "largest_partner": (set_sizes - positions)
        * (100 + similarity.percent)
        // similarity.percent
        - set_sizes,
    }
    return {
        "n_shingles": sizes,
        "rarest": to_lists(pa.record_batch(prefixes).to_struct_array(), prefix_lengths),
    }


def _build_comparison_tiles(candidates: DataFrame, block_load: int) -> DataFrame:
    """Build groups covering all document pairs with the same ``home``, except pairs within its largest component."""

    def count_blocks(load: Column) -> Column:
        return F.ceil(load / block_load)

    block_counts = (
        candidates.groupBy("home", "component_id")
        .agg(F.sum("load").alias("load"))
        .groupBy("home")
        .agg(
            F.max(F.struct("load", "component_id"))["component_id"].alias("largest"),
            count_blocks(F.max("load")).alias("n_inside"),
            count_blocks(F.sum("load") - F.max("load")).alias("n_outside"),
        )
    )
    block_pairs = join_lookup(
        candidates, block_counts.filter("n_outside > 0"), ["home"]
    ).selectExpr(
        "*",
        "IF(component_id = largest, n_outside + pmod(hash(doc_id), n_inside), pmod(hash(doc_id), n_outside)) AS block",
        "explode(sequence(0, n_outside + IF(component_id = largest, 0, n_inside) - 1)) AS partner",
    )
    # Skip diagonal tiles: every block is paired with another, and that tile also covers its within-block pairs.
    tile_id = F.xxhash64(
        "home", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return block_pairs.filter("block != partner").select(
        tile_id.alias("group"), "doc_id", "component_id"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _link(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between components that are connected by verified matches within a group."""

    def find_edges(batch):
        old_ids = batch["component_id"].to_numpy()
        new_ids = _merge_components(batch, similarity)
        return {
            "component_id": old_ids[new_ids < old_ids],
            "merged_id": new_ids[new_ids < old_ids],
        }

    return map_groups(
        groups.join(texts, "doc_id"),
        "group",
        find_edges,
        "component_id BIGINT, merged_id BIGINT",
    )


def _merge_components(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the minimum ``component_id`` reachable from each row within its group."""
    shingles = Shingles(batch["text"], similarity.shingle_words)
    registers = build_sketches(*shingles.hashed())
    band_keys = similarity.banding.keys(registers)
    shingle_ids, sizes = shingles.numbered()
    offsets = lengths_to_offsets(sizes)
    threshold = similarity.percent / 100
    in_set = np.zeros(shingle_ids.max(initial=0) + 1, bool)

    def filter_by_estimate(row: int, candidates: np.ndarray) -> np.ndarray:
        estimate, n_buckets = estimate_jaccard(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        std_error = np.sqrt(threshold * (1 - threshold) / n_buckets)
        return candidates[
            estimate >= threshold - _ESTIMATE_MARGIN * std_error - 1 / n_buckets
        ]

    def verify_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
        in_set[row_shingles] = True
        is_shared = in_set[
            shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_set[row_shingles] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            100 * overlap
            >= similarity.percent * (sizes[row] + sizes[candidates] - overlap)
        ]

    components = batch["component_id"].to_numpy().copy()
    for start, n_rows in zip(*runs(batch["group"].to_numpy())):
        for row in range(start + 1, start + n_rows):
            labels = components[start : row + 1]
            candidates = start + np.flatnonzero(labels != labels[-1])
            candidates = candidates[
                (band_keys[candidates] == band_keys[row]).any(axis=1)
            ]
            if len(candidates) and sizes[row]:
                merged_ids = np.append(
                    components[
                        verify_matches(row, filter_by_estimate(row, candidates))
                    ],
                    labels[-1],
                )
                labels[np.isin(labels, merged_ids, kind="sort")] = merged_ids.min()
    return components
