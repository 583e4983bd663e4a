"""Jobs that apply the corpus operators to the corpus tables. Each takes a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe
from panelcast.llm.corpus import read_corpus
from panelcast.llm.decontamination import find_benchmark_matches
from panelcast.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from panelcast.llm.neighbours import find_nearest_neighbours
from panelcast.llm.quality import MIN_QUALITY, fit_quality, score_quality
from panelcast.llm.site_style import extract_main_text
from panelcast.llm.substrings import remove_repeated_substrings
from panelcast.llm.toxicity import MIN_TOXICITY, fit_toxicity, score_toxicity
from panelcast.llm.vocabulary import load_ranks


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    ranks = load_ranks(rank_file)
    token_ids = F.col("token_ids")
    return bpe.encode(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), ranks
    ).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode(token_ids, ranks), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(1, of=3)
    scored = score_toxicity(
        docs,
        fit_toxicity(docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)),
    )
    n_passages = F.size("passages").alias("n_passages")
    return scored.select(
        "doc_id",
        *_build_prediction_columns(F.col("toxicity"), MIN_TOXICITY, held_out),
        n_passages,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a fifth of the labels for evaluation."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    scored = score_quality(
        docs,
        fit_quality(docs, _read_labels(spark, data_dir, "quality").filter(~held_out)),
    )
    return scored.select(
        "doc_id",
        *_build_prediction_columns(F.col("quality_score"), MIN_QUALITY, held_out),
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours by inner product for each vector whose id is a multiple of ``query_every``."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from every web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 20
) -> DataFrame:
    """Remove previously seen word windows from each document.

    Returns the total and removed word counts, and a digest of the remaining words joined by spaces.
    """
    cleaned = remove_repeated_substrings(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), window
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s\s+|[\t-\r]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is ``contaminated`` by a benchmark item, and the scores of its best match."""
    docs = read_corpus(spark, data_dir, "documents")
    matches = find_benchmark_matches(docs, read_corpus(spark, data_dir, "benchmark"))
    best_matches = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.max(F.struct("lcs_share", "answer_share", "item_id")).alias("best"),
    )
    flags = (
        F.col("best").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
    )
    return (
        docs.select("doc_id")
        .join(best_matches, "doc_id", "left")
        .select("doc_id", *flags, "best.*")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on three-word shingles, keeping the first of each group."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def _read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").select(
        "doc_id", F.col(label_column).alias("label")
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _build_prediction_columns(
    score: Column, threshold: float, held_out: Column
) -> list[Column]:
    return [
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"),
    ]
