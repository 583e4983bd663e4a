"""Corpus pipeline: quality filtering, near and substring deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the corpus
tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe
from panelcast.llm.blocks import materialize
from panelcast.llm.corpus import read_corpus
from panelcast.llm.decontamination import find_benchmark_matches
from panelcast.llm.near_duplicates import find_near_duplicate_groups
from panelcast.llm.quality import MIN_QUALITY, fit_quality, score_quality
from panelcast.llm.substrings import remove_repeated_substrings
from panelcast.llm.vocabulary import load_ranks


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the documents labeled in ``labels``.

    Null and empty texts match no training example, so they are kept if enough of the examples are positive. With no
    labels, all rows are kept. Duplicate rows and rows with null ids are scored like any other.
    """
    labels_df = read_corpus(spark, sf_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    scored_df = score_quality(_nest_columns(docs), fit_quality(docs, labels_df))
    return _unnest_columns(
        scored_df.filter(F.col("quality_score") >= MIN_QUALITY), docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the one with the smallest id.

    Rows with the same id and text are also deduplicated. Rows with no words or a null id are never near-duplicates.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs).filter(~F.col("kept")).select("doc_id")
    )
    return (
        docs.join(materialize(duplicate_ids), "doc_id", "left_anti")
        .dropDuplicates(["doc_id", "text"])
        .to(docs.schema)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 20 or more words, keeping the first, and update ``n_chars`` on changed rows.

    Documents that lose all their words are dropped. Null and empty texts, and rows with a null id, are unchanged.
    """
    cleaned_df = remove_repeated_substrings(_nest_columns(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        cleaned_df = cleaned_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unnest_columns(cleaned_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item verbatim, paraphrased or as a long excerpt.

    Matching uses only the text, so ids may be null or duplicated. Null and empty texts are kept.
    """
    text_hash = F.xxhash64(docs["text"])
    texts = docs.select(text_hash.alias("doc_id"), "text")
    matches = materialize(
        find_benchmark_matches(texts, read_corpus(spark, sf_dir, "benchmark"))
        .select("doc_id")
        .distinct()
    )
    return docs.join(matches, text_hash == matches["doc_id"], "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null and empty texts produce no tokens."""
    return bpe.encode(docs, load_ranks()).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a ``row`` struct to avoid name collisions with columns an operator adds."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))


def _unnest_columns(nested_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    return nested_df.select("row.*", "text").to(reference_df.schema.toNullable())
