from __future__ import annotations

import random

from pyspark.sql import functions as F

from panelcast.llm import bpe, jobs
from tests.llm.brute_force import sha256
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import collect_sorted_tuples


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, encoder):
    rng = random.Random(1)
    long_words = [
        "a" * 200_001,
        " " * 3000 + "x",
        "".join(rng.choices("etaoin", k=3000)),
        "=-" * 999,
    ]
    random_texts = [
        "".join(rng.choices("aab  ''sl\n1é.\U0001f600", k=30)) for _ in range(200)
    ]
    vocab_text = "\n".join(token.decode(errors="ignore") for token in ranks)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *long_words,
        *random_texts,
        vocab_text,
        " ".join(generate_words(30_000, 2)),
    ]
    rows = [(None, "no id"), *enumerate(texts)]
    conflicting_columns = {
        "token_ids": F.lit("old"),
        "words": F.lit(1),
        "rows": F.lit(2),
    }

    encoded_df = bpe.encode(
        documents(spark, rows).withColumns(conflicting_columns),
        ranks,
        block_bytes=50_000,
    )
    decoded_df = encoded_df.withColumn("decoded", bpe.decode(F.col("token_ids"), ranks))
    expected = [
        (doc_id, 1, 2, encoder.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(decoded_df) == sorted(expected, key=repr)


def test_merges_apply_by_rank_then_left_to_right(spark):
    ranks = {bytes([value]): value for value in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
        b"abc": 259,
    }
    encoded_df = bpe.encode(documents(spark, enumerate(["abc", "aaa", "aab"])), ranks)
    assert collect_sorted_tuples(encoded_df) == [
        (0, [259]),
        (1, [258, 97]),
        (2, [97, 257]),
    ]
    assert bpe.encode(documents(spark, []), ranks).isEmpty()
    decoded_df = spark.range(1).select(
        bpe.decode(F.array(*map(F.lit, [259, -1, None, 999])), ranks).alias("bytes")
    )
    assert collect_sorted_tuples(decoded_df) == [(("abc" + "�" * 3).encode(),)]


def test_round_trip_job_matches_tiktoken_on_corpus(
    spark, medium_dir, column_of, encoder
):
    expected = []
    for doc_id, text in column_of("documents", "text").items():
        token_ids = encoder.encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(" ".join(map(str, token_ids))),
                sha256(text),
            )
        )
    assert collect_sorted_tuples(jobs.bpe_round_trip(spark, medium_dir)) == sorted(
        expected, key=repr
    )
