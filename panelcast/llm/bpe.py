"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Texts are packed into blocks, and the words in each block are dictionary-encoded. ``aggregate`` applies the merges
to each distinct word in rank order, and each text then looks up the tokens of its words. No shuffle is needed.
Words are first split at byte boundaries that no token can span, which leaves fewer and shorter words to merge.

During merging, a word is a byte array with four bytes per token: the UTF-8 encoding of a single character, the
token's *symbol*. Symbols sort in rank order, and ``replace`` applies a merge to a whole word at once.
"""

from __future__ import annotations

import base64
import json
import math
import zlib
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from panelcast.llm.blocks import blocks, map_blocks
from panelcast.llm.ragged import lengths_to_offsets, to_lists
from panelcast.llm.vocabulary import SPLIT_PATTERN
from panelcast.llm.words import to_strings

# Bytes of text per block. Larger blocks re-encode common words less often but use more memory.
BLOCK_BYTES = 16 << 20

_FIRST_SYMBOL = 0x10000
_SYMBOL_BYTES = 4

# Map lookups in Spark are linear scans, so the rank map is split into this many hash buckets.
_N_BUCKETS = 1 << 16


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace ``text`` with its ``token_ids``, without special tokens.

    Null and empty texts produce no ids. Every row, including duplicates, is encoded independently and in full. Other
    columns pass through, but an existing ``token_ids`` column is overwritten. Empty input produces empty output.
    """
    input_df = docs.drop("token_ids")
    row_schema = StructType([*input_df.drop("text").schema]).add(
        "token_ids", ArrayType(IntegerType())
    )
    block_schema = (
        StructType()
        .add("words", ArrayType(BinaryType()))
        .add("rows", ArrayType(row_schema))
    )

    def with_symbols(merged_words: Column) -> Column:
        def lookup_symbols(doc: Column) -> Column:
            return F.array_join(
                F.transform(doc["token_ids"], lambda word_idx: merged_words[word_idx]),
                "",
            )

        return F.transform(
            "rows", lambda doc: doc.withField("token_ids", lookup_symbols(doc))
        )

    def encode_block(merges: Column) -> Column:
        return _let(
            F.transform("words", lambda word: _merge_word(word, merges, ranks)),
            with_symbols,
        )

    packed_df = map_blocks(
        input_df,
        partial(_pack_block, _MergeBoundaries(ranks)),
        block_schema,
        block_bytes,
    )
    encoded_df = packed_df.select(
        F.inline(
            _with_constant(
                _build_rank_map(ranks), "ARRAY<MAP<STRING, STRING>>", encode_block
            )
        )
    )
    symbols = F.when(F.col("token_ids") == "", F.array()).otherwise(
        F.split("token_ids", "")
    )
    return encoded_df.withColumn(
        "token_ids",
        F.transform(symbols, lambda symbol: F.ascii(symbol) - _FIRST_SYMBOL),
    )


def _merge_word(word: Column, merges: Column, ranks: Mapping[bytes, int]) -> Column:
    """Encode a word's bytes as symbols by merging the lowest-ranked pair until no mergeable pair remains.

    All occurrences of a pair are merged left to right in one step, so the cost is O(word length) per distinct merge.
    """

    def with_next_merge(symbols: Column) -> Column:
        def lookup_merge(start: Column) -> Column:
            pair = F.substring(symbols, start, 2 * _SYMBOL_BYTES)
            return merges[F.crc32(pair).bitwiseAND(_N_BUCKETS - 1)][pair.cast("string")]

        last_pair_pos = F.greatest(
            F.length(symbols) - (2 * _SYMBOL_BYTES - 1), F.lit(1)
        )
        best_merge = F.array_min(
            F.transform(
                F.sequence(F.lit(1), last_pair_pos, F.lit(_SYMBOL_BYTES)), lookup_merge
            )
        )
        return F.struct(symbols.alias("symbols"), best_merge.alias("merge"))

    def apply_merge(state: Column, _: Column) -> Column:
        merge = state["merge"]
        merged = F.replace(
            state["symbols"].cast("string"),
            F.substring(merge, 2, 2),
            F.substring(merge, 1, 1),
        )
        return F.when(merge.isNull(), state).otherwise(
            _let(merged.cast("binary"), with_next_merge)
        )

    byte_symbols = "".join(
        _rank_to_symbol(ranks[bytes([value])]) for value in range(256)
    )
    unmerged = F.translate(
        F.decode(word, "ISO-8859-1"), "".join(map(chr, range(256))), byte_symbols
    )
    steps = F.array_repeat(F.lit(0), F.length(word) - 1)
    initial_state = _let(unmerged.cast("binary"), with_next_merge)
    return F.aggregate(
        steps, initial_state, apply_merge, lambda state: state["symbols"].cast("string")
    )


def decode(token_ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode token ids to bytes. Null or unknown ids decode to U+FFFD, and a null array decodes to null."""
    tokens_by_id = {
        rank: base64.b64encode(token).decode() for token, rank in ranks.items()
    }
    # Casting to string preserves a token's bytes even if they are an incomplete UTF-8 sequence.
    vocab = F.from_json(
        _json_lit(list(map(tokens_by_id.get, range(max(tokens_by_id) + 1)))),
        "ARRAY<BINARY>",
    ).cast("ARRAY<STRING>")
    return F.array_join(
        F.transform(token_ids, lambda token_id: F.get(vocab, token_id)), "", "\ufffd"
    ).cast("binary")


class _MergeBoundaries:
    """Finds byte pairs that can never merge: the pair is not a token, and neither trigram around it occurs in one."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        triples = {
            token[start : start + 3]
            for token in ranks
            for start in range(len(token) - 2)
        }
        self.pairs = np.array(
            [int.from_bytes(token) for token in ranks if len(token) == 2], np.int32
        )
        self.triples = np.array(list(map(int.from_bytes, triples)), np.int32)

    def cut(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split words at merge boundaries. Return the flattened segments and each word's offset into them."""
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        pairs = data[:-1].astype(np.int32) << 8 | data[1:]
        is_known_triple = np.isin(
            pairs[:-1] << 8 | data[2:], self.triples, kind="table"
        )
        can_merge = np.zeros(len(data) + 1, bool)
        can_merge[1:-1] = np.isin(pairs, self.pairs, kind="table")
        can_merge[1:-2] |= is_known_triple
        can_merge[2:-1] |= is_known_triple
        can_merge[offsets] = False
        boundaries = np.flatnonzero(~can_merge)
        return to_strings(data, np.diff(boundaries)).view(
            pa.large_binary()
        ), np.searchsorted(boundaries, offsets)


def _pack_block(seams: _MergeBoundaries, block: pa.RecordBatch) -> dict[str, pa.Array]:
    """Pack a block into one row: its distinct words, and its rows with word indices in place of token ids."""
    pattern = regex.compile(SPLIT_PATTERN)

    def pretokenize(texts: pa.Array) -> pa.Array:
        matches = [
            pattern.findall(text or "", concurrent=False) for text in texts.to_pylist()
        ]
        return pa.array(matches, pa.list_(pa.binary()))

    word_chunks = [pretokenize(batch["text"]) for batch in blocks([block], 1 << 18)]
    word_offsets = lengths_to_offsets(
        np.concatenate([chunk.value_lengths() for chunk in word_chunks])
    )
    encoded_words = (
        pa.chunked_array([chunk.values for chunk in word_chunks])
        .dictionary_encode()
        .combine_chunks()
    )
    del word_chunks
    segments, segment_offsets = seams.cut(encoded_words.dictionary)
    segments = segments.dictionary_encode()
    indices_by_word = to_lists(segments.indices, np.diff(segment_offsets)).take(
        encoded_words.indices
    )
    indices_by_row = pa.ListArray.from_arrays(
        indices_by_word.offsets.take(word_offsets), indices_by_word.values
    )
    rows = block.drop_columns("text").append_column("token_ids", indices_by_row)
    columns = {"words": segments.dictionary, "rows": rows.to_struct_array()}
    return {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in columns.items()
    }


def _build_rank_map(ranks: Mapping[bytes, int]) -> list[dict[str, str] | None]:
    """Map each mergeable symbol pair to its merged symbol followed by the pair, bucketed by CRC-32.

    A token's bytes merge the same way in any word as they do in isolation, so only one pair can produce each token.
    """
    buckets = defaultdict(dict)
    for token, rank in ranks.items():
        parts = [token[start : start + 1] for start in range(len(token))]
        while len(parts) > 2:
            merge_idx = min(
                range(len(parts) - 1),
                key=lambda i: ranks.get(parts[i] + parts[i + 1], math.inf),
            )
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        if len(parts) == 2:
            if any(ranks.get(part, math.inf) > rank for part in parts):
                raise ValueError(
                    f"Token {rank} is not made of two tokens of lower rank."
                )
            pair = _rank_to_symbol(ranks[parts[0]]) + _rank_to_symbol(ranks[parts[1]])
            buckets[zlib.crc32(pair.encode()) % _N_BUCKETS][pair] = (
                _rank_to_symbol(rank) + pair
            )
    return list(map(buckets.get, range(_N_BUCKETS)))


def _rank_to_symbol(rank: int) -> str:
    return chr(_FIRST_SYMBOL + rank)


def _with_constant(
    value: list, data_type: str, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to a large literal, stored as one JSON string in the query plan and parsed once per row."""
    return _let(
        _json_lit(value),
        lambda json_text: _let(F.from_json(json_text, data_type), func),
    )


def _json_lit(value: list) -> Column:
    return F.lit(json.dumps(value, ensure_ascii=False, separators=(",", ":")))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does no subexpression elimination inside lambdas."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, func)
