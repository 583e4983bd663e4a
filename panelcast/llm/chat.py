"""Format conversations into training windows that fit a token budget without splitting turns."""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.blocks import map_rows, materialize
from panelcast.llm.chat_template import (
    ASSISTANT,
    SYSTEM,
    parse_turns,
    render_turn,
    unescape,
)
from panelcast.llm.vocabulary import broadcast_encoder
from panelcast.operators.ordering import add_row_number

# Longer conversations are split into sections of this many turns, which are formatted in parallel.
SECTION_TURNS = 256

_WINDOW_SCHEMA = (
    "conv_id BIGINT, first_turn BIGINT, n_repeated INT, text STRING, n_tokens BIGINT, over_budget BOOLEAN, "
    "loss_spans ARRAY<STRUCT<start BIGINT, end BIGINT>>"
)
_AUDIT_SCHEMA = (
    "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
    "formatted_chars BIGINT, n_windows BIGINT, n_over_budget BIGINT"
)


@dataclass(frozen=True)
class TokenBudget:
    """Limits on the tokens per window and on the history repeated from earlier turns."""

    max_tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 4

    def __post_init__(self) -> None:
        if (
            self.max_tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < SECTION_TURNS
        ):
            raise ValueError(f"{self} is out of range.")


def build_chat_windows(
    turns_df: DataFrame, ranks: Mapping[bytes, int], budget: TokenBudget = TokenBudget()
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows into one row per window. Other columns are ignored.

    Every turn is new in exactly one window, and ``first_turn`` is the zero-based index of a window's first new turn.
    The new turns follow ``n_repeated`` context turns: the system turn, if the conversation starts with one, and as
    much recent history as the budget allows. ``loss_spans`` are the code point ranges of ``text`` to train on. They
    cover only the text of new assistant turns, so no target is counted twice. A turn that exceeds the budget is not
    truncated, and its window is flagged ``over_budget``. A new window also starts every ``SECTION_TURNS`` turns.

    Rows are ordered by turn, nulls last, then by role and text; duplicate rows count as separate turns. A null role
    or text is treated as an empty string. Rows with a null conv_id are dropped. Empty input produces no windows.
    """
    encoder = broadcast_encoder(turns_df.sparkSession, ranks)

    def format_sections(sections):
        for section in sections:
            yield from _render_windows(section, encoder.value, budget)

    return map_rows(
        _split_into_sections(turns_df, budget.history_turns),
        format_sections,
        _WINDOW_SCHEMA,
    )


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Compute counts and checksums for each conversation from its windows, for reconciliation with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256`` and ``loss_chars``
    cover the unescaped text under the loss mask. Hashing is sequential, so a conversation's windows are streamed
    through a single task, one at a time.
    """

    def audit_partition(rows):
        for conv_id, conv_windows in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = n_windows = n_over_budget = 0
            for window in conv_windows:
                formatted_text = window["text"]
                for role, text in parse_turns(formatted_text)[window["n_repeated"] :]:
                    turns_hash.update(f"{role}\n{text}\n".encode())
                    n_turns += 1
                for span in window["loss_spans"]:
                    target = unescape(formatted_text[span["start"] : span["end"]])
                    loss_hash.update(target.encode())
                    loss_chars += len(target)
                formatted_chars += len(formatted_text)
                n_windows += 1
                n_over_budget += window["over_budget"]
            checksums = (
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
            )
            yield conv_id, *checksums, formatted_chars, n_windows, n_over_budget

    return map_rows(
        windows_df.repartition("conv_id").sortWithinPartitions("conv_id", "first_turn"),
        audit_partition,
        _AUDIT_SCHEMA,
    )


def choose_spans(
    token_counts: Sequence[int],
    first_new_turn: int,
    has_system: bool,
    budget: TokenBudget,
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of each window's context turns and new turns, using prefix sums of the token counts."""
    prefix_sums = list(accumulate(token_counts, initial=0))
    start = first_new_turn
    while start < len(token_counts):
        system_turns = [0] if has_system and start else []
        available_tokens = budget.max_tokens - len(system_turns) * token_counts[0]
        history_budget = min(
            budget.history_tokens, available_tokens - token_counts[start]
        )
        min_history_start = max(start - budget.history_turns, len(system_turns))
        history_start = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget, min_history_start, start
        )
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
            start + 1,
        )
        yield [*system_turns, *range(history_start, start)], range(start, end)
        start = end


def _render_windows(
    section: dict, encoder: tiktoken.Encoding, budget: TokenBudget
) -> Iterator[tuple]:
    roles = [turn["role"] for turn in section["turns"]]
    rendered_turns = [
        render_turn(turn["role"], turn["text"]) for turn in section["turns"]
    ]
    token_counts = [
        len(encoder.encode_ordinary("".join(parts))) for parts in rendered_turns
    ]
    n_context = 1 + budget.history_turns if section["section_no"] else 0
    for context_turns, new_turns in choose_spans(
        token_counts, n_context, roles[0] == SYSTEM, budget
    ):
        window_turns = [*context_turns, *new_turns]
        parts = [part for turn in window_turns for part in rendered_turns[turn]]
        end_offsets = list(accumulate(map(len, parts)))
        text_spans = zip(window_turns, zip(end_offsets[0::3], end_offsets[1::3]))
        loss_spans = [
            span
            for turn, span in text_spans
            if turn in new_turns and roles[turn] == ASSISTANT
        ]
        first_turn = section["section_no"] * SECTION_TURNS + new_turns.start - n_context
        n_tokens = sum(token_counts[turn] for turn in window_turns)
        yield section["conv_id"], first_turn, len(context_turns), "".join(
            parts
        ), n_tokens, n_tokens > budget.max_tokens, loss_spans


def _split_into_sections(turns_df: DataFrame, history_turns: int) -> DataFrame:
    """Return (conv_id, section_no, turns) rows. Later sections are prefixed with the first turn and recent history."""
    sort_cols = ["unnumbered", "turn", "role", "text"]
    valid_df = turns_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_cols))).alias("turns")
    long_conv_ids = materialize(
        valid_df.groupBy("conv_id")
        .count()
        .filter(F.col("count") > SECTION_TURNS)
        .select("conv_id")
    )
    unsplit_df = (
        valid_df.join(long_conv_ids, "conv_id", "left_anti")
        .groupBy("conv_id")
        .agg(sorted_turns, F.lit(0).alias("section_no"))
    )

    numbered_df = add_row_number(
        valid_df.join(long_conv_ids, "conv_id"), ["conv_id"], sort_cols, "position"
    )
    first_section, last_section = (
        F.floor((F.col("position") - 1 + offset) / SECTION_TURNS)
        for offset in (0, history_turns)
    )
    first_turns_df = numbered_df.filter("position = 1").select(
        "conv_id", F.array(F.struct(*sort_cols)).alias("opening")
    )
    split_df = (
        numbered_df.withColumn(
            "section_no", F.explode(F.sequence(first_section, last_section))
        )
        .groupBy("conv_id", "section_no")
        .agg(sorted_turns)
        .join(first_turns_df, "conv_id")
        .selectExpr(
            "conv_id",
            "section_no",
            "IF(section_no = 0, turns, concat(opening, turns)) AS turns",
        )
    )
    return unsplit_df.unionByName(split_df)
