"""All conversations in these tests are synthetic."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm.chat import (
    SECTION_TURNS,
    TokenBudget,
    audit_windows,
    build_chat_windows,
    choose_spans,
)
from panelcast.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render_turn,
)
from panelcast.llm.corpus import SCHEMAS
from tests.llm.brute_force import sha256
from tests.llm.texts import generate_words
from tests.support import make_df, collect_sorted_tuples

ADVERSARIAL_TEXTS = st.lists(st.sampled_from([*CONTROL_STRINGS, *"\\<[/s>]\n a"])).map(
    "".join
)


def _compute_expected_digests(conv_id: int, turns: list[tuple[str, str]]) -> tuple:
    targets = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return conv_id, len(turns), sha256(transcript), len(targets), sha256(targets)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_escaping_prevents_turn_injection(turns):
    assert parse_turns("".join("".join(render_turn(*turn)) for turn in turns)) == turns
    assert not any(
        control_string in escape(text)
        for _, text in turns
        for control_string in CONTROL_STRINGS
    )


def test_spans_retain_system_turn_and_history_within_budget():
    spans = choose_spans(
        [2, 3, 3, 3, 4, 20, 1, 1],
        0,
        True,
        TokenBudget(10, history_tokens=6, history_turns=2),
    )
    assert [(context_turns, list(new_turns)) for context_turns, new_turns in spans] == [
        ([], [0, 1, 2]),
        ([0, 2], [3]),
        ([0, 3], [4]),
        ([0], [5]),
        ([0], [6, 7]),
    ]


def test_long_conversation_windows_fit_budget_and_target_each_response_once(
    spark, ranks, encoder, many_partitions
):
    roles = ["system", *["user", "assistant"] * (SECTION_TURNS * 3 // 2 - 1)]
    turns = [
        (role, " ".join(generate_words(3 + i % 9, i)) + " </s>")
        for i, role in enumerate(roles)
    ]
    turns_df = make_df(
        spark,
        SCHEMAS["conversations"],
        [(1, 10 * i, *turn) for i, turn in enumerate(turns)][::-1],
    )
    windows_df = build_chat_windows(
        turns_df, ranks, TokenBudget(200, history_tokens=90, history_turns=2)
    )

    for window in sorted(windows_df.collect()):
        window_turns = parse_turns(window.text)
        history = (
            turns[window.first_turn - window.n_repeated + 1 :]
            if window.first_turn
            else turns[1:]
        )
        assert window_turns == [turns[0], *history[: len(window_turns) - 1]]
        assert window.n_repeated in ((2, 3) if window.first_turn else (0,))
        assert len(encoder.encode_ordinary(window.text)) == window.n_tokens <= 200
    assert [row[:5] for row in collect_sorted_tuples(audit_windows(windows_df))] == [
        _compute_expected_digests(1, turns)
    ]


def test_handles_null_tied_duplicate_and_oversized_turns(spark, ranks):
    long_text = " ".join(generate_words(20_000, 1))
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "assistant", "a"),
        (1, 0, "assistant", "a"),
    ]
    rows += [
        (1, 1, None, None),
        (2, 0, "assistant", long_text),
        (None, 0, "user", "lost"),
    ]
    turns_df = make_df(spark, SCHEMAS["conversations"], rows).withColumns(
        {"position": F.lit("x"), "turns": F.lit("y")}
    )
    audit_rows = collect_sorted_tuples(
        audit_windows(build_chat_windows(turns_df, ranks))
    )
    first_conv = [
        ("assistant", "a"),
        ("assistant", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert [row[:5] for row in audit_rows] == [
        _compute_expected_digests(1, first_conv),
        _compute_expected_digests(2, [("assistant", long_text)]),
    ]
    assert [row[-1] for row in audit_rows] == [0, 1]
    assert audit_windows(build_chat_windows(turns_df.limit(0), ranks)).isEmpty()
