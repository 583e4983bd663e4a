"""Chat template rendering and parsing. Control strings delimit turns and are escaped when they occur in the text."""

from __future__ import annotations

import re

SYSTEM, ASSISTANT = "system", "assistant"

# Opening and closing markers for each role. Other roles use the generic form [ROLE]name[TEXT]text[/ROLE].
_ROLE_MARKERS = {
    SYSTEM: ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
_ROLE = "[ROLE]"
_TEXT = "[TEXT]"
_ROLE_END = "[/ROLE]"

CONTROL_STRINGS = (
    *(marker for pair in _ROLE_MARKERS.values() for marker in pair),
    _ROLE,
    _TEXT,
    _ROLE_END,
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_MARKER = {prefix: role for role, (prefix, _) in _ROLE_MARKERS.items()}


def escape(text: str) -> str:
    """Double every backslash, then escape each control string by inserting a backslash after its first character."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening marker, escaped text and closing marker.

    No token spans the trailing newline, so a window's token count is the sum of its turns' token counts.
    """
    prefix, suffix = _ROLE_MARKERS.get(role) or (
        f"{_ROLE}{escape(role)}{_TEXT}",
        _ROLE_END,
    )
    return prefix, escape(text), f"{suffix}\n"


def parse_turns(formatted_text: str) -> list[tuple[str, str]]:
    """Parse formatted text into one (role, text) pair per turn."""
    parts = _CONTROL_PATTERN.split(formatted_text)
    return [
        (_ROLE_BY_MARKER.get(marker) or unescape(text_before), unescape(text_after))
        for text_before, marker, text_after in zip(
            parts[0::2], parts[1::2], parts[2::2]
        )
        if marker in _ROLE_BY_MARKER or marker == _TEXT
    ]
