"""Parse possibly malformed HTML into a tree of block elements and their text blocks.

A node is identified by its host and label path, so the trees of pages from the same site can be merged on node id.
Siblings with the same label, such as an article's paragraphs, are collapsed into one node.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Node kinds, inferred from the markup. A plain element only structures its parent's text.
UNMARKED = "unmarked"
PLAIN = "plain"
ARTICLE = "article"
BOILERPLATE = "boilerplate"

# Tag names, grouped by how the parser handles them.
_NON_TEXT_TAGS = "script style title textarea noscript iframe template svg select"
_BREAK_TAGS = frozenset("br hr".split())
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure figcaption "
    "table caption thead tbody tfoot tr td th details summary".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset("div section article main address center fieldset".split())
)
_CONTROL_TAGS = frozenset("button label".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())

# Without a class or id, these elements are distinguished from their siblings by position.
_NUMBERED_TAGS = frozenset("div section td".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in a class, id or role that mark an element as boilerplate.
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer contentinfo "
    "sidebar complementary widget related share social cookie cookies consent notice popup modal newsletter "
    "subscribe comment comments reply replies".split()
)

_ATTRIBUTE_LIST_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({_NON_TEXT_TAGS.replace(' ', '|')})(?=[\s>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HOST_PATTERN = re.compile(r"(?:[a-z][a-z0-9+.-]*:(?=//))?/*(?:[^/?#@]*@)?([^/?#:]*)")
_LETTERS_PATTERN = re.compile("[a-z]+")

# Modifier classes such as has-sidebar describe an element's context, not the element itself.
_MODIFIER_PATTERN = re.compile(r"\b(?:has|no|with|without|category|tag)[-_][\w-]*")


@dataclass(slots=True)
class Node:
    """An element, or a group of siblings with the same label. ``parent`` is an index into ``Page.nodes``."""

    node_id: int
    parent: int
    kind: str
    children: list[int] = field(default_factory=list)


class Page:
    """A parsed page: ``nodes`` (parents first) and ``blocks`` of (node index, text, link character count)."""

    def __init__(self, url: str | None, markup: str | None) -> None:
        # Treat a page without a host as its own site.
        site = _HOST_PATTERN.match((url or "").strip().lower())[1] or markup or ""
        self.nodes = [Node(fingerprint(site), -1, UNMARKED)]
        self.blocks: list[tuple[int, str, int]] = []
        self._positions: dict[tuple[int, str], int] = {}
        self._n_numbered: Counter[tuple[int, str]] = Counter()
        self._open, self._n_open = [("", 0, 0)], Counter()
        self._n_elements = self._link_chars = 0
        self._text: list[str] = []
        self._in_link = False
        self._muted: list[str] = []

        parts = _MARKUP_PATTERN.split(markup or "")
        self._add_text(parts[0])
        for closing_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                self._add_tag(tag.lower(), bool(closing_slash), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    @property
    def layout(self) -> int:
        """Hash of the page's node ids, shared by all pages of a site that have the same nodes."""
        return fingerprint(repr([node.node_id for node in self.nodes]))

    def style(self, node: Node) -> int:
        """Return a hash of the node's sequence of children."""
        return fingerprint(repr([self.nodes[child].node_id for child in node.children]))

    def _add_text(self, text: str) -> None:
        if not self._muted:
            self._text.append(html.unescape(text))
            self._link_chars += self._in_link * len(self._text[-1])

    def _add_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if is_closing:
                self._in_link = False
                self._close(tag)
            else:
                self._start(tag, attributes)
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag == "a":
            self._in_link = not is_closing
        elif self._muted:
            if tag == self._muted[-1]:
                self._muted = self._muted[:-1] if is_closing else [*self._muted, tag]
        elif (
            not is_closing
            and tag not in _VOID_TAGS
            and tag not in _DOCUMENT_TAGS
            and (attributes or tag in _CONTROL_TAGS)
        ):
            words, is_hidden = _parse_attributes(attributes)
            if is_hidden or tag in _CONTROL_TAGS or not _ADVERT_WORDS.isdisjoint(words):
                self._muted = [tag]

    def _start(self, tag: str, attributes: str) -> None:
        while (
            innermost := self._open[-1][0]
        ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(innermost)
        _, parent, parent_element = self._open[-1]
        words, is_hidden = _parse_attributes(attributes) if attributes else ([], False)
        kind = BOILERPLATE if is_hidden else self._kind(tag, words)
        label = " ".join((kind, tag, *words))
        if tag in _NUMBERED_TAGS and not words:
            self._n_numbered[parent_element, tag] += 1
            label += f" {self._n_numbered[parent_element, tag]}"

        node_idx = self._positions.setdefault((parent, label), len(self.nodes))
        if node_idx == len(self.nodes):
            self.nodes.append(
                Node(fingerprint(label, self.nodes[parent].node_id), parent, kind)
            )
        if self.nodes[parent].children[-1:] != [node_idx]:
            self.nodes[parent].children.append(node_idx)
        self._n_elements += 1
        self._open.append((tag, node_idx, self._n_elements))
        self._n_open[tag] += 1

    def _kind(self, tag: str, words: list[str]) -> str:
        boilerplate_markers = _BOILERPLATE_WORDS.intersection(
            words
        ) | _BOILERPLATE_TAGS.intersection([tag])
        # A header inside an article contains the title, so it is not boilerplate.
        if boilerplate_markers and not (
            boilerplate_markers == {"header"} and self._n_open["article"]
        ):
            return BOILERPLATE
        if tag in ("article", "main") or "main" in words:
            return ARTICLE
        return PLAIN if tag in _PROSE_TAGS and not words else UNMARKED

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        remaining = self._n_open[tag] - 1
        while 0 <= remaining < self._n_open[tag]:
            self._n_open[self._open.pop()[0]] -= 1

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(
                    (self._open[-1][1], text, min(self._link_chars, len(text)))
                )
            self._text, self._link_chars = [], 0
        self._muted = []


def fingerprint(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash of the text."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the alphabetic words in an element's class, id and role, and whether the element is hidden."""
    values = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = _LETTERS_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))
    return sorted(set(words)), "hidden" in values or "display:none" in values.get(
        "style", ""
    ).replace(" ", "")
