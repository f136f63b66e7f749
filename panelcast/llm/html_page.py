"""A lenient HTML parser that turns any input, however malformed, into text blocks in a role tree.

A role is a position in the page, identified by the path of element signatures from the root.
Containers and table elements are numbered among matching siblings, so each gets its own role;
paragraphs, list items and other repeating elements share one. Pages generated from the same
template share their roles.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

from panelcast.llm.html_markup import (
    BLOCK_TAGS,
    HEADING_TAGS,
    LAYOUT_TAGS,
    VOID_TAGS,
    MarkupHint,
    describe,
    tokenize_html,
)

ROOT_TOKEN = 0

# The open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_IGNORED_TAGS = frozenset(["", "html", "head", "body"])
# Character references far outside Unicode. Python refuses to parse ints with thousands of digits.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


def _hash_token(parent_token: int, name: str) -> int:
    return xxh64_intdigest(name.encode(), parent_token) >> 1


@dataclass(eq=False, slots=True)
class Role:
    token: int
    parent: "Role | None"
    depth: int
    tag: str
    signature: str
    mark: MarkupHint
    count: int = 0
    children: dict[str, "Role"] = field(default_factory=dict)


class Block(NamedTuple):
    """A run of text with HTML entities decoded. ``linked`` counts its characters inside links."""

    role: Role
    text: str
    linked: int

    @property
    def token(self) -> int:
        return _hash_token(self.role.token, self.text)


class Page(NamedTuple):
    """A parsed page: its roles, parents before children, and its blocks in document order."""

    roles: list[Role]
    blocks: list[Block]


class _OpenElement(NamedTuple):
    """An unclosed element. ``block`` is the stack index of the element that owns its role."""

    tag: str
    role: Role
    block: int
    in_link: bool
    numbers: dict[str, int]


class _PageBuilder:
    def __init__(self):
        root = Role(ROOT_TOKEN, None, 0, "div", "", MarkupHint.NONE, count=1)
        self.page = Page([root], [])
        self._stack = [_OpenElement("", root, 0, False, {})]
        self._places = defaultdict(list)
        self._parts, self._linked = [], 0

    def add_text(self, raw_text: str) -> None:
        self._parts.append(text := _decode_entities(raw_text))
        if self._stack[-1].in_link:
            self._linked += len(text.strip())

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                block = Block(self._stack[-1].role, text, min(self._linked, len(text)))
                self.page.blocks.append(block)
            self._parts, self._linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                self._stack[block_index := self._stack[-1].block].tag in tags_to_close
            ):
                self._pop_to(block_index)
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and attributes.endswith("/")
        ):
            return
        parent = self._stack[-1]
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        signature, hint = describe(tag, attributes)
        self._places[tag].append(len(self._stack))
        if tag in BLOCK_TAGS or hint is not MarkupHint.NONE:
            self.end_block()
            role = self._enter(parent, tag, signature, hint)
            self._stack.append(_OpenElement(tag, role, len(self._stack), in_link, {}))
        else:
            self._stack.append(
                _OpenElement(tag, parent.role, parent.block, in_link, parent.numbers)
            )

    def end(self, tag: str) -> None:
        """Handle an end tag. Unmatched tags close no element, and inline tags close no block."""
        block_index = self._stack[-1].block
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag in HEADING_TAGS and self._stack[block_index].tag in HEADING_TAGS:
            self._pop_to(block_index)
        elif (indices := self._places[tag]) and self._stack[indices[-1]].block in (
            indices[-1],
            block_index,
        ):
            self._pop_to(indices[-1])

    def _enter(
        self, parent: _OpenElement, tag: str, signature: str, hint: MarkupHint
    ) -> Role:
        key = f"<{signature} {hint.name}>"
        parent_role = parent.role
        if tag in LAYOUT_TAGS:
            ordinal = parent.numbers[key] = parent.numbers.get(key, 0) + 1
            key += str(ordinal)
        if (role := parent_role.children.get(key)) is None:
            role = Role(
                _hash_token(parent_role.token, key),
                parent_role,
                parent_role.depth + 1,
                tag,
                signature,
                hint,
            )
            parent_role.children[key] = role
            self.page.roles.append(role)
        role.count += 1
        return role

    def _pop_to(self, index: int) -> None:
        if index <= self._stack[-1].block:
            self.end_block()
        while len(self._stack) > index:
            self._places[self._stack.pop().tag].pop()


def _decode_entities(raw_text: str) -> str:
    return (
        unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", raw_text))
        if "&" in raw_text
        else raw_text
    )


def parse_page(html: bytes) -> Page:
    """Parse UTF-8 encoded HTML into roles and text blocks."""
    builder = _PageBuilder()
    for text, tag, is_end_tag, attributes in tokenize_html(
        html.decode("utf-8-sig", errors="replace")
    ):
        if text:
            builder.add_text(text)
        if tag == "br":
            builder.add_text(" ")
        elif tag in _IGNORED_TAGS:
            continue
        elif is_end_tag:
            builder.end(tag)
        else:
            builder.start(tag, attributes)
    builder.end_block()
    return builder.page
