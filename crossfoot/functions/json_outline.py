"""Validate JSON of any depth and size in one non-recursive pass, and find its split points."""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from dataclasses import dataclass

# Parsers and Spark's variants are recursive, so much deeper nesting would overflow the stack.
MAX_DEPTH = 200
MAX_BYTES = 96 << 20
_TOKEN_PATTERN = re.compile(
    rb"""[ \t\n\r]*+(?:
      (?P<opening>[\[{]) | (?P<closing>[\]}]) | (?P<comma>,) | (?P<colon>:) | (?P<end>\Z)
    | (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
    | (?P<literal>true|false|null|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)
    | (?P<other>.))""",
    re.VERBOSE | re.DOTALL,
)
_VALUE_START_TOKENS = frozenset({"opening", "string", "literal"})


@dataclass(slots=True)
class Node:
    """A JSON value's byte range in its document. ``members`` is kept only if it may be split."""

    document: bytes
    start: int
    end: int
    depth: int = 0
    members: dict[str, Node] | list[Node] | None = None

    @property
    def text(self) -> str:
        """The value's JSON text."""
        return self.document[self.start : self.end].decode(errors="replace")

    @property
    def fits(self) -> bool:
        """Whether the value is within the depth and size limits for parsing without a split."""
        return self.depth <= MAX_DEPTH and self.end - self.start <= MAX_BYTES


def parse_outline(document: bytes, expand_keys: Collection[str]) -> Node | None:
    """Return the root node, or ``None`` if the JSON is invalid. Duplicate keys keep the last value.

    Members are retained for the root, for nodes that exceed the limits, and for nodes whose path
    consists only of ``expand_keys``.
    """
    sentinel = Node(document, 0, len(document), members=[])
    # Track the innermost open container, whether to retain its members, and its pending key.
    parent = sentinel
    keep_members = True
    key = None
    stack = []
    expected = _VALUE_START_TOKENS
    for token in _TOKEN_PATTERN.finditer(document):
        kind = token.lastgroup
        if kind not in expected:
            return None
        node = None
        in_object = isinstance(parent.members, dict)
        if kind == "end":
            return sentinel.members[0]
        if kind == "opening":
            stack.append((parent, keep_members, key))
            keep_members = keep_members and (parent is sentinel or key in expand_keys)
            key = None
            members, expected = (
                ({}, {"string"}) if token[kind] == b"{" else ([], _VALUE_START_TOKENS)
            )
            parent = Node(document, *token.span(kind), 1, members)
            expected = expected | {"closing"}
        elif kind == "closing":
            if (token[kind] == b"}") != in_object:
                return None
            node, parent.end = parent, token.end()
            if node.fits and not keep_members:
                node.members = None
            parent, keep_members, key = stack.pop()
        elif kind in ("comma", "colon"):
            expected = (
                {"string"} if kind == "comma" and in_object else _VALUE_START_TOKENS
            )
        elif in_object and key is None:
            key = json.loads(token[kind].decode(errors="replace"))
            expected = {"colon"}
        else:
            node = Node(document, *token.span(kind))
        if node:
            _add_child(parent, key, node)
            key = None
            expected = {"end"} if parent is sentinel else {"comma", "closing"}
    return None


def outline_to_python(root: Node) -> object:
    """Convert an outline to Python data. Arrays with retained members become lists of nodes."""
    result = {}
    stack = [(result, None, root)]
    while stack:
        target, key, node = stack.pop()
        if isinstance(node.members, dict):
            target[key] = {}
            stack += [(target[key], *member) for member in node.members.items()]
        else:
            target[key] = loads(node.text) if node.members is None else node.members
    return result[None]


def loads(text: str) -> object:
    """Parse JSON with ``json.loads``, reading integers that are too long for it as floats."""
    return json.loads(
        text, parse_int=lambda digits: (int if len(digits) < 999 else float)(digits)
    )


def _add_child(parent: Node, key: str | None, node: Node) -> None:
    parent.depth = max(parent.depth, node.depth + 1)
    if key is None:
        parent.members.append(node)
    else:
        parent.members[key] = node
