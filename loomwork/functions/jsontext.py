"""Exact JSON literal extraction, the per-row helper behind the JSON operators.

Spark's JSON functions re-render number literals through doubles (``86.0640``
becomes ``86.064``) and rewrite some string escapes. The operators use the built-in
functions for every row and call these helpers only for rows whose text holds such
literals, so the values come out as written.
"""

from __future__ import annotations

import json
import re

_COMPACT = re.compile(r'("(?:[^"\\]|\\.)*")|\s+', re.S)

# Text in which Spark's re-rendering of JSON could differ from what was written:
# fractions ending in 0, exponents, long digit runs, negative zero, fractions below
# 0.001 or from 10,000,000 up (shown in scientific notation), \u and \/ escapes.
NONCANONICAL_JSON = (
    r"\.[0-9]*0(?![0-9])|[0-9][eE]|\.[0-9]{16,}|[0-9]{19,}|-0(?![.0-9])"
    r"|(?<![0-9])0\.00|[0-9]{8,}\.|\\u|\\/"
)


class Literal(str):
    """A number literal exactly as written."""


def _load(text: str):
    return json.loads(
        text,
        parse_float=Literal,
        parse_int=Literal,
        object_pairs_hook=_first_wins,
    )


def _first_wins(pairs):
    out = {}
    for k, v in pairs:
        out.setdefault(k, v)
    return out


def compact(text: str) -> str:
    """Remove white space outside strings; strings and numbers stay as written."""
    return _COMPACT.sub(lambda m: m.group(1) or "", text)


def parse_object(text: str | None) -> dict | None:
    """The document as a dict (numbers as ``Literal``), or None when it is NULL,
    malformed or not an object."""
    if text is None:
        return None
    try:
        value = _load(text)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def member_text(text: str | None, key: str) -> str | None:
    """Compact JSON text of the top-level member ``key`` (a string value without its
    quotes); None when the document is not an object or lacks the member."""
    if parse_object(text) is None:
        return None
    doc = compact(text)
    decoder = json.JSONDecoder()
    pos = 1
    while pos < len(doc) and doc[pos] != "}":
        name, pos = decoder.raw_decode(doc, pos)
        start = pos + 1
        value, pos = decoder.raw_decode(doc, start)
        if name == key:
            if isinstance(value, str):
                return value
            return None if value is None else doc[start:pos]
        if doc[pos] == ",":
            pos += 1
    return None


def leaf_text(value) -> str | None:
    """A member value as text: a string's content, a number's or boolean's literal,
    compact JSON for objects and arrays, None for JSON null."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return str.__str__(value)
    return _render(value)


def _render(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, Literal):
        return str.__str__(value)
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, list):
        return "[" + ",".join(_render(v) for v in value) + "]"
    return "{" + ",".join(
        json.dumps(k, ensure_ascii=False) + ":" + _render(v) for k, v in value.items()
    ) + "}"


def path_texts(text: str | None, paths: list[tuple[str, ...]]) -> list[str | None] | None:
    """Text of each path (as ``leaf_text``) in the document; None for the whole row
    when the document is not a JSON object."""
    doc = parse_object(text)
    if doc is None:
        return None
    out = []
    for path in paths:
        node = doc
        for step in path:
            node = node.get(step) if isinstance(node, dict) else None
            if node is None:
                break
        out.append(leaf_text(node))
    return out
