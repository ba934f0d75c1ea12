"""Lenient HTML parser that extracts the title and timeline events from a patent page."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape

from molclaim.functions.text import WHITE_SPACE

# (tag name, itemprop) selectors for an event and for its type, title and date fields.
EVENT = ("dd", "events")
EVENT_FIELDS = (("span", "type"), ("span", "title"), ("time", "date"))

_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TAG_TAIL_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?+[^>=]*+)*+>?"""
_MARKUP = re.compile(
    rf"""(<(?: !--(?:-?>|.*?(?:--!?>|\Z))
             | (?i:script(?=[\s/>]).*?(?:</script(?=[\s/>])[^>]*>?|\Z))
             | (?i:style(?=[\s/>]).*?(?:</style(?=[\s/>])[^>]*>?|\Z))
             | /?[A-Za-z]{_TAG_TAIL_PATTERN}
             | [!?/][^>]*>? ))""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*)(.*)>", re.DOTALL | re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

Event = tuple[str | None, str | None, str | None]


def _parse_tag(markup: str) -> tuple[str | None, str | None, bool, bool]:
    """Parse a tag into (name, itemprop, is_opening, is_closing). Comments, scripts and styles set neither flag."""
    tag = _TAG.fullmatch(markup)
    name = tag and tag[2].lower()
    if name in (None, "script", "style"):
        return None, None, False, False
    if tag[1]:
        return name, None, False, True
    values = (
        "".join(value)
        for attribute, *value in _ATTRIBUTE.findall(tag[3])
        if attribute.lower() == "itemprop"
    )
    return (
        name,
        unescape(next(values, "")),
        True,
        name in _VOID_ELEMENTS or markup.endswith("/>"),
    )


# Pages repeat the same few tags. Long markup, such as a script, bypasses the cache to keep it small.
_parse_tag_cached = lru_cache(maxsize=1 << 15)(_parse_tag)


def parse_page(html: str) -> tuple[str | None, list[Event]]:
    """Return the text of the first title element and each event's (type, title, date) in document order.

    Values are stripped, and None if missing or blank. An unclosed element ends with its parent or the document.
    """
    tokens = _MARKUP.split(html)
    text_nodes, (title, events, end_positions) = tokens[::2], _find_elements(
        tokens[1::2]
    )

    def get_text(start: int | None) -> str | None:
        if start is None:
            return None
        return (
            "".join(map(unescape, text_nodes[start : end_positions.get(start)])).strip(
                WHITE_SPACE
            )
            or None
        )

    return get_text(title), [
        tuple(map(get_text, map(fields.get, EVENT_FIELDS))) for fields in events
    ]


def _find_elements(tags: list[str]) -> tuple[int | None, list[dict], dict[int, int]]:
    """Locate the title, each event's first element per (name, itemprop), and the end of every closed element.

    An element is identified by the index of its first text node; its end is the index of the first text node after it.
    """
    title, events, end_positions = None, {}, {}
    stack = []
    open_counts = defaultdict(int)
    open_events = []
    for position, tag in enumerate(tags, 1):
        name, itemprop, is_opening, is_closing = (
            _parse_tag_cached(tag) if len(tag) < 200 else _parse_tag(tag)
        )
        if is_opening:
            stack.append((name, position))
            open_counts[name] += 1
            if name == "title":
                title = title or position
            elif (name, itemprop) == EVENT:
                open_events.append(events.setdefault(position, {}))
            elif itemprop:
                for fields in open_events:
                    fields.setdefault((name, itemprop), position)
        if is_closing and open_counts[name]:
            closed_name = None
            while closed_name != name:
                closed_name, start = stack.pop()
                open_counts[closed_name] -= 1
                end_positions[start] = position
                if start in events:
                    open_events.pop()
    return title, list(events.values()), end_positions
