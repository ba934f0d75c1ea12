"""Parse patent pages into an element tree with the standard library's HTML parser."""

from __future__ import annotations

import re
from datetime import date
from functools import cache
from html.parser import HTMLParser
from types import SimpleNamespace


class Element:
    def __init__(self, name, itemprop=None):
        self.name = name
        self.itemprop = itemprop
        self.children = []

    def text(self):
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def find(self, name, itemprop=None):
        for child in self.children:
            if isinstance(child, Element):
                if child.name == name and itemprop in (None, child.itemprop):
                    yield child
                yield from child.find(name, itemprop)

    def first_text(self, name, itemprop=None):
        return (
            next(
                (element.text().strip() for element in self.find(name, itemprop)), None
            )
            or None
        )


class HtmlTreeBuilder(HTMLParser):
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self):
        super().__init__()
        self.open = [Element("page")]

    def handle_starttag(self, tag, attrs):
        self.open[-1].children.append(Element(tag, dict(attrs).get("itemprop")))
        if tag not in ("meta", "br", "hr", "img", "link", "input"):
            self.open.append(self.open[-1].children[-1])

    def handle_endtag(self, tag):
        if any(element.name == tag for element in self.open):
            while self.open.pop().name != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].name not in ("script", "style"):
            self.open[-1].children.append(data)


def try_parse_date(text, pattern=r"(\d{4})-(\d\d)-(\d\d)"):
    try:
        return date(*map(int, re.fullmatch(pattern, text or "", re.A).groups()))
    except (AttributeError, ValueError):
        return None


@cache
def read(html):
    parser = HtmlTreeBuilder()
    parser.feed(html)
    parser.close()
    root = parser.open[0]
    page = SimpleNamespace(
        title=root.first_text("title"), expiry=None, status=None, status_detail=None
    )
    page.title_id = page.title and page.title.split()[0]
    page.events = [
        (
            event.first_text("span", "type"),
            event.first_text("span", "title"),
            event.first_text("time", "date"),
        )
        for event in root.find("dd", "events")
    ]
    for event_type, title, date_text in page.events:
        if event_type == "legal-status" and date_text == "Status":
            page.status = title
        elif event_type == "legal-status" and date_text:
            page.expiry, page.status_detail = date_text, title
    page.expiry_date = try_parse_date(page.expiry)
    page.in_force = page.status and page.status.startswith("Active")
    page.ends = page.expiry_date if page.in_force else None
    page.values = (page.expiry, page.status, page.status_detail)
    return page


EMPTY_PAGE = read("")
