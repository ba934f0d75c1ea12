"""Tests for parsing patent page HTML. All pages, including the malformed ones, are synthetic."""

import pytest

from molclaim.functions.markup import parse_page
from tests.support import build_event_html, page

ACTIVE_EVENT_HTML = build_event_html("legal-status", "Active", "Status")
PARSED_ACTIVE_EVENT = ("legal-status", "Active", "Status")


@pytest.mark.parametrize(
    "body, events",
    [
        (ACTIVE_EVENT_HTML * 2, [PARSED_ACTIVE_EVENT, PARSED_ACTIVE_EVENT]),
        (
            ACTIVE_EVENT_HTML.replace('"', "")
            .replace("dd", "DD")
            .replace("itemprop", "ItemProp"),
            [PARSED_ACTIVE_EVENT],
        ),
        (
            f"<!-- {ACTIVE_EVENT_HTML} --><script>var sample = '{ACTIVE_EVENT_HTML}';</script>",
            [],
        ),
        (ACTIVE_EVENT_HTML.replace("events", "Events"), []),
        (
            build_event_html("filed", "\xa0A <b>&amp;</b>  B\n", " "),
            [("filed", "A &  B", None)],
        ),
        (
            ACTIVE_EVENT_HTML.replace("<time", '<span itemprop="title"> </span><time'),
            [("legal-status", None, "Status")],
        ),
        (
            ACTIVE_EVENT_HTML.replace(
                "<time", '<time datetime="2030-01-01" title="a > b"'
            ),
            [PARSED_ACTIVE_EVENT],
        ),
        (
            '<div><dd itemprop="events"><span itemprop="title">Open</div>outside',
            [(None, "Open", None)],
        ),
    ],
)
def test_parses_events(body, events):
    assert parse_page(page("US1B2", body)) == ("US1B2 - Example", events)


def test_truncated_page_returns_partial_event():
    assert parse_page(ACTIVE_EVENT_HTML.partition("ive</span>")[0]) == (
        None,
        [(None, "Act", "Status")],
    )


def test_parses_deeply_nested_html():
    assert parse_page("<div>" * 50_000 + ACTIVE_EVENT_HTML + "</p>" * 50_000) == (
        None,
        [PARSED_ACTIVE_EVENT],
    )
