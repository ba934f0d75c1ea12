"""Declarative chat templates: allowed role transitions, and the segments and loss flags rendered for each turn."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import cached_property
from itertools import product
from typing import NamedTuple

START_STATE = "start"


class Slot(Enum):
    """A placeholder for a turn's role or text, which is escaped when rendered."""

    ROLE = "role"
    TEXT = "text"


class Segment(NamedTuple):
    """A control string or a slot, and whether it contributes to the training loss."""

    content: str | Slot
    loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine over ``START_STATE`` and the roles, where each turn transitions to its role's state.

    ``transitions`` lists the roles allowed next in each state, and a conversation is complete if it ends in one of
    the ``final`` states. A turn emits the ``segments`` of its role, or the ``fallback`` if the role has none.

    Slot values are escaped by doubling backslashes and inserting a backslash after the first character of each
    control string. This prevents a value from forging a turn, and ``unescape`` restores the original exactly.
    """

    transitions: Mapping[str, Sequence[str]]
    final: Sequence[str]
    segments: Mapping[str, Sequence[Segment]]
    fallback: Sequence[Segment]

    def __post_init__(self):
        layouts = [
            [segment.content for segment in layout]
            for layout in (*self.segments.values(), self.fallback)
        ]
        if any(isinstance(layout[end], Slot) for layout in layouts for end in (0, -1)):
            raise ValueError("every turn must open and close with a control string")
        if len({layout[0] for layout in layouts}) < len(layouts):
            raise ValueError("every role needs an opening of its own")
        for first, second in product(self.control_strings, repeat=2):
            suffixes = (first[start:] for start in range(1, len(first)))
            overlaps = any(
                second.startswith(suffix) or suffix.startswith(second)
                for suffix in suffixes
            )
            if (
                len(first) < 2
                or "\\" in first
                or overlaps
                or first != second
                and second.startswith(first)
            ):
                raise ValueError(
                    f"the control strings {first!r} and {second!r} could be forged"
                )

    @cached_property
    def control_strings(self) -> list[str]:
        layouts = (*self.segments.values(), self.fallback)
        return sorted(
            {
                content
                for layout in layouts
                for content, _ in layout
                if isinstance(content, str)
            }
        )

    def read_back(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse a formatted conversation and yield the role and text of each turn."""
        offset = 0
        while offset < len(formatted):
            for role, pattern in self._patterns:
                if turn_match := pattern.match(formatted, offset):
                    break
            else:
                raise ValueError(f"no turn starts at character {offset}")
            values = {"role": role, "text": ""} | {
                slot: unescape(value) for slot, value in turn_match.groupdict().items()
            }
            yield values["role"], values["text"]
            offset = turn_match.end()

    @cached_property
    def _patterns(self) -> list[tuple[str, re.Pattern]]:
        def to_regex(content: str | Slot) -> str:
            return (
                f"(?P<{content.value}>.*?)"
                if isinstance(content, Slot)
                else re.escape(content)
            )

        layouts = [*self.segments.items(), ("", self.fallback)]
        return [
            (role, re.compile("".join(to_regex(part) for part, _ in layout), re.DOTALL))
            for role, layout in layouts
        ]


def unescape(escaped: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", escaped)


# An optional system prompt, then alternating user and assistant turns. Only assistant text contributes to the loss.
INSTRUCT = ChatTemplate(
    transitions={
        START_STATE: ["system", "user"],
        "system": ["user"],
        "user": ["assistant"],
        "assistant": ["user"],
    },
    final=["assistant"],
    segments={
        "system": [Segment("<<SYS>>"), Segment(Slot.TEXT), Segment("<</SYS>>")],
        "user": [Segment("[INST]"), Segment(Slot.TEXT), Segment("[/INST]")],
        "assistant": [Segment("<s>"), Segment(Slot.TEXT, loss=True), Segment("</s>")],
    },
    fallback=[
        Segment("[ROLE]"),
        Segment(Slot.ROLE),
        Segment("[SAYS]"),
        Segment(Slot.TEXT),
        Segment("[/ROLE]"),
    ],
)
