"""A chat template grammar, with a renderer that validates its output by round-trip parsing.

::

    chat = begin, { turn }
    turn = opening of a known role, text, closing of that role
         | role opening, role, role closing, text, turn closing

Text containing one of these control strings could inject or terminate a turn. It is escaped by
encoding the string's first character as a numeric reference: ``</s>`` becomes ``&#60;/s>``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from typing import NamedTuple

ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[/ROLE]", "[/TURN]")


class Turn(NamedTuple):
    """The role and text of one message in a conversation."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A parsed turn and the code point offsets of its text in the rendered chat."""

    turn: Turn
    start: int
    stop: int


class ChatParseError(ValueError):
    """Raised when text does not match the chat template's grammar."""


class ChatTemplate:
    """Renders and parses chats using control strings that begin a chat and delimit each turn."""

    def __init__(
        self,
        begin: str = "<s>",
        roles: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        other_role: tuple[str, str, str] = OTHER_ROLE_MARKERS,
    ) -> None:
        self.begin = begin
        self.roles = dict(roles)
        self.other_role = other_role
        self._role_by_opening = {opening: role for role, (opening, _) in roles.items()}
        self.controls = {begin, *other_role, *chain.from_iterable(roles.values())}
        if any(
            not control or control[0] in "&#;0123456789" for control in self.controls
        ):
            raise ValueError(
                "A control string must not be empty or begin like part of an escape"
            )

        longest_first = sorted(self.controls, key=lambda text: (-len(text), text))
        control_pattern = "|".join(map(re.escape, longest_first))
        code_points = sorted({ord("&"), *(ord(text[0]) for text in self.controls)})
        reference_pattern = f"&#({'|'.join(map(str, code_points))});"
        self._control = re.compile(control_pattern)
        self._reference = re.compile(reference_pattern)
        self._conflicts = [
            re.compile(f"(?={pattern}).", re.DOTALL)
            for pattern in (control_pattern, f"{control_pattern}|{reference_pattern}")
        ]

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn]]:
        """Return a chat that parses back to exactly ``turns``, along with the parsed turns.

        Text is left unchanged unless the round trip fails. Each failing turn then has its control
        strings escaped and, if it still fails, any literal escape sequences as well.
        """
        chat = self.begin + "".join(self._enclose(turn.role, turn) for turn in turns)
        parsed_turns = self._round_trip(chat, turns)
        if parsed_turns is None:
            chat = self.begin + "".join(map(self._render_safely, turns))
            parsed_turns = self._round_trip(chat, turns)
        if parsed_turns is None:
            raise ChatParseError("The template's control strings run into one another")
        return chat, parsed_turns

    def parse(self, chat: str) -> list[ParsedTurn]:
        """Parse a rendered chat into unescaped turns. Each step needs only one control string."""
        tokens = self._tokens(chat)

        def read_until(closing: str) -> tuple[str, int, int]:
            start, stop, control = next(tokens)
            if control != closing:
                raise ChatParseError(f"Expected {closing!r} at {stop}")
            return self.unescape(chat[start:stop]), start, stop

        if next(tokens) != (0, 0, self.begin):
            raise ChatParseError(f"Expected {self.begin!r} at 0")
        turns = []
        for start, stop, opening in tokens:
            if start < stop or opening not in (
                None,
                self.other_role[0],
                *self._role_by_opening,
            ):
                raise ChatParseError(f"Expected a turn at {start}")
            if opening in self._role_by_opening:
                role = self._role_by_opening[opening]
                text, *span = read_until(self.roles[role][1])
            elif opening is not None:
                role = read_until(self.other_role[1])[0]
                text, *span = read_until(self.other_role[2])
            else:
                break
            turns.append(ParsedTurn(Turn(role, text), *span))
        return turns

    def unescape(self, text: str) -> str:
        """Decode escape sequences to recover a turn's original text."""
        return self._reference.sub(lambda match: chr(int(match[1])), text)

    def _tokens(self, chat: str) -> Iterator[tuple[int, int, str | None]]:
        """Yield the offsets of each plain text span and the control string after it, if any."""
        pos = 0
        for match in self._control.finditer(chat):
            yield pos, match.start(), match[0]
            pos = match.end()
        yield pos, len(chat), None

    def _enclose(self, role: str, turn: Turn) -> str:
        if role in self.roles:
            return turn.text.join(self.roles[role])
        opening, separator, closing = self.other_role
        return f"{opening}{turn.role}{separator}{turn.text}{closing}"

    def _round_trip(self, chat: str, turns: Sequence[Turn]) -> list[ParsedTurn] | None:
        try:
            parsed_turns = self.parse(chat)
        except ChatParseError:
            return None
        return (
            parsed_turns
            if [parsed.turn for parsed in parsed_turns] == list(turns)
            else None
        )

    def _render_safely(self, turn: Turn) -> str:
        rendered = self._enclose(turn.role, turn)
        for pattern in self._conflicts:
            if self._round_trip(self.begin + rendered, [turn]):
                break
            escaped = (
                pattern.sub(lambda match: f"&#{ord(match[0])};", field)
                for field in turn
            )
            rendered = self._enclose(turn.role, Turn(*escaped))
        return rendered
