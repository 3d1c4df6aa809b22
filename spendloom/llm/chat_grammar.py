"""Chat template grammars that render and parse turns, escaping content as needed for an exact round trip.

    conversation := turn*
    turn         := opening(role) content closing(role)  |  role_start content role_end content turn_end

Content ends at the first of the template's control strings. Within content, `&#N;` encodes the character with code
point N. Escaped text contains no control strings, so a tokenizer cannot mistake content for template markup either.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

_CHAR_REFERENCE_PATTERN = re.compile(r"&#([1-9][0-9]{0,3});")


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A parsed message and the span of its escaped text in the rendered conversation."""

    turn: Turn
    start: int
    end: int


class ChatSyntaxError(ValueError):
    """Raised when text does not conform to the template's grammar."""


def unescape_content(content: str) -> str:
    """Decode the numeric character references in rendered content."""
    return _CHAR_REFERENCE_PATTERN.sub(lambda match: chr(int(match[1])), content)


def _build_alternation_pattern(strings: Sequence[str]) -> str:
    return "|".join(map(re.escape, sorted(strings, key=len, reverse=True)))


class ChatTemplate:
    """A chat format. `marks` maps roles to opening and closing delimiters; other roles are named inside `generic` ones.

    Every closing delimiter must start with one of the `controls`, and no control string may contain `&`, `#`, `;` or a
    digit.
    """

    def __init__(
        self,
        controls: Sequence[str],
        generic: tuple[str, str, str],
        marks: Mapping[str, tuple[str, str]],
    ) -> None:
        self._generic, self._marks = generic, dict(marks)
        self._roles = {opening: role for role, (opening, _) in marks.items()}
        self._opening = re.compile(
            _build_alternation_pattern([generic[0], *self._roles])
        )
        self._control = re.compile(_build_alternation_pattern(controls))
        closings = [*generic[1:], *(closing for _, closing in marks.values())]
        control_chars = "".join(controls)
        if not all(map(self._control.match, closings)) or re.search(
            "[&#;0-9]|[^\x01-\u270f]", control_chars
        ):
            raise ValueError(
                "The template's marks and control strings cannot be told apart from content"
            )
        # Escape patterns, tried in order: just the first character of each control string or character reference,
        # then every character that could conflict with a delimiter.
        self._conflicts = (
            re.compile(
                f"(?={self._control.pattern}|{_CHAR_REFERENCE_PATTERN.pattern}).",
                re.DOTALL,
            ),
            re.compile(f"[&{re.escape(control_chars)}]"),
        )

    def parse(self, rendered: str) -> list[ParsedTurn]:
        """Parse a rendered conversation from left to right, without backtracking."""
        turns, pos = [], 0
        while pos < len(rendered):
            if not (opening := self._opening.match(rendered, pos)):
                raise ChatSyntaxError(f"No turn begins at {pos}")
            if opening[0] in self._roles:
                role = self._roles[opening[0]]
                start = opening.end()
            else:
                end = self._content_end(rendered, opening.end(), self._generic[1])
                role = unescape_content(rendered[opening.end() : end])
                start = end + len(self._generic[1])
            closing = (
                self._marks[role][1] if opening[0] in self._roles else self._generic[2]
            )
            end = self._content_end(rendered, start, closing)
            turns.append(
                ParsedTurn(
                    Turn(role, unescape_content(rendered[start:end])), start, end
                )
            )
            pos = end + len(closing)
        return turns

    def render(self, turn: Turn) -> str:
        """Render a turn with the lowest level of escaping that round-trips through the parser."""
        for candidate in self._attempts(turn):
            try:
                if [parsed.turn for parsed in self.parse(candidate)] == [turn]:
                    return candidate
            except ChatSyntaxError:
                continue
        raise ChatSyntaxError(
            f"The template cannot hold a turn of the role {turn.role!r}"
        )

    def _content_end(self, rendered: str, start: int, closing: str) -> int:
        control = self._control.search(rendered, start)
        if not control or not rendered.startswith(closing, control.start()):
            raise ChatSyntaxError(
                f"The content at {start} does not end with {closing!r}"
            )
        return control.start()

    def _attempts(self, turn: Turn) -> Iterator[str]:
        def add_delimiters(role: str, text: str) -> str:
            role_start, role_end, turn_end = self._generic
            opening, closing = self._marks.get(
                turn.role, (role_start + role + role_end, turn_end)
            )
            return opening + text + closing

        yield add_delimiters(*turn)
        for pattern in self._conflicts:
            yield add_delimiters(
                *(
                    pattern.sub(lambda match: f"&#{ord(match[0])};", field)
                    for field in turn
                )
            )


INSTRUCTION_TEMPLATE = ChatTemplate(
    controls=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "[ROLE]",
        "[/ROLE]",
    ),
    generic=("[ROLE]", "[/ROLE]", "</s>"),
    marks={
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
)

CHAT_MARKUP_TEMPLATE = ChatTemplate(
    controls=("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>"),
    generic=("<|im_start|>", "<|im_sep|>", "<|im_end|>\n"),
    marks={},
)
