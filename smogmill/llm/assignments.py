"""A lexer that extracts constant assignments from source code and configuration.

One lexer handles all of these syntaxes, since corpus texts are not labelled by language:

    name = "v"    name := 'v'    name: v    "name": "v"    'name' => 'v'    --name=v
    env["NAME"] = "v"    name: str = "v"    put("name", "v")    #define NAME "v"    <name>v</name>

A value is a `+` concatenation of literals and known variables, or a literal that interpolates
`$NAME` or `${NAME}`. Variables resolve transitively to the constant last assigned to them.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

_CANDIDATE_LINE_PATTERN = re.compile(
    r"""^.*?(?:[=:]|</|\#define|["'],).*""", re.MULTILINE
)
_TOKEN_PATTERN = re.compile(
    r"""
      (?<![\w\\])[bfru]?(?P<quote>["'`])(?P<string>(?:\\.|(?!(?P=quote))[^\\])*+)(?P=quote)
    | <(?P<tag>[\w.-]++)>(?P<element>[^<]*+)</(?P=tag)>
    | (?P<comparison>[=!<>]==?|::)
    | (?P<operator>:=|=>|=|:(?!//))
    | (?P<word>
        (?:\$\{\w++\}|[\w$@\#%^&*/.~?-]|!(?!=)|(?<=\w)\+(?=\w))++
        (?:==(?!\S)(?!\s+["'])|=(?=\s*$))?  # the padding of Base64
      )
    | (?P<other>\S)
    """,
    re.VERBOSE,
)
_VARIABLE_REFERENCE_PATTERN = re.compile(r"\$\{?(\w+)\}?")
_MAX_COUNTED_LENGTH = 2**20


class _Token(NamedTuple):
    kind: str
    text: str
    start: int
    end: int


_NO_TOKEN = _Token("other", "", 0, 0)


@dataclass(frozen=True, eq=False)
class Constant:
    """A literal at `span` in the text, or a concatenation of `parts`, with a summary of its value.

    The value is never materialized, since thirty lines of `a = a + a` would expand to a gigabyte.
    """

    length: int
    alphabet: frozenset[str]
    is_quoted: bool
    span: tuple[int, int] | None = None
    parts: tuple["Constant", ...] = ()

    @classmethod
    def joined(cls, parts: list["Constant"]) -> "Constant":
        """Concatenate one or more constants."""
        if len(parts) == 1:
            return parts[0]
        length = min(sum(part.length for part in parts), _MAX_COUNTED_LENGTH)
        alphabet = frozenset().union(*(part.alphabet for part in parts))
        return cls(
            length, alphabet, any(part.is_quoted for part in parts), parts=tuple(parts)
        )

    def literal_spans(self, seen: set["Constant"]) -> Iterator[tuple[int, int]]:
        """Yield each literal's span, skipping constants in `seen` and adding visited ones to it."""
        stack = [self]
        while stack:
            if (constant := stack.pop()) not in seen:
                seen.add(constant)
                stack.extend(constant.parts)
                if constant.span:
                    yield constant.span


def extract_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield the name and value of each constant assignment, in source order."""
    symbols: dict[str, Constant] = {}
    for line in _CANDIDATE_LINE_PATTERN.finditer(text):
        tokens = [_NO_TOKEN] * 3 + list(_lex(text, *line.span())) + [_NO_TOKEN] * 3
        for index in range(3, len(tokens) - 3):
            if name := _find_assignment_target(tokens, index).lstrip("$-"):
                if value := _evaluate(tokens, index + 1, symbols):
                    symbols[name] = value
                    yield name, value
                else:
                    symbols.pop(name, None)


def _lex(text: str, start: int, end: int) -> Iterator[_Token]:
    for match in _TOKEN_PATTERN.finditer(text, start, end):
        kind = match.lastgroup
        if kind == "element":
            yield _Token("word", match["tag"], *match.span("tag"))
            yield _Token("operator", "=", 0, 0)
        yield _Token(
            "string" if kind == "element" else kind, match[kind], *match.span(kind)
        )


def _find_assignment_target(tokens: list[_Token], index: int) -> str:
    """Return the assignment target of the value starting after `index`, or "" if there is none."""
    prev3, prev2, prev, token, next_token = tokens[index - 3 : index + 2]
    if prev.text == "#define":
        return token.text
    if (
        token.text == ","
        and prev2.text == "("
        and prev.kind == next_token.kind == "string"
    ):
        return prev.text
    if token.kind != "operator":
        return ""
    if prev.text == "]" and prev2.kind == "string":
        return prev2.text
    if (
        token.text == "="
        and prev2.text == ":"
        and prev.text.lower() in ("str", "string")
    ):
        return prev3.text
    return prev.text if prev.kind in ("word", "string") else ""


def _evaluate(
    tokens: list[_Token], index: int, symbols: dict[str, Constant]
) -> Constant | None:
    """Evaluate the expression at `index`, or return None if any operand is not constant."""
    parts = []
    while True:
        operand, next_token = tokens[index : index + 2]
        is_call = next_token.text in ("(", "[") and next_token.start == operand.end
        if operand.kind not in ("word", "string") or is_call:
            return None
        if operand.kind == "word" and operand.text in symbols:
            parts.append(symbols[operand.text])
        else:
            parts += [
                symbols[name]
                for name in _VARIABLE_REFERENCE_PATTERN.findall(operand.text)
                if name in symbols
            ]
            if literal := _VARIABLE_REFERENCE_PATTERN.sub("", operand.text):
                span = operand.start, operand.end
                parts.append(
                    Constant(
                        len(literal), frozenset(literal), operand.kind == "string", span
                    )
                )
        if next_token.text != "+":
            return Constant.joined(parts) if parts else None
        index += 2
