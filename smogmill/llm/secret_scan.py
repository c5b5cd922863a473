"""Detect and redact credentials using three regex patterns and an assignment-aware lexer.

The patterns match text that looks like a secret. The lexer finds values that are used as one:
literals assigned to a sensitive name, directly or through other constants. Both run in a single
map over the texts, without a shuffle.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from smogmill.llm.assignments import Constant, extract_assignments
from smogmill.llm.core.tasks import Arrays, add_computed_columns, unique_column_name

# Finding kind -> (regex, capture group containing the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+))""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
LITERAL = "literal"
FINDING_KINDS = (*PATTERNS, LITERAL)
REDACTED = "[REDACTED]"

# Identifier words, weighted by how strongly they suggest that the value is a secret.
SENSITIVE_WORDS = {
    "apikey": 1.0,
    "auth": 0.7,
    "authorization": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "key": 0.55,
    "pass": 0.8,
    "passphrase": 1.0,
    "passwd": 1.0,
    "password": 1.0,
    "pwd": 0.8,
    "salt": 0.6,
    "secret": 1.0,
    "token": 0.9,
}
# Before "key", these words indicate a credential rather than a dictionary key.
_KEY_QUALIFIERS = {
    "access",
    "api",
    "app",
    "encryption",
    "license",
    "master",
    "private",
    "signing",
}
# An identifier ending in one of these words holds metadata about a secret, not the secret itself.
_DESCRIPTIVE_WORDS = {
    *(
        "count",
        "dir",
        "endpoint",
        "field",
        "file",
        "header",
        "hint",
        "id",
        "label",
        "length",
    ),
    *("name", "path", "policy", "prompt", "size", "type", "uri", "url"),
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)[<\[{%].*[>\]}%]|change_?me|example|none|null|password|placeholder|secret|your[ _-].*"
)
# Texts that do not match this pattern have no findings, and RE2 filters them out much faster.
_PREFILTER_PATTERN = "|".join(
    [
        *(pattern for pattern, _, _ in PATTERNS.values()),
        f"(?i:{'|'.join(SENSITIVE_WORDS)})",
    ]
)
_FINDING_FIELDS = (
    "kind: string, start: int, end: int, secret_start: int, name: string, score: double"
)


class Finding(NamedTuple):
    """A half-open span of code points, whose secret part begins at `secret_start`."""

    kind: str
    start: int
    end: int
    secret_start: int
    name: str | None = None
    score: float = 1.0


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add `secrets`, the list of findings in each full text, sorted by start and then kind.

    Each pattern reports its leftmost non-overlapping matches, excluding those whose secret is too
    short. A `literal` finding also has the `name` it is assigned to and a `score` of at least
    `min_score`. Findings of different kinds may overlap. Null and empty texts have no findings.
    """
    scan = partial(_scan, min_score=min_score)
    schema = f"secrets array<struct<{_FINDING_FIELDS}>>"
    return add_computed_columns(docs, lambda texts: {"secrets": scan(texts)}, schema)


def redact_secrets(
    docs: DataFrame, min_score: float = 0.5, mask: str = REDACTED
) -> DataFrame:
    """Replace the secret part of every finding in `text` with `mask`, merging overlapping spans.

    No rows are dropped. Texts without findings, including nulls, are unchanged.
    """
    redacted_col = unique_column_name(docs, "redacted")

    def redact(texts: pa.Array) -> Arrays:
        scanned = zip(texts, _scan(texts, min_score))
        masked = [
            _mask_findings(text.as_py(), findings, mask) if findings else None
            for text, findings in scanned
        ]
        return {redacted_col: masked}

    annotated = add_computed_columns(docs, redact, f"{redacted_col} string")
    return annotated.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )


def _scan(texts: pa.Array, min_score: float) -> list[list[Finding]]:
    findings = [[] for _ in range(len(texts))]
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[index].as_py()
        text_findings = [*_scan_patterns(text), *_scan_literals(text, min_score)]
        findings[index] = sorted(
            text_findings,
            key=lambda finding: (finding.start, FINDING_KINDS.index(finding.kind)),
        )
    return findings


def _scan_patterns(text: str) -> Iterator[Finding]:
    for kind, (pattern, group, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[group]) >= min_length:
                yield Finding(kind, *match.span(), match.start(group))


def _scan_literals(text: str, min_score: float) -> Iterator[Finding]:
    reported: set[Constant] = set()
    for name, value in extract_assignments(text):
        is_placeholder = value.span and _PLACEHOLDER_PATTERN.fullmatch(
            text, *value.span
        )
        score = (
            0
            if is_placeholder
            else _score_name_sensitivity(name) * _score_credential_likelihood(value)
        )
        if score and score >= min_score:
            for start, end in value.literal_spans(reported):
                yield Finding(LITERAL, start, end, start, name, score)


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    if not words or words[-1] in _DESCRIPTIVE_WORDS:
        return 0.0
    if any(
        first in _KEY_QUALIFIERS and second == "key"
        for first, second in zip(words, words[1:])
    ):
        return 1.0
    return max(SENSITIVE_WORDS.get(word, 0.0) for word in words)


def _score_credential_likelihood(value: Constant) -> float:
    """Score how much a value resembles a credential rather than a word, number or sentence."""
    has_letters = any(char.isalpha() for char in value.alphabet)
    has_digits_or_symbols = any(
        not char.isalpha() and char not in " _.,:-/" for char in value.alphabet
    )
    is_mixed = has_letters and has_digits_or_symbols
    if value.length < 6 or not (
        is_mixed or value.is_quoted and " " not in value.alphabet
    ):
        return 0.0
    return (
        0.6 + 0.2 * is_mixed + 0.2 * (len(value.alphabet) >= 12 and value.length >= 16)
    )


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    parts, last_end = [], -1
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in findings
    ):
        if start > last_end:
            parts += [text[max(last_end, 0) : start], mask]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])
