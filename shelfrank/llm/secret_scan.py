"""Detect and redact credentials, with all rules compiled into a single automaton.

The automaton scans each block of text once, backwards, to find the candidate start positions for every rule. Its cost
per byte does not depend on the number of rules. Only those candidates are then scanned forwards to find their ends.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from shelfrank.llm.automaton import compile_patterns
from shelfrank.llm.blocks import byte_view, map_text_column
from shelfrank.llm.columns import with_text

PLACEHOLDER = "[REDACTED]"


class SecretRule(NamedTuple):
    """A rule matching ``context`` followed by ``secret``. Secrets shorter than ``min_length`` bytes are ignored."""

    kind: str
    secret: str
    min_length: int = 1
    context: str = ""


# Assignments to well-known names, access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule("github", r"(?:gh[pousr]|github_pat)_[A-Za-z0-9_]+", 40),
    SecretRule("gitlab", r"glpat-[A-Za-z0-9_-]+", 26),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", r"[sr]k_live_[A-Za-z0-9]+", 32),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("npm", r"npm_[A-Za-z0-9]+", 40),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    SecretRule("bearer", r"[A-Za-z0-9._~+/=-]+", 24, r"Bearer\x20+"),
    SecretRule("url_password", r"[^\s/@\[]+@", 4, r"://[^\s/:@]+:"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s\\]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)

SECRET_RULES = BASE_RULES + FORMAT_RULES


class Finding(NamedTuple):
    """A match spanning ``[start, end)``, whose secret begins at ``secret_start``. Offsets are in code points."""

    kind: str
    start: int
    end: int
    secret_start: int


_FINDINGS_SQL_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, secret_start: bigint>>"
)
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), **dict.fromkeys(Finding._fields[1:], pa.int64())})
)


class SecretScanner:
    """Rules compiled for scanning. The arrays take a few hundred kilobytes and are serialised with each task."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        self._rules = tuple(rules)
        self._beginnings = compile_patterns(patterns, backwards=True, anywhere=True)
        self._matches = [compile_patterns([pattern]) for pattern in patterns]
        self._contexts = [compile_patterns([rule.context]) for rule in rules]

    def scan(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the findings for each text, sorted by start offset and then by rule order."""
        data, offsets = byte_view(texts)
        reverse_positions, rule_masks = self._beginnings.accepting_places(data[::-1])
        starts, rule_masks = len(data) - 1 - reverse_positions[::-1], rule_masks[::-1]
        matches = sorted(
            match
            for rule_id in range(len(self._rules))
            for match in self._leftmost_matches(
                rule_id,
                starts[rule_masks >> rule_id & 1 == 1],
                memoryview(data),
                offsets,
            )
        )
        findings: list[list[Finding]] = [[] for _ in range(len(texts))]
        continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
        for start, rule_id, end, secret_start, row in matches:
            byte_offsets = np.array([offsets[row], start, end, secret_start])
            char_offsets = byte_offsets - continuation_positions.searchsorted(
                byte_offsets
            )
            findings[row].append(
                Finding(
                    self._rules[rule_id].kind,
                    *(char_offsets[1:] - char_offsets[0]).tolist(),
                )
            )
        return findings

    def _leftmost_matches(
        self, rule_id: int, starts: np.ndarray, data: memoryview, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield a rule's leftmost non-overlapping matches, skipping starts that only match across a text boundary."""
        rows = offsets.searchsorted(starts, "right") - 1
        index = 0
        while index < len(starts):
            start, row = int(starts[index]), int(rows[index])
            end = self._matches[rule_id].longest_match(
                data, start, int(offsets[row + 1])
            )
            if end is not None:
                secret_start = self._contexts[rule_id].longest_match(data, start, end)
                if end - secret_start >= self._rules[rule_id].min_length:
                    yield start, rule_id, end, secret_start, row
            index = max(index + 1, starts.searchsorted(end or 0))


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Add a ``secrets`` column: an array of :class:`Finding`, sorted by start offset and then by rule order.

    Each rule yields non-overlapping leftmost-longest matches, and a match that is too short still consumes its input.
    Findings of different rules may overlap. Empty text has none. Rows are scanned independently, regardless of id.
    """
    scanner = SecretScanner(rules)
    secrets = map_text_column(
        lambda texts: pa.array(scanner.scan(texts), _FINDINGS_ARROW_TYPE),
        _FINDINGS_SQL_TYPE,
    )
    return docs.withColumn("secrets", secrets)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret that :func:`find_secrets` detects with ``placeholder``, merging overlapping secrets.

    Context such as ``password=`` is preserved. No rows are dropped, and null or secret-free text is left unchanged.
    """
    scanner = SecretScanner(rules)

    def redact(text: str, findings: list[Finding]) -> str:
        parts, cursor = [], 0
        for start, end in sorted(
            (finding.secret_start, finding.end) for finding in findings
        ):
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def redact_block(texts: pa.Array) -> pa.Array:
        redacted = [
            redact(text.as_py(), hits) if hits else None
            for text, hits in zip(texts, scanner.scan(texts))
        ]
        return pa.array(redacted, pa.string())

    return with_text(docs, coalesce(map_text_column(redact_block, "string"), "text"))
