"""Test the secret scanner's DFA against Python's re module. All credentials are fake."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm.automaton import compile_patterns
from shelfrank.llm.secret_scan import (
    SECRET_RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, corpus, prose
from tests.support import collect_sorted_rows, table

HEX = "0123456789abcdef" * 2
EXAMPLES = {
    "assign": 'API_key\' : "not-real"',
    "access": "AKIA" + "X" * 16,
    "hex": HEX,
    "github": "ghp_" + "x" * 36,
    "gitlab": "glpat-" + "x" * 20,
    "slack": "xoxb-" + "x" * 20,
    "stripe": "sk_live_" + "x" * 24,
    "google": "AIza" + "x" * 35,
    "npm": "npm_" + "x" * 36,
    "jwt": ".".join(["eyJ" + "x" * 12] * 3),
    "bearer": "Bearer " + "x" * 24,
    "url_password": "ftp://someone:not-real@example.org",
    "private_key": "\nxxxx\n".join(
        f"-----{marker} TEST PRIVATE KEY-----" for marker in ("BEGIN", "END")
    ),
}


def plain_findings(text):
    matches = [
        (match.start(), rule_index, match.end(), match.start(1))
        for rule_index, rule in enumerate(SECRET_RULES)
        for match in re.finditer(
            f"(?:{rule.context})({rule.secret})", text or "", re.ASCII
        )
        if len(match[1].encode()) >= rule.min_length
    ]
    return [
        (SECRET_RULES[rule_index].kind, start, end, secret_start)
        for start, rule_index, end, secret_start in sorted(matches)
    ]


def test_equivalent_patterns_compile_to_same_minimal_dfa():
    first, second = (
        compile_patterns([pattern]) for pattern in ("(a|b)*abb", "(a*b*)*ab{2}")
    )
    assert np.array_equal(
        first.transitions[:, first.byte_class], second.transitions[:, second.byte_class]
    )
    assert len(first.transitions) == 5


def test_single_pass_finds_match_ends_for_all_patterns():
    patterns = ["ab+c", "(?i:a)[^c]*cc", "(ab|c){2,3}", "b?a."]
    rng = random.Random(0)
    text = "".join(rng.choices("abcA", k=400)) + "a" + "b" * 300 + "cc"
    data = np.frombuffer(text.encode(), np.uint8)
    positions, accept_masks = compile_patterns(
        patterns, anywhere=True
    ).accepting_places(data)
    for bit, pattern in enumerate(patterns):
        ends = [
            end
            for end in range(len(text))
            if re.search(f"(?:{pattern})$", text[: end + 1])
        ]
        assert positions[accept_masks >> bit & 1 == 1].tolist() == ends


@pytest.mark.parametrize("pattern", [r"\bword", "(a)\\1", "a+?", "a(?=b)"])
def test_rejects_unsupported_regex_features(pattern):
    with pytest.raises(ValueError, match="cannot express"):
        compile_patterns([pattern])


def test_scanner_matches_per_rule_regex_on_random_fragments():
    rng = random.Random(1)
    fragments = [
        *EXAMPLES.values(),
        "token",
        "Secret",
        "passwd",
        "to\u212aen",
        "AKIA",
        HEX[:12],
        "ABCDEFGH",
    ]
    fragments += "=:  '\"é😀\nx"
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    assert SecretScanner(SECRET_RULES).scan(pa.array(texts)) == list(
        map(plain_findings, texts)
    )


def test_finds_expected_secrets_in_documents(spark):
    texts = [
        *EXAMPLES.values(),
        "token=token: abcdefgh",
        "f" * 200_000,
        f"{prose(0, 20_000)} é {HEX}",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_by_id(find_secrets(corpus(spark, texts)))
    assert [
        list(map(tuple, rows[doc_id].secrets)) for doc_id in range(len(texts))
    ] == list(map(plain_findings, texts))
    assert [
        secret.kind
        for doc_id in range(len(EXAMPLES) + 1)
        for secret in rows[doc_id].secrets
    ] == list(EXAMPLES)


def test_redaction_removes_only_secrets(spark):
    rows = [
        (1, f'é token = "{HEX}" and {HEX}.', 0),
        (2, "clean", None),
        (None, None, 3),
    ]
    redacted = 'é token = "[REDACTED]" and [REDACTED].'
    result = redact_secrets(
        table(spark, "doc_id bigint, text string, n_chars bigint", rows)
    )
    assert collect_sorted_rows(result) == [
        (None, None, None),
        (1, redacted, len(redacted)),
        (2, "clean", 5),
    ]
    assert not any(
        row.secrets
        for row in find_secrets(
            redact_secrets(corpus(spark, EXAMPLES.values()))
        ).collect()
    )
