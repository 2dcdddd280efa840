"""Labelling functions for toxic and non-toxic text: lexicons and regex patterns that each vote or abstain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.lexicons import count_terms

# Abusive terms by category and language. A trailing * matches any suffix, including an empty one.
ABUSIVE_LEXICONS = {
    "stupidity": (
        "idiot*",
        "moron*",
        "stupid*",
        "imbecil*",
        "cretin*",
        "dumb",
        "dimwit*",
        "halfwit*",
        "brainless",
    ),
    "ridicule": (
        "loser*",
        "clown*",
        "pathetic",
        "jerk",
        "jerks",
        "freak",
        "freaks",
        "buffoon*",
        "coward*",
    ),
    "contempt": (
        "scum*",
        "trash",
        "worthless",
        "disgusting",
        "vermin",
        "filth*",
        "subhuman*",
        "lowlife*",
        "vile",
    ),
    "profanity": (
        "fuck*",
        "shit",
        "shitty",
        "bullshit",
        "asshole*",
        "bastard*",
        "bitch*",
        "dickhead*",
        "wanker*",
    ),
    "german": (
        "arschloch*",
        "dummkopf*",
        "abschaum",
        "scheiße",
        "trottel*",
        "vollidiot*",
        "mistkerl*",
        "versager*",
    ),
    "french": (
        "connard*",
        "connasse*",
        "abruti*",
        "crétin*",
        "imbécile*",
        "salaud*",
        "salope*",
        "merde",
    ),
    "spanish": (
        "estúpid*",
        "imbécil",
        "gilipollas",
        "pendej*",
        "cabrón",
        "escoria",
        "mierda",
    ),
}

# Patterns in RE2 syntax. All but the last indicate abuse.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are)? (?:such |so |just )?(?:an? )?(?:idiot|moron|stupid|loser|ugly|useless)",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you|i hate you)\b",
    "threat": r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|destroy) you|kill yourself|you (?:should|deserve to) die)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)",
    "courtesy": r"(?i)\b(?:thank you|kind regards|best wishes|vielen dank|merci beaucoup|muchas gracias)\b",
}
NON_TOXIC_LABELLING_FUNCTIONS = ("courtesy", "no_abusive_term")

# Learnt terms are split round-robin into this many lexicons, so their agreement indicates how reliable each is.
_LEARNT_LEXICONS = 4
# Abusive terms per word above which dense_abuse votes.
_DENSITY_THRESHOLD = 0.005


@dataclass(frozen=True)
class LabellingFunctions:
    """One labelling function per lexicon and per pattern, plus three that aggregate over all lexicons."""

    lexicons: Mapping[str, Sequence[str]]

    @classmethod
    def with_learnt(cls, terms: Sequence[str]) -> LabellingFunctions:
        """Combine the built-in lexicons with additional lexicons built from ``terms``."""
        learnt = {
            f"learnt_{index}": terms[index::_LEARNT_LEXICONS]
            for index in range(_LEARNT_LEXICONS)
        }
        built_in = {
            name: (*lexicon, *(term.rstrip("*") for term in lexicon))
            for name, lexicon in ABUSIVE_LEXICONS.items()
        }
        return cls(built_in | learnt)

    @property
    def names(self) -> list[str]:
        """The labelling function names, in the column order of the vote matrix."""
        return [
            *self.lexicons,
            *PATTERNS,
            "repeated_abuse",
            "dense_abuse",
            "no_abusive_term",
        ]

    @property
    def polarity(self) -> np.ndarray:
        """The class each labelling function votes for: 1 for toxic, 0 for non-toxic."""
        return np.array(
            [int(name not in NON_TOXIC_LABELLING_FUNCTIONS) for name in self.names]
        )

    @property
    def terms(self) -> list[str]:
        """The distinct terms across all lexicons."""
        return sorted(set().union(*self.lexicons.values()))

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of texts by labelling functions, with 1 for a vote and 0 for an abstention."""
        counts, n_words, has_pattern = self._observe(texts)
        membership = np.array(
            [
                [term in lexicon for lexicon in self.lexicons.values()]
                for term in self.terms
            ]
        )
        n_abusive = counts.sum(axis=1)
        aggregates = [
            n_abusive >= 3,
            n_abusive > _DENSITY_THRESHOLD * n_words,
            n_abusive == 0,
        ]
        return np.column_stack(
            [(counts > 0) @ membership, has_pattern, *aggregates]
        ).astype(np.int64)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return classifier features: term and pattern indicators, total and distinct term counts, and text length."""
        counts, n_words, has_pattern = self._observe(texts)
        n_abusive = counts.sum(axis=1)
        n_distinct = (counts > 0).sum(axis=1)
        aggregates = [
            n_abusive > 0,
            np.log1p(n_abusive),
            np.log1p(n_distinct),
            (n_abusive > 0) * np.log1p(n_words / 100),
        ]
        return np.column_stack([counts > 0, has_pattern, *aggregates]).astype(
            np.float16
        )

    def _observe(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        has_pattern = [
            pc.match_substring_regex(texts, pattern) for pattern in PATTERNS.values()
        ]
        return *count_terms(texts, self.terms), np.column_stack(has_pattern)
