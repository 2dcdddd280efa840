"""Rule-based licence detection.

Each text is split into sentences. Legal sentences are normalised and mapped to known sentence ids, and ordered rules
then match licences against the id sequence. The whole scan is a single column expression.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from shelfrank.llm.columns import bind, sanitise_text, with_fields
from shelfrank.llm.licence_rules import (
    CATEGORIES,
    CUES,
    KNOWN_SENTENCES,
    LEGAL_WORDS,
    LICENCE_RULES,
    LicenceRule,
)

UNKNOWN = "unknown"
NO_LICENCE = "none"

_COMMENT_MARK = r"(?m)^[ \t]*+(?:/\*+|\*+/?|//+|#+|--+|;+|<!--)"
# Do not split on a full stop before a digit, as in "v. 2.0", or on a single line break in wrapped text.
_SENTENCE_BREAK = r"[.!?]\s++(?!\d)|\n[ \t\r]*+\n"
_REWRITES = (
    ("licenc", "licens"),
    ("©", " copyright "),
    (r"(?<=\d)\.0\b", ""),
    (r"(?<=\d)\+", " or later"),
    (r"[^\p{L}\p{N}]+", " "),
    (r"(?<=gpl)v?(?=\d)", " "),
    (r"\b(?:version|v) ?(?=\d)", ""),
)


def scan_licences(
    docs: DataFrame,
    sentences: Mapping[str, str] = KNOWN_SENTENCES,
    rules: Sequence[LicenceRule] = LICENCE_RULES,
) -> DataFrame:
    """Detect the licences declared in each text and add the following columns.

    - ``sentence_ids``: the ids of the legal sentences in text order, with ``unknown`` for unrecognised ones.
    - ``licences``: the distinct licences matched by the rules, in text order.
    - ``licence_category``: the most restrictive matched category. If no licence matches, this is ``unknown`` for texts
      with a legal sentence, which may need manual review, and ``none`` for all others, including empty texts.

    If two rules match the same sentence, the earlier one takes precedence. Rows are scanned independently of their ids.
    Custom ``sentences`` disable the keyword prefilter, so every sentence is normalised and tested, which is slower.
    """

    def classify_sentence(sentence: Column) -> Column:
        matched_ids = concat_ws(
            " ",
            *(
                when(sentence.rlike(pattern), name)
                for name, pattern in sentences.items()
            ),
        )
        return regexp_replace(
            matched_ids,
            "^$",
            when(_contains_any(sentence, LEGAL_WORDS), UNKNOWN).otherwise(""),
        )

    def detect_licences(id_sequence: Column) -> Column:
        def build_result(tagged_sequence: Column) -> Column:
            matched_categories = (
                when(tagged_sequence.contains(f":{category}>"), category)
                for category in CATEGORIES
            )
            fallback_category = when(id_sequence == "", NO_LICENCE).otherwise(UNKNOWN)
            return struct(
                regexp_extract_all(id_sequence, lit(r"\S+"), 0).alias("sentence_ids"),
                array_distinct(
                    regexp_extract_all(tagged_sequence, lit("<([^:]+):"), 1)
                ).alias("licences"),
                coalesce(*matched_categories, fallback_category).alias(
                    "licence_category"
                ),
            )

        return bind(
            when(id_sequence == "", "").otherwise(_apply_rules(id_sequence, rules)),
            build_result,
        )

    splitter = (
        _extract_candidate_sentences
        if sentences == KNOWN_SENTENCES
        else _split_sentences
    )
    sentence_ids = transform(
        bind(lower(sanitise_text()), splitter),
        lambda sentence: bind(_normalise_sentence(sentence), classify_sentence),
    )
    return with_fields(
        docs, bind(concat_ws(" ", array_remove(sentence_ids, "")), detect_licences)
    )


def _contains_any(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(operator.or_, (text.contains(keyword) for keyword in keywords))


def _split_sentences(lowered: Column) -> Column:
    return split(regexp_replace(lowered, _COMMENT_MARK, ""), _SENTENCE_BREAK)


def _extract_candidate_sentences(lowered: Column) -> Column:
    """Return the sentences that contain a prefilter keyword, skipping the split for texts that contain none."""
    candidates = F.filter(
        _split_sentences(lowered), lambda sentence: _contains_any(sentence, CUES)
    )
    return when(_contains_any(lowered, CUES), candidates).otherwise(array())


def _normalise_sentence(sentence: Column) -> Column:
    return trim(
        reduce(
            lambda text, rewrite: regexp_replace(text, *rewrite), _REWRITES, sentence
        )
    )


def _apply_rules(id_sequence: Column, rules: Sequence[LicenceRule]) -> Column:
    """Apply the rules in order, replacing each matched run of sentence ids with a ``<licence:category>`` tag."""
    tagged_sequence = concat(lit(" "), id_sequence)
    for rule in rules:
        pattern_parts = (
            rf"(?: {name.rstrip('?')}\b){'?' * name.endswith('?')}"
            for name in rule.sentences.split()
        )
        tagged_sequence = regexp_replace(
            tagged_sequence,
            "".join(pattern_parts),
            f" <{rule.licence}:{rule.category}>",
        )
    return tagged_sequence
