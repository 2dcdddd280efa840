"""Line-level quality filtering: drop non-prose lines, then reject documents that lose too much text.

All logic is a single column expression per document, so the operator needs no shuffle and no Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfrank.llm.columns import (
    WORD_PATTERN,
    bind,
    sanitise_text,
    with_fields,
    with_text,
)

SYMBOL = r"[#*$%&|<>]"
SENTENCE_END = r"""[.!?…।؟]["'”’»)\]]*+(?!\S)|[。！？]|:\s*+$"""
REPEATED_PUNCTUATION = r"[!?#*$%&|<>~^=_+@]{2,}"
MENU_SEPARATOR = r"[|»›·•>](?<!\S.)(?!\S)"

# Link and button labels that mark a line as navigation when they make up the whole line.
MENU_PHRASES = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "log out",
    "sign in",
    "sign up",
    "register",
    "next",
    "previous",
    "read more",
    "learn more",
    "share",
    "print",
    "back to top",
    "skip to content",
    "skip to main content",
    "about us",
    "contact us",
)

# Phrases that mark a short line as site boilerplate rather than content.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "terms of use",
    "terms of service",
    "terms and conditions",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "use of cookies",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our",
    "follow us on",
    "click here",
    "powered by",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "tous droits réservés",
    "mentions légales",
    "todos los derechos reservados",
    "política de privacidad",
)

LINE_REJECT_REASONS = ("navigation", "boilerplate", "punctuation")
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    Attributes:
        min_words: documents with fewer words are rejected.
        max_repeat_percent: documents with a higher percentage of their words in repeated trigrams are rejected.
        max_separator_share: a line is navigation if it has two or more menu separators and more than this many per word.
        max_mark_share: a line fails the punctuation rule if it has two or more runs such as ``!!`` or ``###``, and
            more than this many per word. It also fails if it has no sentence-ending punctuation.
        max_notice_chars: only lines up to this length can be boilerplate, so prose may mention a privacy policy.
        max_loss: the maximum fraction of a document's non-whitespace characters that line filtering may remove.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_separator_share: float = 0.2
    max_mark_share: float = 0.3
    max_notice_chars: int = 160
    max_loss: float = 0.4


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add word statistics, the cleaned text and a pass/fail flag to each document.

    Words are split on ASCII whitespace and lines on line feeds. The added columns are:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an earlier line) and
      ``n_repeat_words`` (words in a repeated trigram), all computed before cleaning;
    - ``base_failed``: whether the text is too short or too repetitive;
    - ``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``: line counts by first failed rule;
    - ``clean_text``, ``lost_share`` and ``kept``.

    Blank lines pass, so clean text is returned unchanged. Empty text fails as too short, with a ``lost_share`` of 0.
    A value exactly at a threshold passes. Each row is evaluated independently, regardless of its id.
    """

    def apply_rules(metrics: Column) -> Column:
        word_stats = metrics["words"]
        line_stats = metrics["lines"]
        too_repetitive = (
            100 * word_stats["n_repeat_words"]
            > rules.max_repeat_percent * word_stats["n_words"]
        )
        base_failed = (word_stats["n_words"] < rules.min_words) | too_repetitive
        lost_share = line_stats["lost_chars"] / greatest(
            word_stats["word_chars"], lit(1)
        )
        return struct(
            *(
                word_stats[name].alias(name)
                for name in ("n_words", "word_chars", "n_repeat_words")
            ),
            metrics["n_symbols"].alias("n_symbols"),
            *(
                line_stats[f"n_{kind}_lines"].alias(f"n_{kind}_lines")
                for kind in ("dup", *LINE_REJECT_REASONS)
            ),
            base_failed.alias("base_failed"),
            line_stats["clean_text"].alias("clean_text"),
            lost_share.alias("lost_share"),
            (~base_failed & (lost_share <= rules.max_loss)).alias("kept"),
        )

    def compute_metrics(text: Column) -> Column:
        return struct(
            bind(
                regexp_extract_all(text, lit(WORD_PATTERN), 0), _word_statistics
            ).alias("words"),
            regexp_count(text, lit(SYMBOL)).cast("bigint").alias("n_symbols"),
            bind(split(text, "\n"), lambda lines: _clean_lines(lines, rules)).alias(
                "lines"
            ),
        )

    return with_fields(docs, bind(bind(sanitise_text(), compute_metrics), apply_rules))


def keep_clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass :func:`assess_quality`, with the input columns and rejected lines removed."""
    passed = assess_quality(
        docs.select(struct("*").alias("document"), "text"), rules
    ).filter("kept")
    cleaned = passed.select(
        col("document").withField("text", col("clean_text")).alias("document")
    )
    return with_text(cleaned.select("document.*"), col("text"))


def line_reject_reason(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first of ``LINE_REJECT_REASONS`` that applies to a line, or null if it passes."""

    def exceeds_density(pattern: str, max_per_word: float) -> Column:
        n_matches = regexp_count(line, lit(pattern))
        return (n_matches >= 2) & (
            n_matches > max_per_word * regexp_count(line, lit(WORD_PATTERN))
        )

    is_short = length(line) <= rules.max_notice_chars
    is_menu_item = is_short & line.rlike(rf"(?i)^\W*+(?:{'|'.join(MENU_PHRASES)})\W*+$")
    return (
        when(~line.rlike(r"\S"), None)
        .when(
            is_menu_item | exceeds_density(MENU_SEPARATOR, rules.max_separator_share),
            "navigation",
        )
        .when(
            is_short & lower(line).rlike("|".join(BOILERPLATE_PHRASES)), "boilerplate"
        )
        .when(
            ~line.rlike(SENTENCE_END)
            | exceeds_density(REPEATED_PUNCTUATION, rules.max_mark_share),
            "punctuation",
        )
    )


def _clean_lines(lines: Column, rules: QualityRules) -> Column:
    def summarise(reasons: Column) -> Column:
        valid_lines = F.filter(lines, lambda _, index: reasons[index].isNull())
        rejected_lines = F.filter(lines, lambda _, index: reasons[index].isNotNull())
        non_blank_lines = F.filter(lines, lambda line: line.rlike(r"\S"))
        n_duplicates = bind(
            non_blank_lines, lambda values: size(values) - size(array_distinct(values))
        )
        counts = {
            kind: size(reasons) - size(array_remove(reasons, kind))
            for kind in LINE_REJECT_REASONS
        }
        return struct(
            concat_ws("\n", valid_lines).alias("clean_text"),
            length(regexp_replace(concat_ws("", rejected_lines), r"\s+", "")).alias(
                "lost_chars"
            ),
            *(
                count.cast("bigint").alias(f"n_{kind}_lines")
                for kind, count in {"dup": n_duplicates, **counts}.items()
            ),
        )

    return bind(
        transform(lines, lambda line: line_reject_reason(line, rules)), summarise
    )


def _word_statistics(words: Column) -> Column:
    n_repeat_words = when(
        size(words) > _WINDOW_WORDS, _count_words_in_repeated_ngrams(words)
    ).otherwise(0)
    return struct(
        size(words).cast("bigint").alias("n_words"),
        length(concat_ws("", words)).cast("bigint").alias("word_chars"),
        n_repeat_words.cast("bigint").alias("n_repeat_words"),
    )


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count words in repeated n-grams in O(n log n), sorting by 64-bit hash to make duplicates adjacent."""

    def hash_ngram(start: Column) -> Column:
        digest = xxhash64(*(words[start + offset] for offset in range(_WINDOW_WORDS)))
        return struct(digest.alias("digest"), start.alias("start"))

    def count_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_digest = get(ngrams, index - 1)["digest"]
            next_digest = get(ngrams, index + 1)["digest"]
            return (ngram["digest"] == prev_digest) | (ngram["digest"] == next_digest)

        starts = F.filter(ngrams, is_duplicate)["start"]
        positions = transform(
            starts,
            lambda start: array(*(start + offset for offset in range(_WINDOW_WORDS))),
        )
        return size(array_distinct(flatten(positions)))

    return bind(
        sort_array(
            transform(sequence(lit(0), size(words) - _WINDOW_WORDS), hash_ngram)
        ),
        count_words,
    )
