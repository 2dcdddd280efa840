"""Test word statistics against a brute-force reference and line filters on synthetic low-quality text."""

import re
from collections import Counter

from pyspark.sql.functions import col

from shelfrank.llm.jobs import quality_report
from shelfrank.llm.line_quality import (
    QualityRules,
    assess_quality,
    keep_clean_documents,
    line_reject_reason,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, corpus, prose, split_words
from tests.support import collect_sorted_rows, table

MENU = "Home | News | Sport | Weather."
LINES = {
    "A plain sentence.": None,
    'They said, "Really?"\r': None,
    "One sentence ends. Another trails off": None,
    "これは文です。": None,
    "If a > b and b > c, then the first of the three is the largest.": None,
    f"{prose(0, 29) * 2} The privacy policy was discussed at length.": None,
    " ": None,
    MENU: "navigation",
    "Shop » Books » Fiction": "navigation",
    "[ Read more... ]": "navigation",
    "This site uses cookies.": "boilerplate",
    "TOUS DROITS RÉSERVÉS.": "boilerplate",
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "some### noisy$$$ words%%% here.": "punctuation",
}


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeats = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeats > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def test_statistics_match_brute_force(spark):
    half_repeated = " ".join(map(str, [*range(15), *range(15), *range(100, 130)]))
    texts = [
        *EDGE_CASE_TEXTS,
        *LINES,
        "a b c a b c",
        "ab c d a bc d",
        half_repeated,
        half_repeated[:-4],
    ]
    texts += [prose(1, 49), prose(1, 50), prose(2, 50_000)]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    expected = [
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(assess_quality(corpus(spark, texts)).select(columns))
        == expected
    )


def test_reject_reason_is_first_failed_rule(spark):
    assert (
        dict(
            corpus(spark, LINES)
            .select("text", line_reject_reason(col("text")))
            .collect()
        )
        == LINES
    )


def test_filters_lines_then_drops_documents_over_removal_threshold(spark):
    clean = prose(3) + "\n\n" + prose(4)
    with_boilerplate = f"{MENU}\n{clean}\nAll rights reserved."
    low_quality = prose(5).replace(" ", " | ")
    rows = [
        (1, clean, 0),
        (None, with_boilerplate, 0),
        (3, low_quality, 0),
        (4, None, 0),
    ]
    cleaned_df = keep_clean_documents(
        table(spark, "doc_id bigint, text string, n_chars bigint", rows)
    )
    assert collect_sorted_rows(cleaned_df) == [
        (None, clean, len(clean)),
        (1, clean, len(clean)),
    ]


def test_document_exactly_at_removal_threshold_is_kept(spark):
    rows = collect_by_id(
        assess_quality(
            corpus(spark, ["Stays.\nlost", "Stay.\nlost"]), QualityRules(min_words=1)
        )
    )
    assert [(row.kept, row.n_punctuation_lines) for row in (rows[0], rows[1])] == [
        (True, 1),
        (False, 1),
    ]


def test_filter_decisions_match_quality_labels(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = (
        quality_report(spark, medium_dir)
        .filter("n_words >= 50")
        .join(labels, "doc_id")
        .collect()
    )
    assert sum(row.kept == row.quality for row in rows) > 0.98 * len(rows) > 300
