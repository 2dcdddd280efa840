"""Test SpotSigs signatures and pruned similarity search against a reference built on sets of word tuples."""

from itertools import pairwise

import pytest
import regex
from pyspark.sql.functions import col, size

from shelfrank.llm import spot_signatures
from shelfrank.llm.spot_signatures import SpotSigs, find_matches, fingerprint_documents
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, corpus, prose
from tests.support import collect_sorted_rows, table

FOOTER = "This page is part of the archive."


def make_listing(prefix, n_words):
    return " ".join(f"{prefix}{n}" for n in range(n_words))


TEXTS = [
    *(
        f"{prose(seed, 400)[:end]} {prose(9, n)}"
        for seed in range(3)
        for end in (2400, 1900)
        for n in (1, 40, 150)
    ),
    "the cat is on the mat",
    "menu | home | The CAT, is of on the mat!",
    "of the",
    *(
        f"{prose(3)} the {make_listing('item', n_words)} the end"
        for n_words in (49, 50)
    ),
    *EDGE_CASE_TEXTS,
]


def reference_signatures(text, method):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    stop_words = {*method.anchors, *method.stop_words}

    def build_chain(anchor, next_words):
        return (
            anchor,
            *next_words[method.spot_distance - 1 :: method.spot_distance][
                : method.chain_length
            ],
        )

    content_after = [
        [word for word in words[pos:] if word not in stop_words]
        for pos in range(len(words))
    ]
    anchor_positions = [
        pos
        for pos, word in enumerate(words)
        if word in method.anchors and content_after[pos]
    ]
    gaps = [
        range(left + 1, right)
        for left, right in pairwise([-1, *anchor_positions, len(words)])
    ]
    long_gaps = [
        gap
        for gap in gaps
        if len(gap) >= method.long_stretch or len(gap) > len(words) / 2
    ]
    anchored_chains = {
        build_chain(words[pos], content_after[pos]) for pos in anchor_positions
    }
    return anchored_chains | {
        build_chain(words[pos], words[pos + 1 :]) for gap in long_gaps for pos in gap
    }


@pytest.mark.parametrize("n_words", [45, 200])
def test_footer_does_not_dominate_signatures_of_text_without_anchors(spark, n_words):
    texts = [
        make_listing("item", n_words),
        *(f"{make_listing(prefix, n_words)}\n{FOOTER}" for prefix in ("item", "other")),
    ]
    rows = collect_by_id(fingerprint_documents(corpus(spark, texts)))
    without_footer, with_footer, unrelated = (
        set(rows[doc_id].signatures) for doc_id in range(3)
    )
    assert len(without_footer & with_footer) == n_words - SpotSigs().chain_length
    assert len(with_footer & unrelated) / len(with_footer | unrelated) < 0.1


@pytest.mark.parametrize(
    "method", [SpotSigs(), SpotSigs(chain_length=2, spot_distance=2)]
)
def test_hashed_signature_overlap_matches_reference(spark, method):
    rows = collect_by_id(fingerprint_documents(corpus(spark, TEXTS), method))
    hashed = [set(rows[doc_id].signatures) for doc_id in sorted(rows)]
    reference = [reference_signatures(text, method) for text in TEXTS]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in reference] for b in reference
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_search_finds_all_pairs_meeting_threshold(spark, threshold):
    method = SpotSigs(threshold=threshold)
    docs_df = corpus(spark, TEXTS)
    reference = list(enumerate(reference_signatures(text, method) for text in TEXTS))
    similarities = [
        (query_id, doc_id, len(a & b) / len(a | b))
        for query_id, a in reference
        for doc_id, b in reference
        if a
    ]
    expected = [row for row in similarities if row[2] >= threshold]
    assert any(similarity < 1 for *_, similarity in expected)
    assert (
        collect_sorted_rows(find_matches(docs_df, docs_df.union(docs_df), method))
        == expected
    )


def test_duplicates_and_shared_passage_add_no_candidate_pairs(
    spark, cluster_limits, monkeypatch
):
    candidate_dfs = []
    original_candidates = spot_signatures._candidates

    def record_candidates(*args):
        candidate_dfs.append(original_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(spot_signatures, "_candidates", record_candidates)
    texts = [f"{prose(99, 200)} {prose(seed, 200)}" for seed in [*range(20), *[0] * 10]]
    docs_df = corpus(spark, texts)
    expected = [
        (query_id, doc_id, 1.0)
        for query_id, a in enumerate(texts)
        for doc_id, b in enumerate(texts)
        if a == b
    ]
    assert collect_sorted_rows(find_matches(docs_df, docs_df)) == expected
    assert candidate_dfs[0].count() == len(set(texts))


def test_empty_corpus_has_no_matches(spark):
    assert (
        collect_sorted_rows(find_matches(corpus(spark, TEXTS), corpus(spark, []))) == []
    )


def test_pruning_keeps_pairs_exactly_at_the_threshold(spark):
    sizes = [(smaller, larger) for larger in range(60) for smaller in range(larger + 1)]
    pairs_df = table(
        spark,
        "a array<bigint>, b array<bigint>",
        [(list(range(a)), list(range(b))) for a, b in sizes],
    )
    result_df = pairs_df.select(
        size("a"), size("b"), SpotSigs().match(col("a"), col("b"))
    )
    assert collect_sorted_rows(result_df) == sorted(
        (smaller, larger, 5 * smaller >= 4 * larger) for smaller, larger in sizes
    )
