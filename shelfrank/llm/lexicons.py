"""Count lexicon terms in texts and learn a lexicon from labelled examples.

A term is either a lowercase word or a wildcard stem, such as ``idiot*``, that matches any longer word with that prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, log, when

from shelfrank.llm.blocks import (
    byte_view,
    array_from_bytes,
    map_blocks,
    map_text_column,
)
from shelfrank.runtime import stored

STEM_LENGTHS = range(3, 9)
# To be selected, a term needs at least this many positive documents and this fraction of its occurrences in them.
MIN_POSITIVE_DOCS = 3
MIN_PRECISION = 0.8
# When the document sets of two terms reach this Jaccard similarity, keep only the higher-ranked term. Otherwise every
# rare word in a heavily duplicated positive document would be selected.
MAX_OVERLAP = 0.7

_CANDIDATES_PER_TERM = 8
# Byte lookup table that preserves a-z and non-ASCII bytes and maps everything else to a space.
_LETTERS_ONLY = np.array(
    [byte if chr(byte).islower() or byte >= 0x80 else 0x20 for byte in range(256)],
    np.uint8,
)
_TERM_COUNTS = ("n_docs", "positive_docs", "n_uses", "positive_uses")


def count_terms(texts: pa.Array, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the document-term count matrix and the word count of each text. ``terms`` must be distinct."""
    words, word_index, text_index = _extract_words(texts)
    counts = np.zeros((len(texts), len(terms)), np.int32)
    for variants in _iter_term_variants(
        words, {len(term) - 1 for term in terms if term.endswith("*")}
    ):
        word_to_term = (
            pc.index_in(variants, pa.array(terms, pa.string())).fill_null(-1).to_numpy()
        )
        matches = np.flatnonzero((word_to_term >= 0)[word_index])
        np.add.at(counts, (text_index[matches], word_to_term[word_index[matches]]), 1)
    return counts, np.bincount(text_index, minlength=len(texts))


def learn_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the ``text`` terms that predict ``is_positive``, most significant first. Input size must be bounded."""
    candidates = _select_significant_terms(examples, _CANDIDATES_PER_TERM * max_terms)
    candidates = [
        term
        for rank, term in enumerate(candidates)
        if not _matches_any_stem(term, candidates[:rank])
    ]
    if not candidates:
        return []

    def find_term_indices(texts: pa.Array) -> pa.Array:
        return pa.array(
            [np.flatnonzero(row) for row in count_terms(texts, candidates)[0]],
            pa.list_(pa.int32()),
        )

    terms_by_doc = (
        examples.filter("is_positive")
        .select(map_text_column(find_term_indices, "array<int>"))
        .toArrow()[0]
        .combine_chunks()
    )
    docs_by_term: list[set[int]] = [set() for _ in candidates]
    for doc_index, term in zip(
        terms_by_doc.value_parent_indices().to_pylist(),
        terms_by_doc.flatten().to_pylist(),
    ):
        docs_by_term[term].add(doc_index)
    selected: dict[str, set[int]] = {}
    for term, term_docs in zip(candidates, docs_by_term):
        if all(
            len(term_docs & other_docs) < MAX_OVERLAP * len(term_docs | other_docs)
            for other_docs in selected.values()
        ):
            selected[term] = term_docs
    return list(selected)[:max_terms]


def _matches_any_stem(term: str, patterns: Iterable[str]) -> bool:
    return any(
        pattern.endswith("*") and term.startswith(pattern[:-1]) for pattern in patterns
    )


def _select_significant_terms(examples: DataFrame, limit: int) -> list[str]:
    """Rank terms by a likelihood-ratio test on their occurrences, counting each distinct word once per document.

    The significance threshold grows with the number of terms tested to correct for multiple comparisons.
    """
    schema = ", ".join(["term string", *(f"{name} bigint" for name in _TERM_COUNTS)])
    block_stats = map_blocks(examples, _compute_term_statistics, schema, "is_positive")
    term_stats = block_stats.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _TERM_COUNTS)
    )
    candidates = stored(term_stats.filter(col("n_docs") >= MIN_POSITIVE_DOCS))
    n_candidates, n_uses, positive_uses = candidates.agg(
        count("*"), F.sum("n_uses"), F.sum("positive_uses")
    ).first()
    if not positive_uses or positive_uses == n_uses:
        return []

    def weighted_log_ratio(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / col("n_uses") / expected_rate)
        ).otherwise(0.0)

    n_positive = col("positive_uses")
    base_rate = positive_uses / n_uses
    log_likelihood_ratio = weighted_log_ratio(
        n_positive, base_rate
    ) + weighted_log_ratio(col("n_uses") - n_positive, 1 - base_rate)
    meets_min_precision = n_positive >= max(MIN_PRECISION, base_rate) * col("n_uses")
    is_eligible = meets_min_precision & (col("positive_docs") >= MIN_POSITIVE_DOCS)
    significant_terms = candidates.filter(
        is_eligible & (log_likelihood_ratio > math.log(n_candidates) + 2)
    )
    return [
        row.term
        for row in significant_terms.orderBy(log_likelihood_ratio.desc(), desc("term"))
        .limit(limit)
        .collect()
    ]


def _compute_term_statistics(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words, word_index, text_index = _extract_words(block["text"])
    word_doc_pairs = pa.table({"word": word_index, "example": text_index}).group_by(
        ["word", "example"], use_threads=False
    )
    word_doc_pairs = word_doc_pairs.aggregate([]).combine_chunks()
    word_ids = word_doc_pairs["word"].to_numpy()
    doc_indices = word_doc_pairs["example"].to_numpy()
    is_positive = block["is_positive"].to_numpy(zero_copy_only=False)
    for variants in _iter_term_variants(words, STEM_LENGTHS):
        terms = variants.dictionary_encode()
        term_ids = terms.indices.fill_null(-1).to_numpy()[word_ids]
        term_doc_keys, n_uses = np.unique(
            (term_ids.astype(np.int64) << 32 | doc_indices)[term_ids >= 0],
            return_counts=True,
        )
        positive_mask = is_positive[term_doc_keys & (2**32 - 1)]
        totals = [
            np.bincount(term_doc_keys >> 32, weights, len(terms.dictionary)).astype(
                np.int64
            )
            for weights in (None, positive_mask, n_uses, n_uses * positive_mask)
        ]
        yield pa.record_batch([terms.dictionary, *totals], ["term", *_TERM_COUNTS])


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct lowercase words (runs of letters), plus the word index and text index of each occurrence."""
    data, offsets = byte_view(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]", " ")
    )
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(
            array_from_bytes(_LETTERS_ONLY[data], offsets, pa.string())
        )
    )
    encoded = words.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        words.value_parent_indices().to_numpy(),
    )


def _iter_term_variants(
    words: pa.Array, stem_lengths: Iterable[int]
) -> Iterator[pa.Array]:
    """Yield the words, then their wildcard stems for each length. A stem is null unless the word is longer than it."""
    yield words
    word_lengths = pc.utf8_length(words)
    for length in stem_lengths:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater(word_lengths, length), stems, None)
