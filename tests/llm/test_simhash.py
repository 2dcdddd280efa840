"""Test SimHash fingerprints, the covering LSH guarantee and near-duplicate groups against brute-force references."""

import random
from itertools import combinations

import pytest
import xxhash

from shelfrank.llm.covering_lsh import covering_masks, find_near_duplicate_edges
from shelfrank.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from shelfrank.operators.components import LINKS_SCHEMA, connected_components
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    ascii_lower,
    prose,
    reference_components,
    split_words,
)
from tests.support import collect_sorted_rows, table


def plain_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def within_hamming_threshold(left, right):
    return ((left ^ right) % 2**64).bit_count() <= 3


def test_fingerprints_match_reference():
    for text in [*EDGE_CASE_TEXTS, prose(0), prose(1, 40_000)]:
        assert fingerprint((text or "").encode(), 3) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_covering_masks_guarantee_collision_within_radius(radius):
    for fixed_mask in (0, covering_masks(radius)[-1]):
        masks, free_bits = covering_masks(radius, fixed_mask), [
            bit for bit in range(64) if not fixed_mask >> bit & 1
        ]
        assert len(masks) == 2 ** (radius + 1) - 1
        for bits in combinations(free_bits, radius):
            assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_oversized_buckets_preserve_connectivity(spark, any_limits):
    rng = random.Random(3)
    centres = [0, rng.getrandbits(62), -rng.getrandbits(62)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randrange(6)))
        for centre in centres * 100
    }
    edges = find_near_duplicate_edges(
        table(spark, "fingerprint bigint", [(value,) for value in fingerprints]),
        radius=3,
        bucket_size=16,
    )
    expected = reference_components(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if within_hamming_threshold(*pair)
        ],
    )
    assert collect_sorted_rows(connected_components(edges)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_long_chain_across_tasks_forms_one_component(spark, cluster_limits):
    nodes = random.Random(4).sample(range(200), 200)
    edges = table(
        spark, LINKS_SCHEMA, [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    )
    assert collect_sorted_rows(connected_components(edges)) == [
        (node, 0) for node in range(1, 200)
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    originals = [prose(seed, 600) for seed in range(6)]
    edited = [
        f"{text} {prose(edit_size, edit_size)}"
        for text in originals
        for edit_size in (1, 2, 4, 8, 16, 200)
    ]
    texts = [
        *edited,
        *EDGE_CASE_TEXTS,
        *originals,
        *originals,
        originals[0].replace("the", "THE"),
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if within_hamming_threshold(fingerprints[a], fingerprints[b])
    ]
    expected = reference_components(fingerprints, edges)
    assert (
        len(set(fingerprints.values())) > len(set(expected.values())) > len(originals)
    )

    docs = corpus(spark, texts)
    assert {
        doc_id: row.component_id
        for doc_id, row in collect_by_id(near_duplicate_groups(docs)).items()
    } == expected
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (doc_id, texts[doc_id]) for doc_id in sorted(set(expected.values()))
    ]


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(
    spark, any_limits
):
    a, b, c, d = map(prose, range(4))
    rows = [
        (1, a),
        (1, a),
        (None, a),
        (None, b),
        (None, b),
        (1, c),
        (2, d),
        (2, d + " "),
        (4, None),
        (3, ""),
    ]
    deduplicated = collect_sorted_rows(
        drop_near_duplicates(table(spark, DOCUMENTS_SCHEMA, rows))
    )
    assert [(doc_id, text.strip()) for doc_id, text in deduplicated] == [
        (None, b),
        *sorted([(1, a), (1, c)]),
        (2, d),
        (3, ""),
    ]
