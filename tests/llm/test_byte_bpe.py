"""Test the byte-level BPE encoder against tiktoken and check that round trips are lossless."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm.byte_bpe import (
    ByteVocabulary,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from shelfrank.llm.chunks import SPLIT_PATTERN
from shelfrank.llm.inputs import RANKS_FILE, get_tokenizer_path
from shelfrank.llm.rank_queue import NO_TOKEN, RankQueue
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, prose
from tests.support import collect_sorted_rows, table

BYTES = [bytes([byte]) for byte in range(256)]
WHITE_SPACE = " \t\n\r\x0b\x0c\x1c\x85\xa0     　"


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.read(get_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken_encoder(vocabulary)


def tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_queue_pops_buckets_in_rank_order():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, NO_TOKEN, 4096, 64]), np.arange(5))
    popped = [queue.pop()]
    queue.push(np.array([0]), np.array([9]))
    while queue:
        popped.append(queue.pop())
    assert [(rank, list(bucket)) for rank, bucket in popped] == [
        (64, [1, 4]),
        (0, [9]),
        (4096, [3]),
        (299_999, [0]),
    ]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.text(WHITE_SPACE + "  'aastrelÀé©1.!日😀", max_size=30),
        min_size=1,
        max_size=6,
    )
)
def test_token_ids_match_tiktoken(vocabulary, expected_ids, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_pretokenization_matches_tiktoken_across_unicode_versions(
    vocabulary, expected_ids
):
    # "'s" is a separate pre-token only after a letter or digit. These Unicode planes contain all letters and digits.
    texts = [
        f"{chr(code_point)}'s"
        for code_point in (*range(0xD800), *range(0xE000, 0x40000))
    ]
    actual_ids = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        text for text, ids in zip(texts, actual_ids) if ids != expected_ids(text)
    ] == []


@pytest.mark.parametrize("seed", range(20))
def test_merges_match_tiktoken_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in product(b"ab", repeat=length)
    ]
    shuffled_vocab = ByteVocabulary.of(BYTES + rng.sample(tokens, 30))
    texts = [
        "".join(rng.choices("ab ", [10, 6, 1], k=rng.randrange(80))) for _ in range(40)
    ]
    assert shuffled_vocab.encode(pa.array(texts)).to_pylist() == list(
        map(tiktoken_encoder(shuffled_vocab), texts)
    )


def test_encode_decode_round_trip_is_lossless(spark, vocabulary, expected_ids):
    long_word = "".join(filter(str.isalpha, prose(1, 12_000)))
    texts = [*EDGE_CASE_TEXTS, prose(0), long_word, "a" * 50_001, "=" * 999]
    expected = [
        (doc_id, text, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    docs = corpus(spark, texts)
    assert collect_sorted_rows(encode_and_decode(docs, vocabulary)) == expected
    assert (
        collect_sorted_rows(
            decode_documents(encode_documents(docs, vocabulary), vocabulary)
        )
        == expected
    )


def test_null_ids_decode_to_empty_bytes(spark):
    encoded_df = table(
        spark, "doc_id int, ids array<int>", [(1, None), (2, [104, None, 195])]
    )
    assert collect_sorted_rows(
        decode_documents(encoded_df, ByteVocabulary.of(BYTES)).drop("ids")
    ) == [(1, b""), (2, b"h\xc3")]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        ByteVocabulary.of(BYTES[1:])
