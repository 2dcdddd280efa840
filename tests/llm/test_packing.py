"""Test that every token is packed exactly once and that sequences respect the harmonic size classes."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfrank.llm.inputs import TOKENIZER_FILE, get_tokenizer_path
from shelfrank.llm.jobs import packing_plan
from shelfrank.llm.packing import HarmonicPacking, assemble_sequences, pack_documents
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, corpus, prose
from tests.support import collect_sorted_rows, table

SMALL_HARMONIC = HarmonicPacking(
    capacity=128, n_classes=6, max_slack=4, docs_per_lane=100
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(0, 5000),
    *(prose(seed, seed % 90 + 1) for seed in range(200)),
]


def group_rows(rows, group_key, sort_key):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def start_offsets(pieces):
    return list(accumulate((piece.length for piece in pieces[:-1]), initial=0))


@pytest.mark.parametrize("file_name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_pieces_concatenate_to_document_token_ids(spark, file_name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(file_name))
    tokenizer.encode_special_tokens = True
    packed_df = pack_documents(
        corpus(spark, TEXTS), get_tokenizer_path(file_name), SMALL_HARMONIC
    )
    pieces_by_doc = group_rows(packed_df.collect(), "doc_id", "start")
    for doc_id, text in enumerate(TEXTS):
        pieces, ids = pieces_by_doc[doc_id], [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        assert (
            np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
            == ids
        )
        assert [piece.start for piece in pieces] == start_offsets(pieces)
        for piece in pieces:
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(piece.ids),
                len(ids),
            )
            assert 4 * piece.length == len(piece.ids)


def test_sequence_piece_count_matches_size_class(spark):
    packed_df = pack_documents(
        corpus(spark, TEXTS), get_tokenizer_path(TOKENIZER_FILE), SMALL_HARMONIC
    )
    sequences = group_rows(packed_df.collect(), "sequence_id", "offset")
    underfilled_counts = Counter()
    for pieces in sequences.values():
        (size_class,) = {min(128 // piece.length, 6) for piece in pieces}
        assert [piece.offset for piece in pieces] == start_offsets(pieces)
        assert sum(piece.length for piece in pieces) <= 128
        underfilled_counts[size_class] += len(pieces) < size_class
    n_lanes = 3
    assert max(underfilled_counts.values()) <= n_lanes

    for row in assemble_sequences(packed_df, 128).collect():
        pieces = sequences.pop(row.sequence_id)
        assert (row.ids, row.offsets) == (
            b"".join(piece.ids for piece in pieces).ljust(512, b"\0"),
            start_offsets(pieces),
        )
    assert not sequences


def test_packing_is_independent_of_input_partitioning(spark):
    docs = corpus(spark, TEXTS)
    path = get_tokenizer_path(TOKENIZER_FILE)
    expected, actual = (
        collect_sorted_rows(pack_documents(df, path, SMALL_HARMONIC))
        for df in (docs, docs.repartition(5, "text"))
    )
    assert expected == actual


def test_packs_all_rows_with_null_or_duplicate_ids(spark):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "the cat"), (1, "the cat"), (None, "the"), (2, None)],
    )
    pieces = pack_documents(docs, get_tokenizer_path(TOKENIZER_FILE)).select(
        "doc_id", "length", "offset"
    )
    assert collect_sorted_rows(pieces) == [
        (None, 2, 0),
        (1, 3, 2),
        (1, 3, 5),
        (2, 1, 8),
    ]


def test_packs_a_million_consecutive_spaces(spark):
    pieces = pack_documents(
        corpus(spark, [" " * 1_100_000 + "x"]), get_tokenizer_path(TOKENIZER_FILE)
    )
    assert sum(piece.length for piece in pieces.select("length").collect()) == 1_100_001


def test_documents_are_split_only_to_reduce_padding():
    assert HarmonicPacking().piece_lengths(2048 + 1300) == [2048, 1024, 276]
    assert HarmonicPacking().piece_lengths(2020) == [2020]
    assert HarmonicPacking(max_slack=2048).piece_lengths(2048 + 1300) == [2048, 1300]


def test_padding_is_under_three_percent(spark, medium_dir):
    pieces = packing_plan(spark, medium_dir).collect()
    assert sum(piece.length for piece in pieces) > 0.97 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
