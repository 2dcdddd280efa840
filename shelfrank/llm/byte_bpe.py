"""Byte-level BPE encoding and decoding of documents, with tiktoken-compatible token ids.

The vocabulary is broadcast and each task processes its own partition, so no shuffle is needed. Encoding time is
almost linear in pre-token length, even when the pre-token is an entire document with no spaces.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce

from shelfrank.llm.blocks import (
    byte_view,
    array_from_bytes,
    list_offsets,
    map_text_column,
)
from shelfrank.llm.chunks import SPLIT_PATTERN, encode_by_chunk, encode_distinct
from shelfrank.llm.columns import with_fields
from shelfrank.llm.rank_queue import NO_TOKEN, merge_pairs
from shelfrank.llm.unicode_classes import expand_character_classes


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary in which token ids are also merge ranks.

    Attributes:
        tokens: the bytes of each token, indexed by id.
        byte_ids: the token id of each single byte.
        pairs: all mergeable token id pairs, each packed into one integer, in sorted order.
        pair_ids: the merged token id for each entry in ``pairs``.
        split_pattern: the pre-tokenisation regex. Merges never cross pre-token boundaries.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ids: np.ndarray
    split_pattern: str

    @classmethod
    def of(cls, tokens: Sequence[bytes]) -> ByteVocabulary:
        """Build a vocabulary from distinct tokens in rank order. All 256 single-byte tokens must be present."""
        ids = {token: rank for rank, token in enumerate(tokens)}
        single_bytes = [bytes([byte]) for byte in range(256)]
        if len(ids) != len(tokens) or not ids.keys() >= set(single_bytes):
            raise ValueError(
                "A byte-level vocabulary holds every single byte, and no token twice."
            )
        merges = sorted(
            (ids[token[:split_index]] << 32 | ids[token[split_index:]], rank)
            for token, rank in ids.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ids and token[split_index:] in ids
        )
        pairs, pair_ids = zip(*merges, (NO_TOKEN << 32 | NO_TOKEN, NO_TOKEN))
        return cls(
            tokens=pa.array(tokens, pa.binary()),
            byte_ids=np.array([ids[byte] for byte in single_bytes], np.int32),
            pairs=np.array(pairs, np.int64),
            pair_ids=np.array(pair_ids, np.int32),
            split_pattern=expand_character_classes(SPLIT_PATTERN),
        )

    @classmethod
    def read(cls, path: str) -> ByteVocabulary:
        """Read a local ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens_by_rank) != list(range(len(lines))):
            raise ValueError(
                f"The ranks in {path} must run from 0 without gaps or repeats."
            )
        return cls.of([tokens_by_rank[rank] for rank in range(len(lines))])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, treating special tokens as ordinary text."""
        return encode_by_chunk(texts, self._split_and_merge)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, offsets = byte_view(self.tokens.take(ids.flatten()))
        return array_from_bytes(data, offsets[list_offsets(ids)], pa.binary())

    def _split_and_merge(self, chunks: pa.Array) -> pa.ListArray:
        pretokens = pa.array(
            map(re.compile(self.split_pattern).findall, chunks.to_pylist()),
            pa.list_(pa.binary()),
        )
        return encode_distinct(
            pretokens.flatten(), list_offsets(pretokens), self._merge
        )

    def _merge(self, pretokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges. A pre-token already in the vocabulary uses its own id, even if merges cannot produce it."""
        data, offsets = byte_view(pretokens)
        ids, offsets = merge_pairs(
            self.byte_ids[data], offsets, self._rank_of, len(self.tokens)
        )
        exact_match_ids = pc.index_in(pretokens, self.tokens)
        singleton_lists = pa.ListArray.from_arrays(
            np.arange(len(exact_match_ids) + 1), exact_match_ids
        )
        return pc.if_else(
            exact_match_ids.is_valid(),
            singleton_lists,
            pa.ListArray.from_arrays(offsets, ids),
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = np.left_shift(left, 32, dtype=np.int64) | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ids[indices], NO_TOKEN
        )


def encode_documents(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Add an ``ids`` column of token ids, empty for empty text. Rows are encoded individually, ignoring ``doc_id``."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))
    return docs.withColumn(
        "ids",
        map_text_column(
            lambda texts: ByteVocabulary(**vocab_bc.value).encode(texts), "array<int>"
        ),
    )


def decode_documents(df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` column.

    The output is binary because a partial token sequence may end mid-character. Null lists and null ids decode to
    empty bytes. An out-of-vocabulary id fails the job.
    """
    vocab_bc = df.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def decode(ids: pa.Array) -> pa.Array:
        return ByteVocabulary(**vocab_bc.value).decode(ids)

    return df.withColumn(
        "decoded", arrow_udf(decode, "binary")(coalesce(array_compact("ids"), array()))
    )


def encode_and_decode(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Combine :func:`encode_documents` and :func:`decode_documents` in one pass for round-trip validation."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def round_trip(texts: pa.Array) -> pa.Array:
        local_vocab = ByteVocabulary(**vocab_bc.value)
        ids = local_vocab.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, local_vocab.decode(ids)], ["ids", "decoded"]
        )

    return with_fields(
        docs, map_text_column(round_trip, "ids array<int>, decoded binary")
    )
