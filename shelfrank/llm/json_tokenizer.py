"""Encode blocks of text with a tokenizer stored in the Hugging Face ``tokenizers`` JSON format."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfrank.llm.chunks import SPLIT_PATTERN, Encoder, encode_by_chunk

_IDS = pa.list_(pa.int32())
# Chunks with at least this many characters fall back to the tokenizer. Very long runs overflow tiktoken's regex stack.
_LONG_CHUNK_THRESHOLD = 10_000

# A byte-level vocabulary maps these bytes to the same code points, and all others to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CODE_POINT = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256))


def build_block_encoder(spark: SparkSession, path: str) -> Encoder:
    """Build an executor-side function that encodes texts to token ids, without adding or recognising special tokens.

    Plain byte-level BPE uses tiktoken once per distinct chunk, which produces the same ids at a fraction
    of the cost. Any other tokenizer encodes the full texts directly.
    """
    config_json = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode_hf(text: str) -> list[int]:
        # This setting is lost when a tokenizer is pickled.
        broadcast_tokenizer.value.encode_special_tokens = True
        return broadcast_tokenizer.value.encode(text, add_special_tokens=False).ids

    ranks = _extract_merge_ranks(tokenizer, json.loads(config_json))
    if ranks is None:
        return lambda texts: pa.array(map(encode_hf, texts.to_pylist()), _IDS)
    encoding = tiktoken.Encoding(
        str(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    broadcast_encoding = spark.sparkContext.broadcast(encoding)

    def encode_chunks(chunks: pa.Array) -> pa.ListArray:
        encode_tiktoken = broadcast_encoding.value.encode_ordinary
        ids = [
            (
                encode_tiktoken(chunk)
                if len(chunk) < _LONG_CHUNK_THRESHOLD
                else encode_hf(chunk)
            )
            for chunk in chunks.to_pylist()
        ]
        return pa.array(ids, _IDS)

    return lambda texts: encode_by_chunk(texts, encode_chunks)


def _extract_merge_ranks(tokenizer: Tokenizer, config: dict) -> dict[bytes, int] | None:
    """Return the vocabulary as merge ranks, or None if merging by rank is not guaranteed to match the tokenizer.

    Equivalence requires no text preprocessing, the standard split pattern, token ids in merge order, and that
    applying the merges to each token's bytes reproduces that token.
    """
    model = config["model"]
    splitter = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    is_byte_bpe = (
        model.get("type") == "BPE"
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
    )
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    preprocessing = [
        config.get("normalizer"),
        splitter.get("add_prefix_space"),
        *(not t["special"] for t in added_tokens),
    ]
    if not is_byte_bpe or any(options + preprocessing):
        return None

    vocab = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, [*_PRINTABLE, *_BYTE_OF_CODE_POINT]), *merged_tokens]
    tokens_round_trip = all(
        [piece.value for piece in tokenizer.model.tokenize(token)] == [token]
        for token in tokens
    )
    if not tokens_round_trip or merged_tokens != sorted(
        set(merged_tokens), key=vocab.get
    ):
        return None
    return {
        token.translate(_BYTE_OF_CODE_POINT).encode("latin-1"): vocab[token]
        for token in tokens
    }
