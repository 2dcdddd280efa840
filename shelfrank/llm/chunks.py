"""Deduplicate the text chunks in a block so that each is tokenised only once.

Byte-level BPE never merges across pre-token boundaries, and a pre-token always ends where whitespace begins.
Splitting there yields chunks, mostly single words with a leading space, that can be encoded independently.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shelfrank.llm.blocks import byte_view, array_from_bytes

# Pre-tokenisation regex for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Second-to-last bytes of the UTF-8 encodings of non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

Encoder = Callable[[pa.Array], pa.ListArray]


def encode_by_chunk(texts: pa.Array, encode: Encoder) -> pa.ListArray:
    """Return the same result as ``encode(texts)``, encoding each distinct chunk only once."""
    data, text_offsets = byte_view(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    for byte in _UNICODE_SPACE_BYTES:
        is_boundary[2:] &= data[:-1] != byte
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return encode_distinct(
        array_from_bytes(data, offsets, pa.string()),
        np.searchsorted(offsets, text_offsets),
        encode,
    )


def encode_distinct(
    chunks: pa.Array, offsets: np.ndarray, encode: Encoder
) -> pa.ListArray:
    """Encode each distinct chunk once and concatenate the token ids of the chunks between consecutive ``offsets``."""
    dict_array = chunks.dictionary_encode()
    ids = encode(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
