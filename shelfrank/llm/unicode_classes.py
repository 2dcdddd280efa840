"""Make tokeniser split patterns behave consistently across regex engines.

Engines use different Unicode versions and disagree on whether thousands of recently added characters are letters.
Models are trained on tiktoken's token ids, so its Unicode tables are the source of truth.
"""

from __future__ import annotations

import re
import sys
from functools import cache

import numpy as np
import tiktoken

from shelfrank.llm.blocks import find_run_offsets

_CHARACTER_CLASS = r"\[[^\]]+\]|\\p\{\w+\}|\\[sS]"
_SURROGATES = slice(0xD800, 0xE000)


def expand_character_classes(pattern: str) -> str:
    """Replace each character class in ``pattern`` with the code point ranges it matches in tiktoken."""
    return re.sub(
        _CHARACTER_CLASS, lambda match: _to_code_point_ranges(match[0]), pattern
    )


@cache
def _to_code_point_ranges(character_class: str) -> str:
    """Expand a character class using a byte-level encoding, which returns only the text its pattern matches."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    all_chars = (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    matched = np.frombuffer(
        bytes(encoding.encode_ordinary(all_chars)).decode().encode("utf-32-le"), "<u4"
    )
    offsets = find_run_offsets(matched - np.arange(len(matched)))
    ranges = (
        rf"\U{first:08x}-\U{last:08x}"
        for first, last in zip(matched[offsets[:-1]], matched[offsets[1:] - 1])
    )
    return f"[{''.join(ranges)}]"
