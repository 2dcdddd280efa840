"""Harmonic bin packing of tokenised documents into training sequences (Lee and Lee, JACM 1985).

A chunk is in size class k if k chunks of its length fit in a sequence and k + 1 do not. Each sequence of that class
holds exactly k chunks, so a chunk's row number determines its sequence and workers need no coordination.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    inline_outer,
    least,
    lit,
    row_number,
    rpad,
    shiftleft,
    sort_array,
    struct,
    when,
)

from shelfrank.functions.draws import hash_bucket
from shelfrank.llm.blocks import array_from_bytes, list_offsets, map_text_column
from shelfrank.llm.json_tokenizer import build_block_encoder

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class HarmonicPacking:
    """Sequence and size class settings for harmonic packing.

    Attributes:
        capacity: the maximum number of tokens in a sequence.
        end_id: the end-of-document token id, appended to every document.
        n_classes: chunks of at most ``capacity / n_classes`` tokens share the last class, which is packed by length.
        max_slack: the maximum padding a chunk may leave in its slot. Beyond that it is split to fill a slot of the
            next class exactly. If set to ``capacity``, only documents longer than a sequence are split.
        docs_per_lane: documents per lane (hash bucket). Each lane leaves one partially filled sequence per class.
    """

    capacity: int = 2048
    end_id: int = 1
    n_classes: int = 12
    max_slack: int = 32
    docs_per_lane: int = 5000

    def __post_init__(self) -> None:
        if (
            not 2 <= self.n_classes <= self.capacity
            or self.max_slack < 0
            or self.docs_per_lane < 1
        ):
            raise ValueError(
                "Packing needs 2 to capacity classes, a slack of 0 or more, and a document per lane."
            )

    def piece_lengths(self, n_tokens: int) -> list[int]:
        """Return a document's chunk lengths: full sequences first, then progressively smaller chunks."""
        n_full, remaining = divmod(n_tokens, self.capacity)
        lengths = [self.capacity] * n_full
        while remaining:
            size_class = self.capacity // remaining
            fits = (
                size_class >= self.n_classes
                or self.capacity // size_class - remaining <= self.max_slack
            )
            lengths.append(remaining if fits else self.capacity // (size_class + 1))
            remaining -= lengths[-1]
        return lengths


def pack_documents(
    docs: DataFrame, tokenizer_path: str, method: HarmonicPacking = HarmonicPacking()
) -> DataFrame:
    """Tokenise, chunk and pack documents into sequences. ``tokenizer_path`` is a ``tokenizers`` JSON file.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence, contiguous from 0) and ``ids`` as ``ID_TYPE`` bytes.
    Dropping ``ids`` avoids shuffling the tokens. Sequence ids are unique but not consecutive.

    Empty text yields only the end id, and special token strings are treated as plain text. Every row is packed, even
    with a null or duplicate id. Chunks within a class are ordered by id, start and checksum, so the result does not
    depend on the order or partitioning of the input.
    """
    n_lanes = max(1, -(-docs.count() // method.docs_per_lane))
    length = col("length")
    size_class = col("size_class")
    chunks = _split_documents(docs, tokenizer_path, method).withColumns(
        {
            "lane": hash_bucket(n_lanes, "doc_id", "start", "ids_crc32"),
            "size_class": least(floor(method.capacity / length), lit(method.n_classes)),
        }
    )

    class_window = Window.partitionBy("lane", "size_class").orderBy(
        "doc_id", "start", "ids_crc32", "doc_tokens"
    )
    tokens_before = (
        F.sum(length).over(
            class_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - length
    )
    bin_by_count = floor((row_number().over(class_window) - 1) / size_class)
    # The stride ensures that all small chunks starting within it fit in one sequence.
    bin_by_length = floor(
        tokens_before / (method.capacity - method.capacity // method.n_classes + 1)
    )
    binned = chunks.repartition("lane").withColumns(
        {
            "bin": when(size_class < method.n_classes, bin_by_count).otherwise(
                bin_by_length
            ),
            "tokens_before": tokens_before,
        }
    )

    bin_start = F.min("tokens_before").over(
        Window.partitionBy("lane", "size_class", "bin")
    )
    lane_class_id = col("lane").cast("bigint") * method.n_classes + size_class - 1
    return binned.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (shiftleft(lane_class_id, 32) + col("bin")).alias("sequence_id"),
        (col("tokens_before") - bin_start).alias("offset"),
        "ids",
    )


def assemble_sequences(chunks: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Concatenate the chunks from :func:`pack_documents` into one row per training sequence.

    Each row has ``sequence_id``, ``ids`` padded to ``capacity``, ``n_tokens`` before padding, and the start ``offsets``
    of its chunks, for masking attention between them.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    concatenated = aggregate(
        sorted_chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        concatenated,
        capacity * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    return chunks.groupBy("sequence_id").agg(
        padded.alias("ids"),
        F.sum("length").alias("n_tokens"),
        sorted_chunks["offset"].alias("offsets"),
    )


def _split_documents(
    docs: DataFrame, tokenizer_path: str, method: HarmonicPacking
) -> DataFrame:
    encode = build_block_encoder(docs.sparkSession, tokenizer_path)

    def chunk_texts(texts: pa.Array) -> pa.ListArray:
        return _split_token_ids(encode(texts), method)

    chunks = map_text_column(
        chunk_texts,
        "array<struct<start: bigint, length: bigint, doc_tokens: bigint, ids: binary>>",
    )
    return docs.select("doc_id", inline_outer(chunks)).withColumn(
        "ids_crc32", crc32("ids")
    )


def _split_token_ids(ids: pa.ListArray, method: HarmonicPacking) -> pa.ListArray:
    offsets = list_offsets(ids)
    terminated_ids = np.insert(
        ids.flatten().to_numpy().astype(ID_TYPE), offsets[1:], method.end_id
    )
    doc_tokens = np.diff(offsets).astype(np.int64) + 1
    lengths_per_doc = [
        method.piece_lengths(n_tokens) for n_tokens in doc_tokens.tolist()
    ]
    n_chunks = list(map(len, lengths_per_doc))
    lengths = np.fromiter(chain.from_iterable(lengths_per_doc), np.int64)
    chunk_offsets = np.append(0, np.cumsum(lengths))
    fields = {
        "start": chunk_offsets[:-1]
        - np.repeat(np.cumsum(doc_tokens) - doc_tokens, n_chunks),
        "length": lengths,
        "doc_tokens": np.repeat(doc_tokens, n_chunks),
        "ids": array_from_bytes(
            terminated_ids.view(np.uint8), ID_TYPE.itemsize * chunk_offsets, pa.binary()
        ),
    }
    chunks = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(list(accumulate(n_chunks, initial=0)), chunks)
