"""Tokenisation, exact token counts and token id encoding for n-gram language models."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    shiftright,
    split,
)

from shelfrank.llm.blocks import (
    BLOCK_BYTES,
    block_slices,
    byte_view,
    array_from_bytes,
    list_offsets,
    map_blocks,
    find_run_offsets,
)
from shelfrank.llm.ngram_trie import resolve_uri
from shelfrank.runtime import new_shared_path, stored
from shelfrank.sources.files import qualify_path, scratch_folder
from shelfrank.sources.sinks import from_records

# The start-of-document id and the end-of-document token.
START_ID = 0
END = ""
# Additive smoothing constant, which is also the effective count of an unknown token.
PSEUDO_COUNT = 0.5

# Only tokens up to this length are broadcast, which bounds the size of each task's lookup table.
_MAX_BROADCAST_TOKEN_BYTES = 64
# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33
_IDS_PER_BLOCK = 2**20
# Id cardinality is too high for dictionary encoding. Small row groups let a file be split across many tasks.
_ID_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 4 * 2**20,
}
_TOKENISED_SCHEMA = "block bigint, row bigint, doc_id bigint, places binary, words string, counts array<int>"


def tokenise_texts(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters, split on ASCII whitespace and append ``END``."""
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), END, " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


@contextmanager
def tokenised(docs: DataFrame, is_counted: Column) -> Iterator[DataFrame]:
    """Tokenise the texts in one pass and yield a temporary table that is valid inside the ``with`` block.

    Each ``block`` of texts has one dictionary row with its distinct tokens as space-separated ``words``, and their
    ``counts`` over the texts where ``is_counted`` is true. Each text has one row with its ``block``, a unique ``row``
    number, its ``doc_id``, and its tokens' dictionary indices (``places``) serialised as 32-bit integers.
    """

    def tokenise_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tokens = tokenise_texts(block["text"])
        block_id = block["row"][0]
        encoded = tokens.flatten().dictionary_encode()
        offsets = list_offsets(tokens)
        indices = encoded.indices.to_numpy()
        n_words = len(encoded.dictionary)
        counts = np.bincount(
            indices[np.repeat(block["is_counted"], np.diff(offsets))], minlength=n_words
        )
        text_rows = pa.table(
            {
                "block": pa.repeat(block_id, len(block)),
                "row": block["row"],
                "doc_id": block["doc_id"],
                "places": _serialise_ids(indices, offsets),
            }
        )
        dictionary_row = pa.table(
            {
                "block": pa.repeat(block_id, 1),
                "words": _join_tokens(encoded.dictionary, np.array([0, n_words])),
                "counts": pa.ListArray.from_arrays(
                    [0, n_words], counts.astype(np.int32)
                ),
            }
        )
        yield from pa.concat_tables(
            [text_rows, dictionary_row], promote_options="default"
        ).to_batches()

    row_id = monotonically_increasing_id().alias("row")
    count_flag = is_counted.eqNullSafe(True).alias("is_counted")
    blocks = map_blocks(
        docs,
        tokenise_block,
        _TOKENISED_SCHEMA,
        row_id,
        col("doc_id").cast("bigint"),
        count_flag,
    )
    with scratch_folder(docs.sparkSession) as folder:
        yield _written(blocks, f"{folder}/blocks")


def count_tokens(blocks: DataFrame) -> DataFrame:
    """Return each distinct ``token`` and its ``count`` over the counted texts in the output of :func:`tokenised`."""

    def explode_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts in zip(batch["words"], batch["counts"]):
                token_counts = pa.record_batch(
                    {
                        "token": pc.split_pattern(words, " ").values,
                        "count": counts.values,
                    }
                )
                yield token_counts.filter(pc.greater(counts.values, 0))

    dictionary_rows = blocks.filter(isnull("row")).select("words", "counts")
    block_counts = dictionary_rows.mapInArrow(explode_counts, "token string, count int")
    return block_counts.groupBy("token").agg(F.sum("count").alias("count"))


def assign_token_ids(token_counts: DataFrame, max_broadcast_tokens: int) -> DataFrame:
    """Assign each token in a materialised count table a sequential ``id``, starting at 1.

    Ids are ordered with broadcast tokens first, then by descending count. ``is_listed`` marks the broadcast tokens:
    ``END`` and at most ``max_broadcast_tokens`` frequent words. Ties are included or excluded together.
    """
    is_short = octet_length("token") <= _MAX_BROADCAST_TOKEN_BYTES
    # Safe to collect: a corpus of n tokens has fewer than sqrt(2 n) distinct counts.
    histogram = sorted(
        token_counts.filter(is_short).groupBy("count").agg(F.count("*")).collect(),
        reverse=True,
    )
    running_totals = accumulate(n_tokens for _, n_tokens in histogram)
    count_cutoff = next(
        (
            count
            for (count, _), n in zip(histogram, running_totals)
            if n > max_broadcast_tokens
        ),
        0,
    )
    is_broadcast = is_short & (col("count") > count_cutoff) | (col("token") == END)
    ordered = token_counts.withColumn("is_listed", is_broadcast).orderBy(
        desc("is_listed"), desc("count"), "token"
    )
    indexed = stored(ordered.withColumn("place", monotonically_increasing_id()))
    indexed = indexed.withColumn("part", shiftright("place", _POSITION_BITS))

    sizes = sorted(indexed.groupBy("part").agg(F.count("*")).collect())
    first_ids = accumulate((size for _, size in sizes), initial=1)
    records = [
        {"part": part, "shift": first - (part << _POSITION_BITS)}
        for (part, _), first in zip(sizes, first_ids)
    ]
    partition_offsets = broadcast(
        from_records(token_counts.sparkSession, records, "part bigint, shift bigint")
    )
    token_id = (col("place") + col("shift")).alias("id")
    return indexed.join(partition_offsets, "part").select(
        "token", "count", "is_listed", token_id
    )


@dataclass(frozen=True)
class WordIds:
    """A broadcastable summary of a vocabulary of any size: its frequent tokens and the count for every id.

    Counts are run-length encoded to save memory. The last id represents all unknown tokens.

    Attributes:
        listed: the broadcast tokens, in id order from 1. The rest are only in the output of :func:`assign_token_ids`.
        run_starts: the first id of each run of equal counts.
        run_counts: the per-token count for each run; for ``START_ID``, the number of documents.
    """

    listed: pa.Array
    run_starts: np.ndarray
    run_counts: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> WordIds:
        """Build the summary from the materialised output of :func:`assign_token_ids`."""
        broadcast_vocab = vocabulary.filter("is_listed").toArrow().sort_by("id")
        n_docs = sum(
            broadcast_vocab.filter(pc.field("token") == END)["count"].to_pylist()
        )
        runs = vocabulary.groupBy("is_listed", "count").agg(
            F.min("id").alias("first"), F.max("id").alias("last")
        )
        runs = runs.toArrow().sort_by("first").to_pydict()
        starts = np.array(
            [START_ID, *runs["first"], max(runs["last"], default=START_ID) + 1]
        )
        return cls(
            broadcast_vocab["token"].combine_chunks(),
            starts,
            np.array([n_docs, *runs["count"], 0]),
        )

    @property
    def unknown_id(self) -> int:
        """The id for out-of-vocabulary tokens, which appears in no n-gram."""
        return int(self.run_starts[-1])

    @property
    def id_type(self) -> np.dtype:
        """The id dtype: int32 if every id fits, otherwise int64."""
        return np.dtype(np.int32 if self.unknown_id < 2**31 - 1 else np.int64)

    @property
    def n_tokens(self) -> int:
        """The total number of training tokens."""
        return int(np.diff(self.run_starts)[1:] @ self.run_counts[1:-1])

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the occurrence count for each token id."""
        counts = self._listed_counts.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids > len(self.listed))
        counts[rare_indices] = self._counts_by_run(ids[rare_indices])
        return counts

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's smoothed unigram probability. These sum to 1 over the vocabulary plus one unknown token."""
        return (self.counts(ids) + PSEUDO_COUNT) / (
            self.n_tokens + PSEUDO_COUNT * self.unknown_id
        )

    def listed_ids(self, tokens: pa.Array) -> np.ndarray:
        """Look up token ids in the broadcast vocabulary, defaulting to ``unknown_id``."""
        indices = pc.index_in(tokens, self.listed).cast(
            pa.from_numpy_dtype(self.id_type)
        )
        return indices.fill_null(self.unknown_id - 1).to_numpy() + 1

    def _counts_by_run(self, ids: np.ndarray) -> np.ndarray:
        return self.run_counts[self.run_starts.searchsorted(ids, "right") - 1]

    @cached_property
    def _listed_counts(self) -> np.ndarray:
        return self._counts_by_run(np.arange(len(self.listed) + 1))


def encode(
    blocks: DataFrame, vocabulary: DataFrame, shared_ids: Broadcast
) -> DataFrame:
    """Materialise each text's ``row``, ``doc_id`` and token ``ids``, serialised for :func:`iter_id_blocks`.

    ``blocks`` comes from :func:`tokenised`, and ``shared_ids`` holds the fields of :class:`WordIds`. A block's texts
    are contiguous, so they need no shuffle: each task loads the word ids for one block at a time.
    """

    def map_to_global_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs = (
            batch[start:stop]
            for batch in batches
            for start, stop in pairwise(find_run_offsets(batch["block"].to_numpy()))
        )
        for block_id, block_runs in groupby(
            runs, key=lambda texts: texts["block"][0].as_py()
        ):
            id_lookup = _read_block_word_ids(uri, block_id, WordIds(**shared_ids.value))
            for texts in block_runs:
                index_bytes, byte_offsets = byte_view(texts["places"])
                ids = _serialise_ids(
                    id_lookup.take(index_bytes.view(np.int32)), byte_offsets // 4
                )
                yield pa.record_batch(
                    {"row": texts["row"], "doc_id": texts["doc_id"], "ids": ids}
                )

    spark = blocks.sparkSession
    dictionary_rows = blocks.filter(isnull("row")).select("block", "words")
    text_rows = blocks.filter(isnotnull("row")).select(
        "block", "row", "doc_id", "places"
    )
    with scratch_folder(spark) as folder:
        uri = qualify_path(spark, folder)
        _write_block_word_ids(dictionary_rows, vocabulary, shared_ids, uri)
        return _written(
            text_rows.mapInArrow(
                map_to_global_ids, "row bigint, doc_id bigint, ids binary"
            ),
            new_shared_path(spark),
        )


def _write_block_word_ids(
    dictionary_rows: DataFrame,
    vocabulary: DataFrame,
    shared_ids: Broadcast,
    folder: str,
) -> None:
    """Write the ids of each block's ``words``. Broadcast tokens are resolved map-side; only the rest need a join."""

    def look_up_broadcast_ids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_ids = WordIds(**shared_ids.value)
        for batch in batches:
            for row_slice in block_slices(
                pc.binary_length(batch["words"]).to_numpy(), BLOCK_BYTES
            ):
                words = pc.split_pattern(batch["words"][row_slice], " ")
                ids = word_ids.listed_ids(words.flatten())
                offsets = list_offsets(words)
                rare_indices = np.flatnonzero(ids == unknown_id)
                yield pa.record_batch(
                    {
                        "block": batch["block"][row_slice],
                        "ids": _serialise_ids(ids, offsets),
                        "rare": _join_tokens(
                            words.flatten().take(rare_indices),
                            rare_indices.searchsorted(offsets),
                        ),
                    }
                )

    unknown_id = WordIds(**shared_ids.value).unknown_id
    partial_ids = dictionary_rows.mapInArrow(
        look_up_broadcast_ids, "block bigint, ids binary, rare string"
    )
    partial_ids = _written(partial_ids, f"{folder}/listed", "block")
    rare_tokens = partial_ids.filter("rare != ''").select(
        "block", posexplode(split("rare", " ")).alias("place", "token")
    )
    rare_ids = rare_tokens.join(vocabulary, "token").select("block", "place", "id")
    all_blocks = rare_ids.unionByName(
        partial_ids.select("block"), allowMissingColumns=True
    )
    _written(
        all_blocks.repartition(max(partial_ids.rdd.getNumPartitions(), 1), "block"),
        f"{folder}/rare",
        "block",
    )


def _read_block_word_ids(folder: str, block_id: int, word_ids: WordIds) -> np.ndarray:
    """Read a block's word ids from the two tables written by :func:`_write_block_word_ids`."""
    file_system, path = resolve_uri(folder)
    partial_ids, rare_ids = (
        pq.read_table(
            f"{path}/{name}/block={block_id}",
            columns=columns,
            filesystem=file_system,
            use_threads=False,
        )
        for name, columns in (("listed", ["ids"]), ("rare", ["place", "id"]))
    )
    ids = _deserialise_ids(partial_ids["ids"], word_ids.id_type).copy()
    rare_ids = rare_ids.drop_null()
    ids[np.flatnonzero(ids == word_ids.unknown_id)[rare_ids["place"].to_numpy()]] = (
        rare_ids["id"]
    )
    return ids


def iter_id_blocks(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Split batches of encoded documents into blocks with a bounded number of ``ids``, as lists of ``id_type``."""
    for batch in batches:
        data, byte_offsets = byte_view(batch["ids"])
        offsets = byte_offsets // id_type.itemsize
        id_lists = pa.ListArray.from_arrays(offsets, data.view(id_type))
        deserialised = batch.set_column(
            batch.column_names.index("ids"), "ids", id_lists
        )
        for row_slice in block_slices(np.diff(offsets), _IDS_PER_BLOCK):
            yield deserialised[row_slice]
        pa.default_memory_pool().release_unused()


def _written(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    df.write.options(**_ID_WRITE_OPTIONS).parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _join_tokens(tokens: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the tokens between consecutive offsets with spaces. This is reversible because tokens contain no spaces."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), " ")


def _serialise_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise the ids between consecutive offsets as binary values.

    Every pass rereads all ids, and Spark transfers binary values to a task in bulk but arrays element by element.
    """
    return array_from_bytes(ids.view(np.uint8), offsets * ids.itemsize, pa.binary())


def _deserialise_ids(ids: pa.ChunkedArray, id_type: np.dtype) -> np.ndarray:
    return byte_view(ids.combine_chunks())[0].view(id_type)
