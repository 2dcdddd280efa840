"""Train a corpus-wide trigram language model, stored as Elias-Fano tries, and score documents with it.

The tries are hash-partitioned on a trigram's last two words and keyed in reverse word order. A single lookup of
w, v, u therefore returns every factor of P(w | u v) except its denominator (see ``smoothing``), plus the denominator
for the next token. A document's score is thus a sum over its tokens, so only tokens are shuffled, never the model.

Every training word has a unique id (see ``word_ids``), so all n-gram counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfrank.llm.blocks import list_offsets, find_run_offsets
from shelfrank.llm.ngram_trie import NOT_FOUND, Level, open_trie, write_trie
from shelfrank.llm.parcels import ShardPartitioner, rebalance_by_shard
from shelfrank.llm.smoothing import Smoothing, TrigramSettings
from shelfrank.llm.word_ids import (
    START_ID,
    WordIds,
    count_tokens,
    encode,
    iter_id_blocks,
    assign_token_ids,
    tokenised,
)
from shelfrank.runtime import resolve_output_dir, releasing_shuffles, stored
from shelfrank.sources.files import qualify_path
from shelfrank.sources.sinks import from_records

# Trigram id fields in trie level order (last word first).
_TRIGRAM_FIELDS = ("w", "v", "u")
_BIGRAM_FIELDS = _TRIGRAM_FIELDS[:2]
_LOOKUP_RESULT_DTYPE = np.dtype([("gain", "<i8"), ("row", "<i8")])
# Gains are shuffled as fixed-point multiples of this unit, which compress well and make sums order-independent.
_GAIN_UNIT = 2**-20
_LOOKUPS_PER_STEP = 2**16
# Each aggregation re-sorts the shard's totals, so buffer at least this many counts before merging them.
_MAX_BUFFERED_COUNTS = 2**20
# Trigrams are several times larger than their source text, so a large model's shards are processed in multiple passes
# to limit the amount of shuffle data on disk at any one time.
_MAX_PASSES = 6
_MIN_SHARDS_PER_PASS = 10
# A shard is skewed if frequent bigrams push its token count above this multiple of the target shard size.
_SKEW_FACTOR = 2
_METADATA_SCHEMA = "prior_scale double, prior_growth double, listed_words int, tokens_per_shard bigint, n_shards int"


@dataclass(frozen=True)
class _TrieContext:
    """The state a task needs to build or query a model's shards."""

    folder: str
    n_shards: int
    settings: TrigramSettings
    shared_ids: Broadcast

    @property
    def word_ids(self) -> WordIds:
        return WordIds(**self.shared_ids.value)

    @cached_property
    def smoothing(self) -> Smoothing:
        return Smoothing(self.word_ids, self.settings)

    def uri(self, shard: int) -> str:
        return f"{self.folder}/tries/shard-{shard:08d}.arrow"

    def trigrams_in(
        self, shards: Sequence[int], id_lists: pa.ListArray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the token positions and the w, v and u ids of the trigrams that belong to ``shards``."""
        bigrams = _bigram_ids(id_lists)
        shard_mask = np.isin(np.arange(self.n_shards), shards)
        positions = np.flatnonzero(shard_mask.take(self.to_be_stored.shards(bigrams)))
        w, v = (bigrams[name].take(positions) for name in _BIGRAM_FIELDS)
        return positions, [
            w,
            v,
            np.where(v == START_ID, v, bigrams["v"].take(positions - 1)),
        ]

    @property
    def counted(self) -> np.dtype:
        return np.dtype(
            [
                *((name, self.word_ids.id_type) for name in _TRIGRAM_FIELDS),
                ("count", "<i8"),
            ]
        )

    @property
    def asked(self) -> np.dtype:
        return np.dtype(
            [
                *((name, self.word_ids.id_type) for name in _TRIGRAM_FIELDS),
                ("row", "<i8"),
            ]
        )

    @property
    def to_be_summed(self) -> ShardPartitioner:
        return ShardPartitioner(self.counted, _TRIGRAM_FIELDS, self.n_shards)

    @property
    def to_be_stored(self) -> ShardPartitioner:
        return ShardPartitioner(self.counted, _BIGRAM_FIELDS, self.n_shards)

    @property
    def to_be_looked_up(self) -> ShardPartitioner:
        return ShardPartitioner(self.asked, _BIGRAM_FIELDS, self.n_shards)

    @property
    def to_documents(self) -> ShardPartitioner:
        return ShardPartitioner(_LOOKUP_RESULT_DTYPE, ("row",), self.n_shards)


@dataclass(frozen=True)
class LanguageModel:
    """A trained trigram model. Its folder holds the token counts and tries, and must be accessible to all executors.

    When fitted with ``held_out``, ``encoded`` holds the token ids of the whole ``corpus``, and ``gains`` caches each
    pass's score contributions for the shards that were queried while their tries were built.
    """

    token_counts: DataFrame
    tries: _TrieContext
    corpus: DataFrame | None = None
    encoded: DataFrame | None = None
    gains: dict[tuple[int, ...], DataFrame] = field(default_factory=dict, compare=False)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        settings: TrigramSettings = TrigramSettings(),
        folder: str | None = None,
        held_out: Column | None = None,
    ) -> LanguageModel:
        """Count all tokens and trigrams in ``docs``, including duplicate rows, and write the model to a new ``folder``.

        A model trained on an empty corpus contains only the unknown token and scores every text as 0.

        If ``held_out``, a predicate on ``doc_id``, is given, only rows where it is false are used for training. All
        rows are still encoded and looked up, so scoring the same ``docs`` later avoids rereading the texts and
        reshuffling their trigrams.
        """
        spark = docs.sparkSession
        is_training = lit(True) if held_out is None else ~held_out
        folder = qualify_path(spark, resolve_output_dir(spark, folder))
        texts = (
            docs.select(lit(None).alias("doc_id"), "text") if held_out is None else docs
        )
        with releasing_shuffles(spark), tokenised(texts, is_training) as blocks:
            vocabulary = assign_token_ids(
                stored(count_tokens(blocks)), settings.listed_words
            )
            vocabulary.write.parquet(f"{folder}/token_counts.parquet")
            token_counts = spark.read.parquet(f"{folder}/token_counts.parquet")
            word_ids = WordIds.of(token_counts)
            n_shards = word_ids.n_tokens // settings.tokens_per_shard + 1
            tries = _TrieContext(
                folder, n_shards, settings, spark.sparkContext.broadcast(vars(word_ids))
            )
            encoded = encode(blocks, token_counts, tries.shared_ids)
        with releasing_shuffles(spark):
            gains = _write_all_tries(
                encoded.withColumn("is_counted", is_training),
                tries,
                scoring=held_out is not None,
            )
        metadata = from_records(
            spark, [{**vars(settings), "n_shards": n_shards}], _METADATA_SCHEMA
        )
        metadata.write.parquet(f"{folder}/description.parquet")
        return (
            cls(token_counts, tries)
            if held_out is None
            else cls(token_counts, tries, docs, encoded, gains)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load the model that :meth:`fit` wrote to ``folder``."""
        metadata = spark.read.parquet(f"{folder}/description.parquet").first().asDict()
        n_shards = metadata.pop("n_shards")
        settings = TrigramSettings(**metadata)
        token_counts = spark.read.parquet(f"{folder}/token_counts.parquet")
        broadcast_ids = spark.sparkContext.broadcast(vars(WordIds.of(token_counts)))
        return cls(
            token_counts,
            _TrieContext(
                qualify_path(spark, folder), n_shards, settings, broadcast_ids
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id``, with the log10 probability of its text as ``score``.

        ``base_score`` is the unigram-only score, ``n_tokens`` counts words plus the end token, ``n_known`` counts
        tokens seen in training, and ``train_tokens`` is the training corpus size. An empty text has only the end token.
        Rows with the same id, including a null id, are treated as one document and their counts and scores are summed.
        """
        with releasing_shuffles(docs.sparkSession):
            encoded, cached_gains = (
                (self.encoded, self.gains)
                if docs is self.corpus
                else (self._encode(docs), {})
            )
            passes = _plan_passes(
                sorted(set(range(self.tries.n_shards)).difference(*cached_gains))
            )
            pass_gains = [
                *cached_gains.values(),
                *(
                    stored(_compute_context_gains(encoded, self.tries, shards))
                    for shards in passes
                ),
            ]
        unigram_scores = _compute_unigram_scores(encoded, self.tries)
        gains = _aggregate_gains(pass_gains, self.tries)
        count_aggs = [F.sum(name).alias(name) for name in ("n_tokens", "n_known")]
        score_aggs = [F.sum(name).alias(name) for name in ("base_score", "score")]
        by_row = unigram_scores.unionByName(gains, allowMissingColumns=True).groupBy(
            "row"
        )
        by_doc_id = by_row.agg(
            F.max("doc_id").alias("doc_id"), *count_aggs, *score_aggs
        ).groupBy("doc_id")
        return by_doc_id.agg(
            *count_aggs,
            lit(self.tries.word_ids.n_tokens).cast("bigint").alias("train_tokens"),
            *score_aggs,
        )

    def _encode(self, docs: DataFrame) -> DataFrame:
        with tokenised(docs, lit(False)) as blocks:
            return encode(blocks, self.token_counts, self.tries.shared_ids)


def _plan_passes(shards: Sequence[int]) -> list[Sequence[int]]:
    """Split the shards into one group per pass."""
    n_passes = max(1, min(_MAX_PASSES, len(shards) // _MIN_SHARDS_PER_PASS))
    offsets = (i * len(shards) // n_passes for i in range(n_passes + 1))
    return [shards[start:stop] for start, stop in pairwise(offsets) if start < stop]


def _bigram_ids(id_lists: pa.ListArray) -> dict[str, np.ndarray]:
    """Return each token's id as w and the previous token's id as v."""
    w = id_lists.flatten().to_numpy()
    v = np.roll(w, 1)
    v[list_offsets(id_lists)[:-1]] = START_ID
    return {"w": w, "v": v}


def _argsort_trigrams(records: np.ndarray) -> np.ndarray:
    """Return the indices that sort the records by w, v and u.

    Packing each id and its position into one integer sort key is several times faster than lexsort. Two sorts are
    enough when half of the bits of v also fit in the key for each of the other ids.
    """
    w, v, u = (records[name].astype(np.int64) for name in _TRIGRAM_FIELDS)
    positions = np.arange(len(records))
    position_bits = len(records).bit_length()
    id_bits = max(int(ids.max(initial=0)) for ids in (w, v, u)).bit_length()
    if id_bits + position_bits > 63:
        return np.lexsort([u, v, w])
    low_bits = id_bits // 2
    radix_digits = [u, v, w]
    order = positions
    if 2 * id_bits - low_bits + position_bits <= 63:
        radix_digits = [
            (v & 2**low_bits - 1) << id_bits | u,
            w << id_bits - low_bits | v >> low_bits,
        ]
    for digit in radix_digits:
        keys = digit.take(order) << position_bits | positions
        keys.sort()
        keys &= 2**position_bits - 1
        order = order.take(keys)
    return order


def _ngram_offsets(records: np.ndarray, key_fields: tuple[str, ...]) -> np.ndarray:
    """Return the start offset of each run of records with equal ``key_fields``, plus the final end offset."""
    is_boundary = np.ones(len(records) + 1, dtype=bool)
    is_boundary[1:-1] = np.any(
        [records[name][1:] != records[name][:-1] for name in key_fields], axis=0
    )
    return np.flatnonzero(is_boundary)


def _sum_by_trigram(counts: np.ndarray) -> np.ndarray:
    """Sum the counts by trigram and return the totals in sorted order."""
    counts = counts.take(_argsort_trigrams(counts))
    starts = _ngram_offsets(counts, _TRIGRAM_FIELDS)[:-1]
    totals = counts.take(starts)
    totals["count"] = np.add.reduceat(counts["count"], starts)
    return totals


def _write_all_tries(
    encoded: DataFrame, tries: _TrieContext, scoring: bool
) -> dict[tuple[int, ...], DataFrame]:
    """Write every shard's trie from the ``ids`` of the rows where ``is_counted`` is true.

    With ``scoring``, the same shuffle also carries the lookups for all texts, and their gains are returned per pass.
    Skewed shards are not scored here, because a single task would have to hold all their lookups in memory.
    """
    training_ids = encoded.filter("is_counted").select("ids")
    gains = {}
    skewed_shards = _find_skewed_shards(encoded.select("ids"), tries)
    for shards in _plan_passes(sorted(set(range(tries.n_shards)) - skewed_shards)):
        if scoring:
            gains[tuple(shards)] = stored(
                _compute_context_gains(encoded, tries, shards, building=True)
            )
        else:
            _write_tries(training_ids, tries, shards, are_crowded=False)
    for shards in _plan_passes(sorted(skewed_shards)):
        _write_tries(training_ids, tries, shards, are_crowded=True)
    return gains


def _find_skewed_shards(encoded: DataFrame, tries: _TrieContext) -> set[int]:
    """Return the shards whose token count exceeds the skew threshold."""

    def count_shard_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard_sizes = np.zeros(tries.n_shards, np.int64)
        for block in iter_id_blocks(batches, tries.word_ids.id_type):
            shard_sizes += np.bincount(
                tries.to_be_stored.shards(_bigram_ids(block["ids"])),
                minlength=tries.n_shards,
            )
        yield pa.record_batch(
            {"shard": np.flatnonzero(shard_sizes), "load": shard_sizes[shard_sizes > 0]}
        )

    skew_threshold = _SKEW_FACTOR * tries.settings.tokens_per_shard
    shard_sizes = (
        encoded.mapInArrow(count_shard_tokens, "shard bigint, load bigint")
        .groupBy("shard")
        .agg(F.sum("load").alias("load"))
    )
    return {
        row.shard for row in shard_sizes.filter(col("load") > skew_threshold).collect()
    }


def _write_tries(
    encoded: DataFrame, tries: _TrieContext, shards: Sequence[int], are_crowded: bool
) -> None:
    """Shuffle each block's trigram counts to their shards and write the tries.

    Counts for skewed shards are pre-aggregated by full trigram, so a frequent bigram contributes only one record per
    distinct trigram.
    """
    initial_partitioner = tries.to_be_summed if are_crowded else tries.to_be_stored

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_id_blocks(batches, tries.word_ids.id_type):
            positions, ids = tries.trigrams_in(shards, block["ids"])
            yield initial_partitioner.pack(
                _sum_by_trigram(
                    np.rec.fromarrays(
                        [*ids, np.ones_like(positions)], dtype=tries.counted
                    )
                )
            )

    def pre_aggregate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield tries.to_be_stored.pack(
            _aggregate_shard_counts(tries.to_be_summed, batches)
        )

    def build_trie(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        write_trie(
            _build_smoothed_levels(
                tries, _aggregate_shard_counts(tries.to_be_stored, batches)
            ),
            tries.uri(key[0].as_py()),
        )
        yield pa.record_batch({"shard": pa.array(key)})

    counts = encoded.mapInArrow(count_trigrams, initial_partitioner.schema)
    if are_crowded:
        counts = counts.groupBy("shard").applyInArrow(
            pre_aggregate_counts, tries.to_be_stored.schema
        )
    by_shard = _pad_missing_shards(counts, shards).groupBy("shard")
    by_shard.applyInArrow(build_trie, "shard int").write.save(
        format="noop", mode="append"
    )


def _pad_missing_shards(packed_rows: DataFrame, shards: Sequence[int]) -> DataFrame:
    """Add a placeholder row per shard so that shards without trigrams still get a trie."""
    placeholders = from_records(
        packed_rows.sparkSession, [{"shard": shard} for shard in shards], "shard int"
    )
    return packed_rows.unionByName(placeholders, allowMissingColumns=True)


def _lookups_to_counts(questions: pa.RecordBatch) -> pa.RecordBatch:
    """Filter packed lookup requests on ``is_counted`` and assign each trigram a count of 1."""
    training_requests = questions.drop_columns("row").filter(questions["is_counted"])
    offsets = list_offsets(training_requests["w"])
    return training_requests.append_column(
        "count", pa.ListArray.from_arrays(offsets, np.ones(offsets[-1], np.int8))
    )


def _aggregate_shard_counts(
    partitioner: ShardPartitioner, batches: Iterable[pa.RecordBatch]
) -> np.ndarray:
    """Return one shard's sorted trigram totals, merging incrementally so only distinct trigrams stay in memory."""
    chunks = [np.empty(0, partitioner.record)]
    for _, counts in partitioner.unpack(batches):
        if sum(map(len, chunks[1:])) > _MAX_BUFFERED_COUNTS:
            chunks = [_sum_by_trigram(np.concatenate(chunks))]
        chunks.append(counts)
    return _sum_by_trigram(np.concatenate(chunks))


def _build_smoothed_levels(tries: _TrieContext, totals: np.ndarray) -> list[Level]:
    """Build the w, v and u trie levels for one shard.

    Node (w, v) stores P(w | v) and the back-off weight ``m / (c + m)`` of the context "v w". Node (w, v, u) stores
    P(w | u v) divided by the back-off weight of "u v", which the previous token has already contributed.
    """
    (w, v, u), bigram_offsets = (
        totals[name] for name in _TRIGRAM_FIELDS
    ), _ngram_offsets(totals, _BIGRAM_FIELDS)
    bigram_w = w[bigram_offsets[:-1]]
    bigram_v = v[bigram_offsets[:-1]]
    bigram_probs, backoff = tries.smoothing.of_pairs(
        bigram_v, bigram_w, np.add.reduceat(totals["count"], bigram_offsets[:-1])
    )
    trigram_scores = np.repeat(bigram_probs, np.diff(bigram_offsets))
    trigram_scores += (
        totals["count"] * (v != START_ID) / tries.smoothing.pair_weight(u, v)
    )

    word_offsets = find_run_offsets(bigram_w)
    return [
        Level.of(np.array([0, len(word_offsets) - 1]), bigram_w[word_offsets[:-1]]),
        Level.of(word_offsets, bigram_v, np.log10(bigram_probs), np.log10(backoff)),
        Level.of(bigram_offsets, u, np.log10(trigram_scores, out=trigram_scores)),
    ]


def _compute_unigram_scores(encoded: DataFrame, tries: _TrieContext) -> DataFrame:
    """Compute the token counts and unigram score of each row."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = tries.word_ids
        for block in iter_id_blocks(batches, tries.word_ids.id_type):
            ids = block["ids"].flatten().to_numpy()
            offsets = list_offsets(block["ids"])
            base_score = np.add.reduceat(
                np.log10(word_ids.probabilities(ids)), offsets[:-1]
            )
            yield pa.record_batch(
                {
                    "row": block["row"],
                    "doc_id": block["doc_id"],
                    "n_tokens": np.diff(offsets).astype(np.int64),
                    "n_known": np.add.reduceat(
                        ids != word_ids.unknown_id, offsets[:-1], dtype=np.int64
                    ),
                    "base_score": base_score,
                    "score": base_score,
                }
            )

    schema = "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    return encoded.mapInArrow(score_batches, schema)


def _compute_context_gains(
    encoded: DataFrame,
    tries: _TrieContext,
    shards: Sequence[int],
    building: bool = False,
) -> DataFrame:
    """Compute each row's gain over its unigram score from the contexts in ``shards``.

    Each token sends a lookup request to its shard. The results, consumed by :func:`_aggregate_gains`, are packed like
    the requests because a document receives results from most shards.

    With ``building``, each shard runs in one task, which first writes its trie from the training rows' requests.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_id_blocks(batches, tries.word_ids.id_type):
            positions, ids = tries.trigrams_in(shards, block["ids"])
            n_requests = np.diff(positions.searchsorted(list_offsets(block["ids"])))
            rows, is_counted = (
                np.repeat(block[name], n_requests) for name in ("row", "is_counted")
            )
            requests = np.rec.fromarrays([*ids, rows], dtype=tries.asked)
            for is_training in (True, False):
                packed_batch = tries.to_be_looked_up.pack(
                    requests.compress(is_counted == is_training)
                )
                yield packed_batch.append_column(
                    "is_counted", pa.repeat(is_training, len(packed_batch))
                )

    def build_and_query_trie(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            uri = tries.uri(shard_batches[0]["shard"][0].as_py())
            write_trie(
                _build_smoothed_levels(
                    tries,
                    _aggregate_shard_counts(
                        tries.to_be_stored, map(_lookups_to_counts, shard_batches)
                    ),
                ),
                uri,
            )
            yield from query_tries(shard_batches)

    def query_tries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, chunks in groupby(
            tries.to_be_looked_up.unpack(batches), key=itemgetter(0)
        ):
            levels = open_trie(tries.uri(shard))
            for _, requests in chunks:
                order = _argsort_trigrams(requests)
                gains = np.empty(len(requests))
                for indices in np.array_split(
                    order, len(order) // _LOOKUPS_PER_STEP + 1
                ):
                    trigrams = requests.take(indices)
                    offsets = _ngram_offsets(trigrams, _TRIGRAM_FIELDS)
                    gains[indices] = _compute_trigram_gains(
                        tries.smoothing, levels, trigrams.take(offsets[:-1])
                    ).repeat(np.diff(offsets))
                yield tries.to_documents.pack(
                    _sum_adjacent_gains(requests, np.rint(gains / _GAIN_UNIT))
                )

    def pre_aggregate_gains(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(tries.to_documents.pack, _sum_batch_gains(tries, batches))

    is_counted = col("is_counted").eqNullSafe(True) if building else lit(False)
    texts = encoded.select("row", "ids", is_counted.alias("is_counted"))
    lookup_requests = texts.mapInArrow(
        build_requests, f"{tries.to_be_looked_up.schema}, is_counted boolean"
    )
    if building:
        # The partition id is the shard id modulo the size of the shard range, so each shard gets its own task.
        by_shard = _pad_missing_shards(lookup_requests, shards).repartitionById(
            max(shards) - min(shards) + 1, "shard"
        )
        lookup_results = by_shard.mapInArrow(
            build_and_query_trie, tries.to_documents.schema
        )
    else:
        lookup_results = rebalance_by_shard(lookup_requests).mapInArrow(
            query_tries, tries.to_documents.schema
        )
    return rebalance_by_shard(lookup_results).mapInArrow(
        pre_aggregate_gains, tries.to_documents.schema
    )


def _aggregate_gains(pass_gains: Sequence[DataFrame], tries: _TrieContext) -> DataFrame:
    """Sum the gains from all passes into ``score`` adjustments. A ``row`` may have several partial sums."""

    def gains_to_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for totals in _sum_batch_gains(tries, batches):
            yield pa.record_batch(
                {"row": totals["row"].copy(), "score": totals["gain"] * _GAIN_UNIT}
            )

    return rebalance_by_shard(reduce(DataFrame.union, pass_gains)).mapInArrow(
        gains_to_scores, "row bigint, score double"
    )


def _sum_batch_gains(
    tries: _TrieContext, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Unpack shuffled lookup results in bounded chunks and sum each chunk's gains by row."""
    for _, results in tries.to_documents.unpack(batches):
        results = results.take(results["row"].argsort())
        yield _sum_adjacent_gains(results, results["gain"])


def _sum_adjacent_gains(records: np.ndarray, gains: np.ndarray) -> np.ndarray:
    """Sum the gains of consecutive records with the same ``row``."""
    starts = find_run_offsets(records["row"])[:-1]
    return np.rec.fromarrays(
        [np.add.reduceat(gains, starts), records["row"][starts]],
        dtype=_LOOKUP_RESULT_DTYPE,
    )


def _compute_trigram_gains(
    smoothing: Smoothing, levels: list[Level], trigrams: np.ndarray
) -> np.ndarray:
    """For sorted trigrams, return the log10 score of the longest stored suffix minus the unigram log10 probability."""
    word_level, bigram_level, trigram_level = levels
    (w, v, u), bigram_offsets = (
        trigrams[name] for name in _TRIGRAM_FIELDS
    ), _ngram_offsets(trigrams, _BIGRAM_FIELDS)
    w = w[bigram_offsets[:-1]]
    v = v[bigram_offsets[:-1]]
    n_trigrams = np.diff(bigram_offsets)
    word_offsets = find_run_offsets(w)
    word_nodes = word_level.find(
        np.zeros(len(word_offsets) - 1, np.int64), w[word_offsets[:-1]]
    )

    unigram_log_probs = np.log10(smoothing.unigram(w))
    bigram_nodes = bigram_level.find(np.repeat(word_nodes, np.diff(word_offsets)), v)
    seen = np.flatnonzero(bigram_nodes != NOT_FOUND)
    unseen = np.flatnonzero(bigram_nodes == NOT_FOUND)
    log_probs = np.empty(len(w))
    log_backoff = np.zeros(len(w))
    log_probs[seen], log_backoff[seen] = bigram_level.log_values(bigram_nodes[seen])
    log_probs[unseen] = unigram_log_probs[unseen] + np.log10(
        smoothing.word_backoff(v[unseen])
    )

    log_probs = np.repeat(log_probs, n_trigrams)
    trigram_nodes = trigram_level.find(np.repeat(bigram_nodes, n_trigrams), u)
    seen = np.flatnonzero(trigram_nodes != NOT_FOUND)
    (log_probs[seen],) = trigram_level.log_values(trigram_nodes[seen])
    return log_probs + np.repeat(log_backoff - unigram_log_probs, n_trigrams)
