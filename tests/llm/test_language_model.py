"""Test the compact data structures against NumPy arrays, and the scores against a dict-based reference model."""

import math
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfrank.llm.elias_fano import EliasFano
from shelfrank.llm.jobs import language_model_scores
from shelfrank.llm.language_model import LanguageModel, _argsort_trigrams, _write_tries
from shelfrank.llm.ngram_trie import NOT_FOUND, LOG_STEP, Level, open_trie, write_trie
from shelfrank.llm.parcels import ShardPartitioner
from shelfrank.llm.smoothing import TrigramSettings
from shelfrank.llm.word_ids import WordIds, _written, count_tokens, encode, tokenised
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    ascii_lower,
    prose,
    split_words,
)
from tests.support import (
    assert_tables_equal,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

NUMBERS = st.integers(0, 200) | st.integers(0, 2**50)


class ReferenceModel:
    """Dict-based reference implementation of the language model, without quantisation."""

    def __init__(self, texts, config):
        self.weight = config.prior_weight
        self.tokens = Counter(token for text in texts for token in tokenize(text))
        self.n_tokens = self.tokens.total()
        self.total = self.n_tokens + 0.5 * (len(self.tokens) + 1)
        self.ids = Counter({None: len(texts)})
        self.mass = Counter()
        for token, count in self.tokens.items():
            self.ids[token] += count
            self.mass[token] += count + 0.5
        self.trigrams = Counter(
            trigram for text in texts for trigram in self.trigrams_of(text)
        )
        self.bigrams = Counter((v, w) for _, v, w in self.trigrams.elements())

    def trigrams_of(self, text):
        ids = [None, None, *tokenize(text)]
        return zip(ids, ids[1:], ids[2:])

    def unigram(self, w):
        return (self.mass[w] or 0.5) / self.total

    def probability(self, u, v, w):
        weight = self.weight(self.ids[v])
        bigram = (self.bigrams[v, w] + weight * self.unigram(w)) / (
            self.ids[v] + weight
        )
        weight = self.weight(self.ids[u] * self.ids[v] / self.n_tokens)
        return (
            bigram
            if v is None
            else (self.trigrams[u, v, w] + weight * bigram)
            / (self.bigrams[u, v] + weight)
        )

    def assert_scores(self, row, text):
        tokens = tokenize(text)
        base = sum(
            math.log10((self.tokens[token] + 0.5) / self.total) for token in tokens
        )
        gain = sum(
            math.log10(self.probability(u, v, w) / self.unigram(w))
            for u, v, w in self.trigrams_of(text)
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in self.tokens for token in tokens),
        )
        assert (row.train_tokens, row.base_score) == (
            self.tokens.total(),
            pytest.approx(base),
        )
        assert row.score == pytest.approx(base + gain, abs=LOG_STEP * len(tokens))


def tokenize(text):
    return [*split_words(ascii_lower(text)), ""]


TRAINING_TEXTS = [*EDGE_CASE_TEXTS, "x" * 100, prose(0), *map(prose, range(40))]
SCORING_TEXTS = [
    *EDGE_CASE_TEXTS,
    "x" * 100 + " never seen before",
    prose(0),
    prose(98),
    prose(99, 20_000),
]


@settings(deadline=None, derandomize=True)
@given(values=st.lists(NUMBERS, min_size=1, max_size=300), wanted=st.lists(NUMBERS))
def test_elias_fano_matches_sorted_array(values, wanted):
    values, wanted = np.sort(values), np.array(wanted + values)
    encoded = EliasFano.of(values)
    indices, is_equal = encoded.successor(wanted)
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    assert indices.tolist() == values.searchsorted(wanted).tolist()
    assert is_equal.tolist() == np.isin(wanted, values).tolist()


def test_elias_fano_searches_individually_only_for_sparse_queries(monkeypatch):
    values = np.cumsum(np.random.default_rng(0).choice([0, 1, 2, 5000], 50_000))
    encoded = EliasFano.of(values)
    dense_queries = np.concatenate([values[20_000:], values[20_000:] + 1, [2**40]])
    search_sizes = []
    original_search = EliasFano._searched
    monkeypatch.setattr(
        EliasFano,
        "_searched",
        lambda *args: search_sizes.append(len(args[1])) or original_search(*args),
    )
    for queries in (dense_queries, dense_queries[::1000]):
        indices, is_equal = encoded.successor(queries)
        assert indices.tolist() == values.searchsorted(queries).tolist()
        assert is_equal.tolist() == np.isin(queries, values).tolist()
        assert encoded.at(indices[is_equal]).tolist() == queries[is_equal].tolist()
    assert search_sizes == [len(dense_queries[::1000])]


@pytest.mark.parametrize("id_bits", [1, 22, 35, 36, 53, 54])
def test_trigrams_sort_correctly_for_any_id_bit_width(id_bits):
    rng = np.random.default_rng(id_bits)
    w, v, u = rng.choice(
        [0, 1, 2**id_bits - 1, *rng.integers(0, 2**id_bits, 5)], (3, 1000)
    )
    assert (
        _argsort_trigrams(np.rec.fromarrays([w, v, u], names="w,v,u")).tolist()
        == np.lexsort([u, v, w]).tolist()
    )


def test_elias_fano_overhead_is_two_bits_per_value():
    encoded = EliasFano.of(
        np.cumsum(np.random.default_rng(0).integers(0, 2**11, 100_000))
    )
    assert 8 * (encoded.lows.nbytes + encoded.highs.nbytes) < 12.1 * 100_000


def test_saved_level_finds_children_only_under_their_parent(tmp_path):
    level = Level.of(np.array([0, 2, 3, 5]), np.array([0, 7, 0, 1, 7]), -np.arange(5.0))
    write_trie([level], str(tmp_path / "trie"))
    (loaded_level,) = open_trie(str(tmp_path / "trie"))
    nodes = loaded_level.find(
        np.array([0, 0, 0, 1, 1, NOT_FOUND, 2, 2]), np.array([0, 7, 8, 0, 2, 0, 0, 7])
    )
    assert nodes.tolist() == [0, 1, NOT_FOUND, 2, NOT_FOUND, NOT_FOUND, NOT_FOUND, 4]
    assert loaded_level.log_values(np.array([4, 1])).tolist() == [[-4.0, -1.0]]


def test_reference_probabilities_sum_to_one():
    reference = ReferenceModel(TRAINING_TEXTS, TrigramSettings(prior_scale=1.0))
    for context in [
        (None, None),
        (None, "the"),
        ("of", "the"),
        ("a", "a"),
        ("unseen", "the"),
        ("the", "unseen"),
    ]:
        assert sum(
            reference.probability(*context, w) for w in [*reference.tokens, "unseen"]
        ) == pytest.approx(1)


def test_packed_records_round_trip_through_spark_as_typed_arrays(spark):
    partitioner = ShardPartitioner(
        np.dtype([("w", "<i4"), ("count", "<i8")]), ("w",), 3
    )
    records = np.array([(w, 2**40 + w) for w in range(20)], partitioner.record)
    packed_df = spark.createDataFrame(pa.table(partitioner.pack(records)))
    assert (
        collect_sorted_rows(packed_df.selectExpr("inline(arrays_zip(w, count))"))
        == records.tolist()
    )
    assert ", ".join(map(" ".join, packed_df.dtypes)) == partitioner.schema
    unpacked = {
        shard: part.tolist()
        for shard, part in partitioner.unpack(packed_df.toArrow().to_batches())
    }
    assert unpacked == {
        shard: records[partitioner.shards(records) == shard].tolist()
        for shard in range(3)
    }


@pytest.mark.parametrize("shards_per_pass", [1024, 2])
def test_saved_sharded_model_matches_reference_scores(
    spark, tmp_path, monkeypatch, shards_per_pass
):
    monkeypatch.setattr(
        "shelfrank.llm.language_model._MIN_SHARDS_PER_PASS", shards_per_pass
    )
    config = TrigramSettings(prior_scale=1.0, tokens_per_shard=700)
    model_dir = str(tmp_path / "saved model")
    LanguageModel.fit(corpus(spark, TRAINING_TEXTS), config, model_dir)
    rows = collect_by_id(
        LanguageModel.load(spark, model_dir).score(corpus(spark, SCORING_TEXTS))
    )
    reference = ReferenceModel(TRAINING_TEXTS, config)
    for doc_id, text in enumerate(SCORING_TEXTS):
        reference.assert_scores(rows[doc_id], text)


@pytest.mark.parametrize("listed_words", [0, 50])
def test_unlisted_words_have_no_id_collisions(spark, listed_words):
    # Use enough rare words that hashing them into a million IDs would cause collisions.
    training_texts = [
        *TRAINING_TEXTS,
        " ".join(f"of seen{n} the" for n in range(20_000)),
    ]
    scoring_texts = [
        *SCORING_TEXTS,
        *SCORING_TEXTS[-3:],
        *(f"of {kind}{n} the" for kind in ("seen", "unseen") for n in range(300)),
    ]
    config = TrigramSettings(prior_scale=1.0, listed_words=listed_words)
    model = LanguageModel.fit(corpus(spark, training_texts), config)
    rows = collect_by_id(model.score(corpus(spark, scoring_texts)))
    reference = ReferenceModel(training_texts, config)
    for doc_id, text in enumerate(scoring_texts):
        reference.assert_scores(rows[doc_id], text)
    assert sorted(row.id for row in model.token_counts.collect()) == list(
        range(1, len(reference.tokens) + 1)
    )


def test_corpus_with_held_out_documents_is_encoded_once(spark, monkeypatch):
    monkeypatch.setattr(
        "shelfrank.llm.language_model.encode", encode_spy := Mock(wraps=encode)
    )
    texts = [prose(seed) for seed in range(5)] + ["words found nowhere else"]
    config = TrigramSettings(listed_words=5)
    docs = table(spark, DOCUMENTS_SCHEMA, enumerate(texts))
    rows = (
        LanguageModel.fit(docs, config, held_out=col("doc_id") >= 4)
        .score(docs)
        .collect()
    )
    assert (len(rows), encode_spy.call_count) == (6, 1)
    for row in rows:
        ReferenceModel(texts[:4], config).assert_scores(row, texts[row.doc_id])


def test_fitting_and_scoring_read_each_text_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    texts = corpus(spark, TRAINING_TEXTS)
    docs = texts.mapInArrow(count_rows, texts.schema)
    rows = (
        LanguageModel.fit(docs, held_out=col("doc_id") % 5 == 1).score(docs).collect()
    )
    assert rows_read.value == len(rows) == len(TRAINING_TEXTS)


def test_small_blocks_give_exact_token_counts_and_are_cleaned_up(spark):
    with tokenised(
        corpus(spark, TRAINING_TEXTS).repartition(11), col("doc_id") < 30
    ) as blocks:
        files = [Path(name.removeprefix("file://")) for name in blocks.inputFiles()]
        assert (
            dict(count_tokens(blocks).collect())
            == ReferenceModel(TRAINING_TEXTS[:30], TrigramSettings()).tokens
        )
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_only_skewed_shard_counts_are_shuffled_twice(spark, monkeypatch):
    monkeypatch.setattr(
        "shelfrank.llm.language_model._write_tries",
        write_spy := Mock(wraps=_write_tries),
    )
    texts = [
        *TRAINING_TEXTS,
        *(
            " ".join(f"word{n + shift} of the" for n in range(600))
            for shift in range(4)
        ),
    ]
    config = TrigramSettings(prior_scale=1.0, tokens_per_shard=1000)
    docs = corpus(spark, texts)
    model = LanguageModel.fit(docs, config)
    passes = [
        (len(call.args[2]), call.kwargs["are_crowded"])
        for call in write_spy.call_args_list
    ]
    assert passes == [(model.tries.n_shards - 1, False), (1, True)]
    rows = collect_by_id(model.score(docs))
    reference = ReferenceModel(texts, config)
    for doc_id, text in enumerate(texts):
        reference.assert_scores(rows[doc_id], text)


def test_texts_are_encoded_without_shuffle(spark, monkeypatch):
    plans = {}

    def capture_plan(df, *args):
        plans[tuple(df.columns)] = get_physical_plan(df)
        return _written(df, *args)

    monkeypatch.setattr("shelfrank.llm.word_ids._written", capture_plan)
    LanguageModel.fit(corpus(spark, TRAINING_TEXTS), TrigramSettings(listed_words=50))
    assert "Exchange" not in plans["row", "doc_id", "ids"]


@pytest.mark.parametrize("n_repeats, n_crowded", [(0, 0), (5000, 1)])
def test_non_skewed_tries_are_built_and_queried_in_one_shuffle(
    spark, tmp_path, monkeypatch, n_repeats, n_crowded
):
    rows = [
        *enumerate(TRAINING_TEXTS),
        (None, prose(70)),
        (None, None),
        (20, prose(71)),
        (101, "again " * n_repeats),
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    held_out = col("doc_id") % 5 == 1
    config = TrigramSettings(listed_words=50, tokens_per_shard=1000)
    baseline_model = LanguageModel.fit(
        docs.filter(~held_out), config, str(tmp_path / "apart")
    )
    monkeypatch.setattr(
        "shelfrank.llm.language_model._write_tries",
        write_spy := Mock(wraps=_write_tries),
    )
    fused_model = LanguageModel.fit(docs, config, str(tmp_path / "joint"), held_out)
    assert sum(len(call.args[2]) for call in write_spy.call_args_list) == n_crowded
    assert_tables_equal(fused_model.score(docs), baseline_model.score(docs))
    for shard in range(baseline_model.tries.n_shards):
        files = [
            Path(model.tries.uri(shard).removeprefix("file:"))
            for model in (baseline_model, fused_model)
        ]
        assert files[0].read_bytes() == files[1].read_bytes()


@pytest.mark.parametrize("texts", [[], ["a b"], ["b a", "a b c d e f g h"]])
def test_tries_are_written_for_shards_without_counts_or_queries(spark, texts):
    docs = corpus(spark, texts)
    config = TrigramSettings(tokens_per_shard=2)
    fused_model = LanguageModel.fit(docs, config, held_out=col("doc_id") == 0)
    baseline_model = LanguageModel.fit(corpus(spark, texts[1:]), config)
    unseen_docs = corpus(spark, ["h g f e d c b a c e g"])
    for scoring_docs in (docs, unseen_docs):
        assert_tables_equal(
            fused_model.score(scoring_docs), baseline_model.score(scoring_docs)
        )


def test_ids_may_exceed_32_bits():
    word_ids = WordIds(
        pa.array([""]), np.array([0, 1, 2, 2**33]), np.array([7, 7, 1, 0])
    )
    assert word_ids.listed_ids(pa.array(["", "other"])).tolist() == [1, 2**33]
    assert word_ids.counts(np.array([1, 2**33 - 1, 2**33])).tolist() == [7, 1, 0]


def test_scores_are_summed_for_duplicate_doc_ids(spark):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(0, prose(1)), (None, prose(1)), (2, prose(1)), (2, prose(1))],
    )
    rows = collect_by_id(LanguageModel.fit(docs).score(docs))
    assert (rows[None].score, rows[2].score) == pytest.approx(
        (rows[0].score, 2 * rows[0].score)
    )


def test_model_trained_on_empty_corpus_scores_zero(spark):
    (row,) = (
        LanguageModel.fit(corpus(spark, []))
        .score(corpus(spark, ["any text"]))
        .collect()
    )
    assert tuple(row) == (0, 3, 0, 0, pytest.approx(0), pytest.approx(0))


def test_trigram_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    rows = language_model_scores(spark, medium_dir).filter("held_out").collect()
    assert sum(row.base_score < row.score < 0 for row in rows) > 0.9 * len(rows) > 100
