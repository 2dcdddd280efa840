"""Test the label model on votes of known accuracy and the classifier on held-out texts. All toxic text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from shelfrank.llm.inputs import TOXICITY_FOLDS, is_held_out
from shelfrank.llm.jobs import toxicity_scores
from shelfrank.llm.label_model import LabelModel
from shelfrank.llm.lexicons import count_terms, learn_terms
from shelfrank.llm.toxicity import ToxicityClassifier
from shelfrank.llm.toxicity_voters import LabellingFunctions
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, corpus, prose
from tests.support import assert_tables_equal, table

LABELS_SCHEMA = "doc_id bigint, toxic int"
SYNTHETIC_INSULTS = [
    f"grux{suffix}" for suffix in ("a", "el", "ich", "on", "ot", "ul", "us", "y")
]


def with_insults(seed, insults):
    return f"{prose(seed)} {' '.join(random.Random(seed).sample(insults, 3))}!"


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.3
    vote_rates = [(0.7, 0.02), (0.6, 0.1), (0.5, 0.05), (0.8, 0.03), (0.4, 0.3)]
    votes = [
        rng.random(len(true_labels)) < np.where(true_labels, *rates)
        for rates in vote_rates
    ]
    correlated_votes = votes[-1] ^ (rng.random(len(true_labels)) < 0.02)
    votes = np.column_stack([*votes, correlated_votes]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), np.ones(6, dtype=int)
    )
    assert model.prior == pytest.approx(0.3, abs=0.05)
    assert model.accuracies == pytest.approx(
        [true_labels[column == 1].mean() for column in votes.T], abs=0.06
    )
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[1, 2]) < 0.1
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > 0.93


def test_built_in_labelling_functions_are_accurate_without_labels(medium_dir):
    docs, labels = (
        pq.read_table(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    english_docs = docs.filter(pc.field("lang") == "en").join(labels, "doc_id")
    labelling_functions = LabellingFunctions.with_learnt([])
    votes = labelling_functions.votes(english_docs["text"].combine_chunks())
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), labelling_functions.polarity
    )
    assert (
        np.nanmean(abs(model.posterior(votes) - np.asarray(english_docs["toxic"])))
        < 0.03
    )


def test_count_terms_matches_words_and_stems_case_insensitively():
    texts = pa.array(["“Idiots”, IDIOT! idio trashy trash-can", "ÉTÉ"])
    counts, n_words = count_terms(texts, ["idiot*", "trash", "été"])
    assert (counts.tolist(), n_words.tolist()) == ([[1, 1, 0], [0, 0, 1]], [6, 1])


def test_near_duplicate_texts_add_only_one_lexicon_term(spark):
    near_duplicates = [
        (f"gruxa quiet harbour lantern morning {seed}", True) for seed in range(50)
    ]
    examples_df = table(
        spark,
        "text string, is_positive boolean",
        near_duplicates + [(prose(seed), False) for seed in range(50)],
    )
    assert len(learn_terms(examples_df, 100)) == 1


@pytest.mark.parametrize(
    ("insults", "n_labelled"),
    [(SYNTHETIC_INSULTS, 80), (["idiot", "scum", "Loser", "dumb"], 0)],
)
def test_classifies_unseen_texts(spark, insults, n_labelled):
    texts = [
        with_insults(seed, insults) if seed % 5 == 0 else prose(seed)
        for seed in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(n_labelled)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    classifier = ToxicityClassifier.train(
        corpus(spark, texts + EDGE_CASE_TEXTS), table(spark, LABELS_SCHEMA, labels)
    )

    unseen_df = corpus(
        spark,
        [
            *(with_insults(seed, insults) for seed in range(500, 510)),
            prose(510),
            *EDGE_CASE_TEXTS,
        ],
    )
    rows = collect_by_id(classifier.score(unseen_df))
    assert sorted(doc_id for doc_id, row in rows.items() if row.predicted) == list(
        range(10)
    )
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert sorted(collect_by_id(classifier.drop_toxic(unseen_df))) == list(
        range(10, len(rows))
    )


def test_classifier_trained_on_empty_data_returns_neutral_score(spark):
    classifier = ToxicityClassifier.train(
        corpus(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert tuple(classifier.score(corpus(spark, ["idiot"])).first()) == (
        0,
        "idiot",
        0.5,
        0,
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scores_df = toxicity_scores(spark, medium_dir)
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    n_true_positives = sum(row.predicted & row.toxic for row in held_out_rows)
    assert (
        2 * n_true_positives / sum(row.predicted + row.toxic for row in held_out_rows)
        > 0.8
    )

    flipped_label = when(is_held_out(TOXICITY_FOLDS), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(str(tmp_path / "labels"))
    input_paths = {
        "documents": f"{medium_dir}/documents.parquet",
        "labels": tmp_path / "labels",
    }
    assert_tables_equal(toxicity_scores(spark, input_paths), scores_df)
