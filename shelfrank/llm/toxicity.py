"""Toxicity scoring with weak supervision.

1. Extend the built-in labelling functions with lexicons in the corpus's languages, learnt from any labelled documents.
2. Apply the labelling functions to every document and fit a label model to the vote pattern counts.
3. Use its posteriors as soft labels for a corpus sample that is much larger than the hand-labelled set.
4. Relearn the terms from the soft labels and train a logistic regression on the resulting features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, struct, when

from shelfrank.functions.draws import seeded_hash
from shelfrank.llm.blocks import map_text_column
from shelfrank.llm.columns import with_fields
from shelfrank.llm.label_model import LabelModel, sigmoid
from shelfrank.llm.lexicons import learn_terms
from shelfrank.llm.toxicity_voters import LabellingFunctions
from shelfrank.runtime import stored

_NEWTON_STEPS = 25


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters and the classification threshold.

    Attributes:
        sample_size: maximum size of each of the two samples (labelled and corpus-wide) used to train the lexicons
            and classifier. The label model uses the votes on all documents.
        max_terms: maximum number of terms to learn.
        label_weight: weight of a labelled document relative to one with an inferred label.
        ridge: the classifier's L2 penalty.
        threshold: minimum score for a document to be classified as toxic.
        seed: random seed for sampling.
    """

    sample_size: int = 20_000
    max_terms: int = 200
    label_weight: float = 10.0
    ridge: float = 1.0
    threshold: float = 0.7
    seed: int = 42


@dataclass(frozen=True)
class ToxicityClassifier:
    """A linear classifier over the features of ``voters``, with the label model that produced its soft labels."""

    voters: LabellingFunctions
    weights: np.ndarray
    threshold: float
    label_model: LabelModel

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityClassifier:
        """Train on a corpus and ``labels`` (``doc_id``, ``toxic``) for a possibly empty subset of its documents.

        Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. Rows with a null id contribute
        votes but are not sampled. If the corpus is empty, the classifier scores every text 0.5.
        """
        examples = _sample_examples(docs, labels, settings)
        labelled = examples.filter(col("label").isNotNull())
        initial_fns = LabellingFunctions.with_learnt(
            _learn_lexicon(labelled, col("label") == 1, settings)
        )
        label_model = _fit_label_model(
            docs, labelled, initial_fns, settings.label_weight
        )

        posterior = map_text_column(
            lambda texts: pa.array(label_model.posterior(initial_fns.votes(texts))),
            "double",
        )
        weight = (
            when(col("label").isNotNull(), settings.label_weight)
            .otherwise(1.0)
            .alias("weight")
        )
        training_set = stored(
            examples.select(
                "text", weight, coalesce("label", posterior).alias("target")
            )
        )
        final_fns = LabellingFunctions.with_learnt(
            _learn_lexicon(training_set, col("target") >= 0.5, settings)
        )
        weights = fit_logistic(
            *_aggregate_features(training_set, final_fns), settings.ridge
        )
        return cls(final_fns, weights, settings.threshold, label_model)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at or above the threshold).

        Scores depend only on the text, so identical texts score the same. An empty text scores like any text with no
        abuse signals.
        """
        scored = with_fields(docs, struct(self._scores().alias("score")))
        return scored.withColumn(
            "predicted", (col("score") >= self.threshold).cast("int")
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        return docs.filter(self._scores() < self.threshold)

    def _scores(self) -> Column:
        def score_block(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    (_with_intercept(self.voters.features(texts)) * self.weights).sum(
                        axis=1
                    )
                )
            )

        return map_text_column(score_block, "double")


def fit_logistic(
    features: np.ndarray, n_rows: np.ndarray, n_positive: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit an L2-penalised logistic regression to grouped rows with soft labels. Return the weights, intercept last."""
    design = _with_intercept(features)
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(design @ weights)
        gradient = design.T @ (n_rows * predicted - n_positive) + ridge * weights
        hessian = (
            design.T * (n_rows * predicted * (1 - predicted))
        ) @ design + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    return weights


def _with_intercept(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample up to ``2 * sample_size`` documents, deduplicated by id, with a nullable ``label`` column."""

    def sample(ids: DataFrame) -> DataFrame:
        sort_key = seeded_hash(settings.seed, "toxicity examples", "doc_id")
        return ids.dropna(subset="doc_id").orderBy(sort_key).limit(settings.sample_size)

    valid_labels = labels.filter(col("toxic").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("double").alias("label")
    )
    sampled = sample(doc_labels).unionByName(
        sample(docs.select("doc_id")), allowMissingColumns=True
    )
    deduplicated = broadcast(
        sampled.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    texts = docs.select("doc_id", "text").join(deduplicated, "doc_id")
    return stored(texts.groupBy("doc_id", "label").agg(F.max("text").alias("text")))


def _learn_lexicon(
    examples: DataFrame, is_positive: Column, settings: ToxicitySettings
) -> list[str]:
    return learn_terms(
        examples.select("text", is_positive.alias("is_positive")), settings.max_terms
    )


def _fit_label_model(
    docs: DataFrame,
    labelled: DataFrame,
    label_fns: LabellingFunctions,
    label_weight: float,
) -> LabelModel:
    """Fit the label model to vote pattern counts.

    Only the counts are collected to the driver. The number of labelling functions bounds the number of patterns.
    """
    bits = np.arange(len(label_fns.names))
    pattern = map_text_column(
        lambda texts: pa.array(label_fns.votes(texts) @ 2**bits), "bigint"
    )
    examples = docs.select("text").unionByName(
        labelled.select("text", "label"), allowMissingColumns=True
    )
    pattern_counts = (
        examples.select(pattern.alias("pattern"), "label")
        .groupBy("pattern", "label")
        .count()
        .toArrow()
    )
    patterns, labels, counts = map(
        np.asarray,
        pattern_counts.sort_by([("pattern", "ascending"), ("label", "ascending")]),
    )
    weights = np.where(np.isnan(labels), counts, label_weight * counts)
    return LabelModel.fit(
        patterns[:, None] >> bits & 1, weights, labels, label_fns.polarity
    )


def _aggregate_features(
    examples: DataFrame, label_fns: LabellingFunctions
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct feature vectors, with the total weight and weighted target sum for each."""
    serialised = map_text_column(
        lambda texts: pa.array([row.tobytes() for row in label_fns.features(texts)]),
        "binary",
    )
    grouped = examples.withColumn("features", serialised).groupBy("features")
    totals = grouped.agg(F.sum("weight"), F.sum(col("weight") * col("target")))
    features, n_rows, n_positive = totals.toArrow().sort_by("features")
    template = label_fns.features(pa.array([""]))
    matrix = np.frombuffer(b"".join(features.to_pylist()), template.dtype).reshape(
        -1, template.shape[1]
    )
    return matrix, n_rows.to_numpy(), n_positive.to_numpy()
