"""Convert raw documents to packed training sequences: ``spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT_PATH``.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except the
last preserves the input schema. See each stage's operator for how it handles nulls, duplicates and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm.inputs import (
    TOKENIZER_FILE,
    read_documents,
    get_tokenizer_path,
    training_labels,
)
from shelfrank.llm.line_quality import keep_clean_documents
from shelfrank.llm.packing import pack_documents
from shelfrank.llm.secret_scan import redact_secrets
from shelfrank.llm.simhash import drop_near_duplicates
from shelfrank.llm.toxicity import ToxicityClassifier
from shelfrank.runtime import start_session, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on ``docs`` and drop flagged documents. Null and empty texts are retained."""
    return ToxicityClassifier.train(docs, training_labels(spark, sf_dir)).drop_toxic(
        docs
    )


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that are null, short, repetitive or mostly non-prose."""
    return keep_clean_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per duplicate group."""
    return drop_near_duplicates(docs)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact passwords, keys and tokens without dropping any rows."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document and pack its segments, with their ids, into 2,048-token sequences."""
    return pack_documents(docs, get_tokenizer_path(TOKENIZER_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", clean_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", redact_credentials),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, de-duplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new path for the packed pieces")
    arguments = parser.parse_args()
    with start_session("shelfrank corpus pipeline") as session:
        run_pipeline(session, arguments.data).write.parquet(arguments.output)
