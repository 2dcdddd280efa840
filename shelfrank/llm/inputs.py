"""Inputs for the corpus jobs and the pipeline: the documents and labels tables, and the tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shelfrank.sources.tables import TablePaths, table_path

TABLES = ("documents", "labels")
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

# Number of folds per model. One fold is held out of training for evaluation.
LANGUAGE_MODEL_FOLDS = 5
TOXICITY_FOLDS = 3


def read_documents(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Read the ``documents`` table, including ``doc_id``, ``text`` and any additional columns."""
    return spark.read.parquet(table_path(data, "documents"))


def training_labels(spark: SparkSession, data: TablePaths) -> DataFrame:
    """Read ``doc_id`` and ``toxic`` from the ``labels`` table, excluding the held-out fold."""
    return (
        spark.read.parquet(table_path(data, "labels"))
        .filter(~is_held_out(TOXICITY_FOLDS))
        .select("doc_id", "toxic")
    )


def is_held_out(n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is 1. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(1)


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of the tokenizer, or set TOKENIZER_DIR to the folder that holds {filename}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
