"""Column expressions shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    make_valid_utf8,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Spark would otherwise re-evaluate an expression referenced inside a lambda for every array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name.

    The struct goes through ``explode`` so that Spark evaluates it once per row, regardless of how its fields are
    filtered or used.
    """
    temp_col = f"record_{uuid.uuid4().hex}"
    exploded = df.select("*", explode(array(struct_col)).alias(temp_col))
    fields = {
        name: col(temp_col)[name] for name in exploded.schema[temp_col].dataType.names
    }
    return exploded.withColumns(fields).drop(temp_col)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated_docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_docs
    return updated_docs.withColumn("n_chars", length("text").cast("bigint"))
