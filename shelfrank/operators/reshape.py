"""Reshaping helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

KINDS = ("user", "book")
OPPOSITE_KIND = {"user": "book", "book": "user"}


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def count_tables(*tables: DataFrame) -> list[int]:
    """Count the rows of each table in a single job."""
    tagged = union_all(df.selectExpr(f"{i} AS at") for i, df in enumerate(tables))
    (counts,) = tagged.selectExpr(
        *(f"count_if(at = {i})" for i in range(len(tables)))
    ).collect()
    return list(counts)


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the tables, prepending a ``label_col`` column with each row's source table name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def unpivot_by_kind(pairs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot each row into a user row and a book row, so that both can be aggregated in one pass."""
    return pairs.selectExpr(
        "stack(2, 'user', user_id, 'book', book_id) AS (kind, id)", *passthrough_cols
    )


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Filter to user or book rows, dropping ``kind`` and renaming ``id`` to ``user_id`` or ``book_id``."""
    return (
        df.filter(col("kind") == kind)
        .drop("kind")
        .withColumnRenamed("id", f"{kind}_id")
    )


def with_placeholders(
    df: DataFrame, column: str, values: Iterable[str | int]
) -> DataFrame:
    """Add an otherwise null row per value, so that every value appears when grouping by ``column``."""
    placeholders = df.sparkSession.range(1, numPartitions=1)
    placeholders = placeholders.select(explode(lit(list(values))).alias(column))
    return df.unionByName(placeholders, allowMissingColumns=True)
