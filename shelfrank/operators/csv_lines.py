"""Strict, line-by-line parsing of the CSV export.

Spark's CSV reader is too permissive here: it accepts ``NaN``, ``+1``, ``1e3`` and non-ASCII digits as numbers.
Each line is therefore validated against the schema with a regex before it is split and cast.

A field may be padded with spaces and enclosed in one pair of double quotes. It is either empty (null) or
ASCII digits with an optional minus sign; a ``double`` may also have a decimal point followed by digits.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    regexp_replace,
    split,
    when,
)

from shelfrank.functions.reporting import total
from shelfrank.schemas import INTERACTION_TYPES

GOOD = "good"
SKIPPED = "skipped"
REJECTED = "rejected"

# A number with at most this many digits never overflows the type.
_SAFE_DIGITS = {"int": 9, "bigint": 18, "double": 308}
_LINE_END = r"\r?\z"
_BLANK_OR_HEADER = rf'^ *+(?:{_LINE_END}|(?:user_id|"user_id") *+(?:,|{_LINE_END}))'


def line_status() -> Column:
    """Classify ``line`` as good, skipped (blank or header) or rejected."""
    return (
        when(_is_valid_line(), GOOD)
        .when(col("line").rlike(_BLANK_OR_HEADER), SKIPPED)
        .otherwise(REJECTED)
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Validate each line once, adding its ``status`` and, if valid, its typed columns. Supports streaming input.

    Only rejected lines keep their raw text, so the result is about the same size as the parsed table.
    """
    status = col("status")
    # explode() stops the optimiser from inlining the regex match into every use of the status.
    classified = lines.select("*", explode(array(line_status())).alias("status"))
    with_fields = classified.withColumn("fields", when(status == GOOD, _fields()))
    typed_cols = {
        name: col("fields")[i].try_cast(dtype)
        for i, (name, dtype) in enumerate(INTERACTION_TYPES.items())
    }
    return with_fields.withColumns(
        {**typed_cols, "line": when(status == REJECTED, col("line"))}
    ).drop("fields")


def select_valid_rows(classified_lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one typed interaction per valid line, with ``passthrough_cols`` first."""
    return classified_lines.filter(col("status") == GOOD).select(
        *passthrough_cols, *INTERACTION_TYPES
    )


def select_rejected_lines(classified_lines: DataFrame) -> DataFrame:
    """Return the malformed lines without the columns added by :func:`classify_lines`."""
    return classified_lines.filter(col("status") == REJECTED).drop(
        "status", *INTERACTION_TYPES
    )


def build_file_report(lines: DataFrame) -> DataFrame:
    """Count each file's good, skipped and rejected lines, and report the id of its first rejected line."""
    status = col("status")
    per_status = lines.groupBy("file_name", line_status().alias("status")).agg(
        count("*").alias("n"), F.min("line_id").alias("first_line_id")
    )
    return per_status.groupBy("file_name").agg(
        F.sum("n").alias("n_lines"),
        *(
            total(when(status == name, col("n"))).alias(f"n_{name}")
            for name in (GOOD, SKIPPED, REJECTED)
        ),
        F.min(when(status == REJECTED, col("first_line_id"))).alias(
            "first_rejected_line_id"
        ),
    )


def _is_valid_line() -> Column:
    """Validate ``line``. Most need one regex match; only unusually long numbers are cast to check for overflow."""
    line, fields = col("line"), _fields()
    all_fit = reduce(
        and_,
        (
            _fits_type(fields[i], dtype)
            for i, dtype in enumerate(INTERACTION_TYPES.values())
        ),
    )
    return (
        when(line.rlike(_build_line_pattern(any_length=False)), True)
        .when(line.rlike(_build_line_pattern(any_length=True)), all_fit)
        .otherwise(False)
    )


def _build_line_pattern(any_length: bool) -> str:
    """Build the regex for a valid line. Possessive quantifiers keep matching linear in the line length."""
    field_patterns = []
    for dtype in INTERACTION_TYPES.values():
        digits = "[0-9]++" if any_length else f"[0-9]{{1,{_SAFE_DIGITS[dtype]}}}+"
        number = f"-?{digits}" + (r"(?:\.[0-9]++)?+" if dtype == "double" else "")
        field_patterns.append(f' *+(?:{number}|"(?:{number})?+")?+ *+')
    return "^" + ",".join(field_patterns) + _LINE_END


def _fields() -> Column:
    """Split a line that matches the pattern into fields, stripping spaces, quotes and carriage returns."""
    return split(regexp_replace("line", '[ "\r]', ""), ",")


def _fits_type(field: Column, dtype: str) -> Column:
    value = field.try_cast(dtype)
    return (field == "") | (
        F.abs(value) < float("inf") if dtype == "double" else value.isNotNull()
    )
