"""Clean and deduplicate raw interactions into one row per user-book pair.

Every operator here groups by the pair using map-side aggregation, so neither a very active account nor a
heavily duplicated row causes task skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from shelfrank.functions.feedback import (
    PAIR_KEYS,
    has_ids,
    is_rated,
    is_read,
    is_relevant,
)
from shelfrank.functions.reporting import total
from shelfrank.operators.spreading import repartition_by_pair


def distinct_pairs(interactions: DataFrame) -> DataFrame:
    """Return the distinct user-book pairs, regardless of flags or rating."""
    return interactions.filter(has_ids()).select(*PAIR_KEYS).distinct()


def distinct_users(interactions: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids."""
    return interactions.select("user_id").filter(col("user_id").isNotNull()).distinct()


def distinct_read_pairs(interactions: DataFrame) -> DataFrame:
    """Return the distinct pairs with at least one row marked as read."""
    return distinct_pairs(interactions.filter(is_read()))


def relevant_pairs(heldout: DataFrame) -> DataFrame:
    """Return the ground truth: pairs with at least one row that is both read and rated as liked."""
    return distinct_pairs(heldout.filter(is_relevant()))


def rated_rows(interactions: DataFrame) -> DataFrame:
    """Filter to rows with both ids and a valid star rating."""
    return interactions.filter(has_ids() & is_rated())


def max_ratings(interactions: DataFrame) -> DataFrame:
    """Return the highest valid ``rating`` per pair, preserving the input precision."""
    return (
        rated_rows(interactions)
        .groupBy(*PAIR_KEYS)
        .agg(F.max("rating").alias("rating"))
    )


def clean_ratings(interactions: DataFrame) -> DataFrame:
    """Return each pair's highest valid rating as a 32-bit float, with the maximum read flag of its rated rows."""
    rated = rated_rows(with_float_rating(interactions))
    return rated.groupBy(*PAIR_KEYS).agg(
        F.max("is_read").alias("is_read"), F.max("rating").alias("rating")
    )


def with_float_rating(df: DataFrame) -> DataFrame:
    """Cast ``rating`` to the 32-bit float that the models use."""
    return df.withColumn("rating", col("rating").cast("float"))


def cleaning_funnel(interactions: DataFrame) -> DataFrame:
    """Count the rows and read rows per cleaning outcome: kept, or dropped for a given reason."""
    drop_reason = (
        when(~has_ids(), "null_id")
        .when(col("rating").isNull() | (col("rating") == 0), "unrated")
        .when(~is_rated(), "invalid_rating")
    )
    count_exprs = count("*").alias("n"), count_if(is_read()).alias("reads")
    per_reason = interactions.groupBy(drop_reason.alias("fault")).agg(*count_exprs)
    per_rating = (
        repartition_by_pair(rated_rows(interactions))
        .groupBy(*PAIR_KEYS, "rating")
        .agg(*count_exprs)
    )
    per_pair = per_rating.groupBy(*PAIR_KEYS).agg(
        F.sum("n").alias("n"),
        F.sum("reads").alias("reads"),
        max_by("n", "rating").alias("top_n"),
        max_by("reads", "rating").alias("top_reads"),
    )

    n, reads, top_n, top_reads = map(col, ("n", "reads", "top_n", "top_reads"))
    n_kept = (top_n > 0).cast("long")
    n_kept_reads = (top_reads > 0).cast("long")
    outcomes = {
        **{
            name: (when(col("fault") == name, n), when(col("fault") == name, reads))
            for name in ("null_id", "unrated", "invalid_rating")
        },
        "kept": (n_kept, n_kept_reads),
        "repeat_same": (top_n - n_kept, top_reads - n_kept_reads),
        "repeat_lower": (n - top_n, reads - top_reads),
    }
    report = [
        struct(
            lit(name).alias("outcome"),
            total(n_rows).alias("n_rows"),
            total(n_reads).alias("n_read_rows"),
        )
        for name, (n_rows, n_reads) in outcomes.items()
    ]
    counts = per_pair.unionByName(per_reason, allowMissingColumns=True)
    return counts.agg(array(*report).alias("report")).select(inline("report"))
