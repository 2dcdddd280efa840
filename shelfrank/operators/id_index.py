"""Map 64-bit ids to contiguous 32-bit indices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    when,
)

from shelfrank.operators.reshape import unpivot_by_kind
from shelfrank.runtime import checkpointed

INT_MAX = 2**31 - 1


def build_compact_id_index(interactions: DataFrame) -> DataFrame:
    """Assign zero-based indices to the distinct users, and separately to the books, in id order.

    The ids are sorted globally, numbered within each partition, and offset by the row counts of the
    preceding partitions. Each task processes only its own range of ids.
    """
    ids = (
        unpivot_by_kind(interactions)
        .filter(col("id").isNotNull())
        .distinct()
        .orderBy("kind", "id")
    )
    numbered_ids = checkpointed(
        ids.withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_stats = numbered_ids.groupBy("kind", "part").agg(
        count("*").alias("n"), F.min("serial").alias("first")
    )
    n_preceding = F.sum("n").over(Window.partitionBy("kind").orderBy("part")) - col("n")
    offsets = partition_stats.select(
        "kind", "part", (n_preceding - col("first")).alias("shift")
    )

    index = col("serial") + col("shift")
    overflow_error = raise_error(
        lit("There are more distinct ids than 32 bits can number.")
    )
    compact_id = when(index <= INT_MAX, index.cast("int")).otherwise(overflow_error)
    # Safe to broadcast: the offsets have at most two rows per partition.
    return numbered_ids.join(broadcast(offsets), ["kind", "part"]).select(
        "kind", "id", compact_id.alias("compact_id")
    )
