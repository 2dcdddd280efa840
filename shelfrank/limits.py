"""Size thresholds at which operators switch execution strategy. They affect work distribution, never results."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.shelfrank."

# Cap for stages that compute their own task count. Beyond it, each task processes multiple blocks.
MAX_TASKS = 100_000


@dataclass(frozen=True)
class Limits:
    """Execution limits, each of which can be overridden by the session config ``spark.shelfrank.<name>``.

    Attributes:
        broadcast_bytes: maximum size of a broadcast table; larger tables are shuffled.
        rows_per_slice: rows per task for a single user or book; skewed keys above this are split into slices.
        concurrent_actions: number of independent steps, such as search trials, that run concurrently.
        upserts_per_snapshot: number of upserts a stored table's bucket accumulates before it is compacted.
        table_buckets: number of hash buckets in a new stored table. One per few gigabytes keeps lookups cheap.
        rows_per_task: rows per task in a large aggregation or sort; the task count scales with the row count.
    """

    broadcast_bytes: int = 64 * 2**20
    rows_per_slice: int = 100_000
    concurrent_actions: int = 5
    upserts_per_snapshot: int = 100
    table_buckets: int = 16
    rows_per_task: int = 1_000_000

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Read the limits from the session config, falling back to the defaults."""
        return cls(
            *(
                int(spark.conf.get(SETTING_PREFIX + f.name, str(f.default)))
                for f in fields(cls)
            )
        )

    def can_broadcast(self, n_rows: int, row_bytes: int) -> bool:
        """Return whether the estimated table size is within the broadcast threshold."""
        return n_rows * row_bytes <= self.broadcast_bytes
