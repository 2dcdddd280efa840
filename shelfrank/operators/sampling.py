"""Deterministic sampling of rows and users."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfrank.functions.draws import to_unit_interval, seeded_hash
from shelfrank.functions.feedback import PAIR_KEYS
from shelfrank.operators.cleaning import distinct_users
from shelfrank.operators.skew import lookup_join
from shelfrank.runtime import checkpointed


@dataclass(frozen=True)
class SamplingConfig:
    """Sampling fraction for raw training rows, size of the validation and test cohorts, and random seeds."""

    train_fraction: float = 0.02
    cohort_size: int = 5000
    train_seed: int = 37
    validation_seed: int = 37
    test_seed: int = 38


def sample_rows(parquet_df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row of a Parquet table independently with probability ``fraction``.

    The hash is keyed on the row's index in its file. Duplicate rows are thus sampled independently, the sample
    does not depend on how the files are partitioned, and a larger fraction yields a superset of any smaller one.
    ``parquet_df`` must come directly from a Parquet scan, with only filters and projections applied.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A sampling fraction lies within 0 to 1, not at {fraction}.")
    metadata = parquet_df.metadataColumn("_metadata")
    row_hash = seeded_hash(
        seed, "row", metadata["file_name"], metadata["row_index"], *PAIR_KEYS
    )
    return parquet_df.filter(to_unit_interval(row_hash) < fraction)


@dataclass(frozen=True)
class Cohort:
    """A set of at most ``size`` users. This upper bound determines whether the set can be broadcast."""

    users: DataFrame
    size: int

    @classmethod
    def draw(cls, interactions: DataFrame, size: int, seed: int) -> Cohort:
        """Sample ``size`` users uniformly, regardless of activity, or all users if there are fewer."""
        users_by_hash = distinct_users(interactions).orderBy(
            seeded_hash(seed, "cohort", "user_id"), "user_id"
        )
        return cls(users_by_hash.limit(size), size)

    @classmethod
    def of(cls, df: DataFrame) -> Cohort:
        """Build a cohort by checkpointing and counting the distinct users in ``df``."""
        users = checkpointed(distinct_users(df))
        return cls(users, users.count())

    def stored(self) -> Cohort:
        """Return the same cohort, checkpointed for reuse."""
        return Cohort(checkpointed(self.users), self.size)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the cohort's users."""
        return lookup_join(df, self.users, "user_id", self.size, "left_semi")
