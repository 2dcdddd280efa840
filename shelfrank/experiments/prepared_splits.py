"""The five splits, downsampled for the explicit-feedback experiment to a training sample and user cohorts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    substring_index,
    when,
)

from shelfrank.experiments.panel import EvaluationPanel
from shelfrank.functions.feedback import PAIR_KEYS, is_relevant
from shelfrank.functions.reporting import total
from shelfrank.operators.cleaning import (
    distinct_users,
    max_ratings,
    rated_rows,
    with_float_rating,
)
from shelfrank.operators.reshape import union_with_label, union_all, with_placeholders
from shelfrank.operators.sampling import Cohort, SamplingConfig, sample_rows
from shelfrank.operators.splitting import TRAINING_TABLES
from shelfrank.runtime import checkpoint_all, parallel_map
from shelfrank.schemas import SPLITS


@dataclass(frozen=True)
class PreparedSplits:
    """``rows`` has one row per ``split`` and user-book pair, with its ``rating`` and, if held out, ``is_relevant``."""

    rows: DataFrame

    @classmethod
    def of(
        cls,
        raw_splits: Mapping[str, DataFrame],
        sampling: SamplingConfig = SamplingConfig(),
    ) -> PreparedSplits:
        """Sample and deduplicate the raw splits.

        The training split is sampled before cleaning. Each group's observed and held-out splits are filtered to the
        same cohort of users with ratings.
        """
        seeds = {"validation": sampling.validation_seed, "test": sampling.test_seed}

        def sample_cohort_rows(group: str) -> DataFrame:
            splits = {
                name: rated_rows(raw_splits[name])
                for name in (f"{group}_observed", f"{group}_heldout")
            }
            cohort = Cohort.draw(
                splits[f"{group}_observed"], sampling.cohort_size, seeds[group]
            ).stored()
            return cohort.restrict(union_with_label(splits, "split"))

        cohort_dfs = parallel_map(
            raw_splits["train"].sparkSession, sample_cohort_rows, seeds
        )

        # Evaluate relevance per raw row so that the read flag and the rating always come from the same interaction.
        relevance = when(col("split").endswith("_heldout"), bool_or(is_relevant()))
        cohorts = union_all(cohort_dfs).groupBy("split", *PAIR_KEYS)
        cohorts = cohorts.agg(
            F.max("rating").alias("rating"), relevance.alias("is_relevant")
        )
        train = max_ratings(
            sample_rows(
                raw_splits["train"], sampling.train_fraction, sampling.train_seed
            )
        )

        # Checkpoint the training split separately so that cohort reads do not scan it.
        cohorts, train = checkpoint_all(cohorts, train)
        combined = cohorts.unionByName(
            train.withColumn("split", lit("train")), allowMissingColumns=True
        )
        return cls(with_float_rating(combined))

    def split(self, *names: str) -> DataFrame:
        """Return the rows of the named splits."""
        return self.rows.filter(col("split").isin(*names)).drop("split")

    def register_views(self) -> None:
        """Register each split as a temporary view of the same name."""
        for name in SPLITS:
            self.split(name).createOrReplaceTempView(name)

    def report(self) -> DataFrame:
        """Return the row count, user count, cohort size and observed/held-out user overlap for each split."""
        split = col("split")
        group = substring_index("split", "_", 1)
        user_counts = self.rows.groupBy("split", "user_id").count()
        user_stats = user_counts.withColumn(
            "halves", count("*").over(Window.partitionBy(group, "user_id"))
        )
        split_stats = (
            with_placeholders(user_stats, "split", SPLITS)
            .groupBy("split")
            .agg(
                total("count").alias("n_rows"),
                count("user_id").alias("n_users"),
                when(split != "train", count_if(col("halves") == 2)).alias(
                    "n_overlap_users"
                ),
            )
        )
        # Cohorts are sampled from the observed split, so its user count is the cohort size.
        cohort_size = F.max(when(split.endswith("_observed"), col("n_users"))).over(
            Window.partitionBy(group)
        )
        return split_stats.withColumn("cohort_size", cohort_size)

    def training_ratings(self, group: str) -> DataFrame:
        """Return the training ratings for a model that will be evaluated on ``group``."""
        return self.split(*TRAINING_TABLES[group])

    def panel(self, group: str, k: int, depth: int) -> EvaluationPanel:
        """Build an evaluation panel for the group's cohort, treating its observed ratings as seen books."""
        seen = self.split(f"{group}_observed").select(*PAIR_KEYS)
        relevant = (
            self.split(f"{group}_heldout").filter("is_relevant").select(*PAIR_KEYS)
        )
        return EvaluationPanel(distinct_users(seen), seen, relevant, k, depth)
