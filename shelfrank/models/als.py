"""Explicit and implicit matrix factorisation by ALS, for 64-bit ids.

Small training sets are fitted with MLlib. MLlib repartitions the ratings for every fit and shuffles all user factors in
every iteration, so large sets use it only for random initialisation and run the same iterations in ``user_blocks``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from math import ceil
from threading import Lock

from pyspark import RDD
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from shelfrank.functions.feedback import PAIR_KEYS
from shelfrank.models.factors import FactorModel
from shelfrank.models.id_codes import choose_id_encoder
from shelfrank.models.user_blocks import UserBlocks
from shelfrank.operators.reshape import KINDS
from shelfrank.runtime import stored

log = logging.getLogger(__name__)

DEFAULT_BLOCKS = 4
# A block is one task's partition of the ratings. The block count is increased to stay within this size.
_BLOCK_RATINGS = 8_000_000
# Training sets with up to this many ratings are fitted directly with MLlib.
_SMALL_FIT = 1_000_000

# At or above this many ratings, recomputing an iteration costs more than checkpointing it.
_LARGE_FIT = 10_000_000


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for one ALS fit.

    Attributes:
        reg_param: the L2 penalty on a factor vector, scaled by the rating count of its user or book.
        alpha: None fits explicit ratings. A number fits implicit feedback, in which a value is a strength
            with confidence ``1 + alpha * strength`` (Hu, Koren and Volinsky, 2008).
        user_blocks, book_blocks: the minimum number of user and book partitions; a large fit uses more.
            Like the seed, these values affect the random initialisation. Blocks added automatically do not.
    """

    rank: int = 5
    reg_param: float = 0.1
    max_iter: int = 5
    alpha: float | None = None
    seed: int = 42
    user_blocks: int = DEFAULT_BLOCKS
    book_blocks: int = DEFAULT_BLOCKS

    def __post_init__(self) -> None:
        counts = (self.rank, self.max_iter, self.user_blocks, self.book_blocks)
        if (
            min(counts) < 1
            or self.reg_param < 0
            or (self.alpha is not None and self.alpha <= 0)
        ):
            raise ValueError(f"ALS needs positive settings, not {self}.")


# Default settings for jobs, unless overridden or tuned by a hyperparameter search.
EXPLICIT_SETTINGS = AlsSettings(rank=20, reg_param=0.5)
IMPLICIT_SETTINGS = AlsSettings(rank=20, reg_param=0.1, alpha=10.0)


class AlsTrainer:
    """Fits any number of models on a training set that is materialised and profiled once.

    Every rating is used. Each user is solved within one task, which must hold that user's whole history.
    """

    def __init__(self, pairs: DataFrame, value_col: str = "rating") -> None:
        """``pairs`` must have non-null user and book ids, and a rating or positive strength in ``value_col``."""
        self.ratings = stored(
            pairs.select(*PAIR_KEYS, col(value_col).cast("float").alias("rating"))
        )
        range_exprs = [
            struct(F.min(f"{kind}_id"), F.max(f"{kind}_id")) for kind in KINDS
        ]
        self.n_ratings, *id_ranges = self.ratings.agg(count("*"), *range_exprs).first()
        self._codes = (
            choose_id_encoder(self.ratings, dict(zip(KINDS, id_ranges)))
            if self.n_ratings
            else None
        )
        self._lock = Lock()
        self._blocks: dict[tuple[int, ...], UserBlocks] = {}
        self._starts: dict[tuple[int, ...], RDD] = {}
        self._turns: dict[AlsSettings, Lock] = {}
        self._reached: dict[AlsSettings, dict[int, RDD]] = {}

    def fit(self, settings: AlsSettings) -> FactorModel:
        """Fit factors for every user and book. The result is deterministic for the same ratings and settings."""
        if not self.n_ratings:
            log.warning(
                "There is nothing to train on, so the model knows no user and no book."
            )
            null_features = lit(None).cast("array<float>").alias("features")
            return FactorModel(
                *(self.ratings.select(key, null_features) for key in PAIR_KEYS),
                settings.rank,
            )
        interval = self._checkpoint_interval(settings)
        if self.n_ratings <= _SMALL_FIT:
            model = (
                _build_estimator(settings)
                .setCheckpointInterval(interval)
                .fit(self._codes.ratings)
            )
            users = model.userFactors
            books = model.itemFactors
        else:
            users, books = self._fit_in_blocks(settings, interval)
        return FactorModel(
            self._codes.decode(users, "user"),
            self._codes.decode(books, "book"),
            settings.rank,
        )

    def _fit_in_blocks(
        self, settings: AlsSettings, interval: int
    ) -> tuple[DataFrame, DataFrame]:
        """Run blocked ALS, warm-starting from a shorter cached fit that differs only in ``max_iter``, if any."""
        (blocks, initial_factors), cache_key = self._blocks_and_start(
            settings
        ), replace(settings, max_iter=1)
        with self._turns.setdefault(cache_key, Lock()):
            snapshots = self._reached.setdefault(cache_key, {0: initial_factors})
            n_completed = max(n for n in snapshots if n < settings.max_iter)
            n_remaining = settings.max_iter - n_completed
            users, books = blocks.fit(
                snapshots[n_completed],
                n_remaining,
                settings.reg_param,
                settings.alpha,
                interval,
            )
            snapshots[settings.max_iter] = users
        return blocks.table(users), stored(blocks.table(books))

    def _blocks_and_start(self, settings: AlsSettings) -> tuple[UserBlocks, RDD]:
        """Return the partitioned ratings and MLlib's random initial user factors, both cached across fits."""
        min_blocks = ceil(self.n_ratings / _BLOCK_RATINGS)
        block_counts = (
            max(settings.user_blocks, min_blocks),
            max(settings.book_blocks, min_blocks),
        )
        init_key = (settings.rank, settings.seed, settings.user_blocks)
        with self._lock:
            if block_counts not in self._blocks:
                self._blocks[block_counts] = UserBlocks(
                    self._codes.ratings, *block_counts
                )
            blocks = self._blocks[block_counts]
            if init_key not in self._starts:
                # Initialisation depends on the user ids but not their ratings, so one dummy rating per user is enough.
                dummy_ratings = blocks.users().withColumns(
                    {"book_id": col("user_id"), "rating": lit(1.0)}
                )
                initial_model = (
                    _build_estimator(settings).setMaxIter(0).fit(dummy_ratings)
                )
                self._starts[init_key] = blocks.partitioned(
                    initial_model.userFactors, "id"
                )
            return blocks, self._starts[init_key]

    def _checkpoint_interval(self, settings: AlsSettings) -> int:
        """Choose the interval: on executor loss, large fits redo at most two iterations and small, short ones rerun."""
        if self.n_ratings >= _LARGE_FIT:
            return 2
        return 10 if settings.max_iter > 10 else -1


def _build_estimator(settings: AlsSettings) -> ALS:
    return ALS(
        userCol="user_id",
        itemCol="book_id",
        rank=settings.rank,
        regParam=settings.reg_param,
        maxIter=settings.max_iter,
        implicitPrefs=settings.alpha is not None,
        alpha=settings.alpha or 0.0,
        seed=settings.seed,
        numUserBlocks=settings.user_blocks,
        numItemBlocks=settings.book_blocks,
    )


def fit_als(
    pairs: DataFrame, settings: AlsSettings = AlsSettings(), value_col: str = "rating"
) -> FactorModel:
    """Fit one model. See :class:`AlsTrainer`."""
    return AlsTrainer(pairs, value_col).fit(settings)
