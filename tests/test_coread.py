"""Test tiled and sliced common-reader counts against brute-force pair counting."""

import random
from collections import Counter
from itertools import combinations

from shelfrank.models.coread import count_common_readers
from tests.support import collect_sorted_rows, table


def test_partitioned_common_reader_counts_match_brute_force(spark, any_limits):
    rng = random.Random(6)
    user_histories = [
        list(range(60)),
        *(sorted({0, *rng.sample(range(60), rng.randrange(10))}) for _ in range(400)),
    ]
    rows = [
        (user, book, book % 5)
        for user, history in enumerate(user_histories)
        for book in history
    ]
    pairs_df = table(spark, "user_id bigint, book_id bigint, block int", rows)
    expected = Counter(
        pair for history in user_histories for pair in combinations(history, 2)
    )
    actual = [
        (*sorted(books), n)
        for *books, n in collect_sorted_rows(
            count_common_readers(pairs_df, min_common=5)
        )
    ]
    assert sorted(actual) == sorted(
        (*pair, n) for pair, n in expected.items() if n >= 5
    )
