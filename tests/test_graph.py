"""Test k-core computation on graphs that need many pruning iterations."""

import random

import pytest

from shelfrank.limits import SETTING_PREFIX
from shelfrank.operators.graph import compute_k_core
from tests import brute_force
from tests.support import collect_sorted_rows, settings, table

USER_BOOK_SCHEMA = "user_id bigint, book_id bigint"


@pytest.mark.parametrize("rows_per_block", [100_000, 150])
def test_k_core_fully_prunes_long_chain(spark, rows_per_block):
    core_edges = [(1, 1), (1, 2), (2, 1), (2, 2)]
    chain_edges = [(i + 1, book) for i in range(2, 3000) for book in (i, i + 1)]
    with settings(spark, {f"{SETTING_PREFIX}rows_per_slice": rows_per_block}):
        assert collect_sorted_rows(
            compute_k_core(table(spark, USER_BOOK_SCHEMA, core_edges + chain_edges), 2)
        ) == [(*edge, 2, 2) for edge in core_edges]


def test_multi_block_lookahead_does_not_prune_core_vertices(spark):
    rng = random.Random(4)
    edges = sorted({(rng.randrange(300), rng.randrange(300)) for _ in range(1080)})
    expected_core, n_iterations = brute_force.dense_core(edges, 3)
    assert expected_core and n_iterations > 8
    with settings(spark, {f"{SETTING_PREFIX}rows_per_slice": 200}):
        assert (
            collect_sorted_rows(
                compute_k_core(table(spark, USER_BOOK_SCHEMA, edges), 3)
            )
            == expected_core
        )
