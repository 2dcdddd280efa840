"""DuckDB reference queries for the split jobs."""

from shelfrank.plans.shared_sql import (
    FINAL_TRAINING_ROWS,
    HAS_IDS,
    IS_RATED,
    max_ratings,
    relevant,
)

ELIGIBLE_USERS = f"""
    SELECT user_id, count(*) FILTER (is_read = 1) AS n_read_rows, count(*) AS n_rows,
           count(DISTINCT book_id) AS n_books
    FROM interactions WHERE {HAS_IDS} GROUP BY user_id HAVING n_read_rows >= 5
"""

TRAINING_SETS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source, user_id, book_id, rating::FLOAT AS rating, {in_tuning_set} AS in_tuning_set
    FROM {max_ratings(table)}
    """
    for table, in_tuning_set in (
        ("train", True),
        ("validation_observed", True),
        ("test_observed", False),
    )
)


def _count_overlapping_users(group: str) -> str:
    observed = max_ratings(f"{group}_observed")
    heldout = max_ratings(f"{group}_heldout")
    return f"(SELECT count(DISTINCT user_id) FROM {observed} SEMI JOIN {heldout} USING (user_id))"


SPLIT_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS split, (SELECT count(*) FROM {table}) AS n_raw_rows, count(*) AS n_ratings,
           count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books, {overlap_expr} AS n_overlap_users
    FROM {max_ratings(table)}
    """
    for table, overlap_expr in (
        ("train", "NULL::BIGINT"),
        ("validation_observed", _count_overlapping_users("validation")),
        ("validation_heldout", _count_overlapping_users("validation")),
        ("test_observed", _count_overlapping_users("test")),
        ("test_heldout", _count_overlapping_users("test")),
    )
)

SPLIT_LEAKAGE_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{group}' AS split, user_id,
           count(DISTINCT book_id) FILTER (half = 'observed') AS n_observed,
           count(DISTINCT book_id) FILTER (half = 'heldout') AS n_heldout,
           count(DISTINCT book_id) FILTER (half = 'leaked') AS n_leaked,
           user_id IN (
               SELECT user_id FROM (FROM train UNION ALL FROM {other_group}_observed UNION ALL FROM {other_group}_heldout)
               WHERE {HAS_IDS}
           ) AS in_other_group
    FROM (
        SELECT 'observed' AS half, user_id, book_id FROM {group}_observed
        UNION ALL SELECT 'heldout', user_id, book_id FROM {group}_heldout
        UNION ALL SELECT 'leaked', user_id, book_id FROM {group}_heldout SEMI JOIN {training} USING (user_id, book_id)
    )
    WHERE {HAS_IDS} GROUP BY user_id
    HAVING n_observed = 0 OR n_heldout = 0 OR n_leaked > 0 OR in_other_group
    """
    for group, other_group, training in (
        ("validation", "test", "(FROM train UNION ALL FROM validation_observed)"),
        ("test", "validation", FINAL_TRAINING_ROWS),
    )
)

COLD_START_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, count(*) AS n_relevant,
           count(*) FILTER (NOT knows_user) AS n_unknown_user,
           count(*) FILTER (knows_user AND NOT knows_book) AS n_unknown_book,
           count(*) FILTER (knows_user AND knows_book) AS n_reachable,
           n_reachable / nullif(n_relevant, 0) AS reachable_share
    FROM (
        WITH used AS (FROM {FINAL_TRAINING_ROWS} WHERE {HAS_IDS} AND ({training_filter}))
        SELECT user_id IN (SELECT user_id FROM used) AS knows_user,
               book_id IN (SELECT book_id FROM used) AS knows_book
        FROM {relevant("test_heldout")}
    )
    """
    for model, training_filter in (
        ("explicit", IS_RATED),
        ("implicit", "is_read = 1 OR is_reviewed = 1"),
        ("combined", f"{IS_RATED} OR is_read = 1 OR is_reviewed = 1"),
    )
)
