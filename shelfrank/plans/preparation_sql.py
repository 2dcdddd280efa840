"""DuckDB reference queries for the preparation jobs."""

from shelfrank.plans.shared_sql import HAS_IDS, combined_strength, pair_feedback

CLEAN_RATINGS = f"""
    SELECT user_id, book_id, max(is_read) AS is_read, max(rating::FLOAT) AS rating
    FROM interactions WHERE {HAS_IDS} AND try_cast(rating AS FLOAT) BETWEEN 1 AND 5 GROUP BY ALL
"""

IMPLICIT_SIGNAL = f"""
    SELECT user_id, book_id, was_read, was_reviewed, (was_read::INT + was_reviewed::INT)::DOUBLE AS strength
    FROM {pair_feedback("interactions")} WHERE was_read OR was_reviewed
"""

COMBINED_SIGNAL = combined_strength("interactions")

COMPACT_ID_INDEX = """
    SELECT kind, id, (row_number() OVER (PARTITION BY kind ORDER BY id) - 1)::INT AS compact_id
    FROM (SELECT 'user' AS kind, user_id AS id FROM interactions UNION SELECT 'book', book_id FROM interactions)
    WHERE id IS NOT NULL
"""

DENSE_CORE = f"""
    WITH RECURSIVE passes AS (
        SELECT 0 AS pass, user_id, book_id,
               count(*) OVER (PARTITION BY user_id) AS user_degree,
               count(*) OVER (PARTITION BY book_id) AS book_degree
        FROM (SELECT DISTINCT user_id, book_id FROM interactions WHERE {HAS_IDS} AND is_read = 1)
        UNION ALL
        SELECT pass + 1, user_id, book_id,
               count(*) OVER (PARTITION BY user_id), count(*) OVER (PARTITION BY book_id)
        FROM (SELECT *, min(least(user_degree, book_degree)) OVER () AS weakest FROM passes)
        WHERE weakest < 5 AND least(user_degree, book_degree) >= 5
    )
    SELECT user_id, book_id, user_degree, book_degree FROM passes
    QUALIFY min(least(user_degree, book_degree)) OVER (PARTITION BY pass) >= 5
"""
