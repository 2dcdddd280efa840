"""DuckDB reference queries for the exact profiling jobs."""

from shelfrank.plans.shared_sql import (
    HAS_IDS,
    IS_RATED,
    power_of_two_bucket,
    pair_feedback,
)

DATASET_STATS = f"""
    SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books,
           count(DISTINCT (user_id, book_id)) FILTER ({HAS_IDS}) AS n_pairs,
           n_pairs / nullif(n_users * n_books, 0) AS density
    FROM interactions
"""

CLEANING_FUNNEL = f"""
    WITH labelled AS (
        SELECT is_read, CASE
            WHEN NOT ({HAS_IDS}) THEN 'null_id'
            WHEN rating IS NULL OR rating = 0 THEN 'unrated'
            WHEN NOT {IS_RATED} THEN 'invalid_rating'
            WHEN row_number() OVER best_first = 1 THEN 'kept'
            WHEN rating = first(rating) OVER best_first THEN 'repeat_same'
            ELSE 'repeat_lower' END AS outcome
        FROM interactions
        WINDOW best_first AS (
            PARTITION BY user_id, book_id, {IS_RATED} ORDER BY rating DESC, is_read IS DISTINCT FROM 1
        )
    )
    SELECT o.outcome, count(labelled.outcome) AS n_rows, count(*) FILTER (is_read = 1) AS n_read_rows
    FROM unnest(['null_id', 'unrated', 'invalid_rating', 'kept', 'repeat_same', 'repeat_lower']) o(outcome)
    LEFT JOIN labelled ON labelled.outcome = o.outcome GROUP BY o.outcome
"""

SIGNAL_COVERAGE = f"""
    SELECT was_read, rating IS NOT NULL AS was_rated, was_reviewed, count(*) AS n_pairs,
           count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books,
           count(*) / sum(count(*)) OVER () AS pair_share
    FROM {pair_feedback("interactions")} GROUP BY 1, 2, 3
"""

ACTIVITY_HISTOGRAMS = f"""
    WITH pairs AS (SELECT DISTINCT user_id, book_id FROM interactions WHERE {HAS_IDS}),
    degrees AS (
        SELECT 'user' AS kind, count(*) AS degree FROM pairs GROUP BY user_id
        UNION ALL SELECT 'book', count(*) FROM pairs GROUP BY book_id
    ),
    bands AS (
        SELECT kind, {power_of_two_bucket("degree")} AS degree_from, count(*) AS n_ids, sum(degree)::BIGINT AS n_pairs
        FROM degrees GROUP BY ALL
    )
    SELECT *, sum(n_pairs) OVER (PARTITION BY kind ORDER BY degree_from DESC) / (SELECT count(*) FROM pairs)
              AS share_at_or_above
    FROM bands
"""

BOOK_RATING_STATS = f"""
    SELECT book_id, count(*) AS n_users, count(*) FILTER (was_read) AS n_readers,
           count(*) FILTER (was_reviewed) AS n_reviewers, count(rating) AS n_ratings,
           avg(rating) AS mean_rating, avg((rating >= 4)::INT) AS liked_share
    FROM {pair_feedback("interactions")} GROUP BY book_id
"""
