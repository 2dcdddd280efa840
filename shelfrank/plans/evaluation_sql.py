"""DuckDB reference queries for the evaluation jobs."""

from shelfrank.plans.recommending_sql import SAVED_MODEL_RECOMMENDATIONS
from shelfrank.plans.shared_sql import (
    DOT_PRODUCT,
    MEAN_METRICS,
    CLEAN_RUN_LISTS,
    CLEAN_CANDIDATE_SCORES,
    as_single_run,
    power_of_two_bucket,
    top_k_per_user,
    readers,
    relevant,
    run_metrics,
    top_k_unseen,
    user_metrics,
    vectors,
)

RELEVANT_BOOK_SETS = f"""
    SELECT user_id, list(book_id ORDER BY book_id) AS true_items, count(*) AS n_true
    FROM {relevant("test_heldout")} GROUP BY user_id
"""

PREDICTION_LISTS = """
    SELECT run_id, user_id, list(book_id ORDER BY best, book_id) AS pred_items, count(*) AS n_items
    FROM (SELECT run_id, user_id, book_id, min(rank_order) AS best FROM run_lists GROUP BY ALL)
    GROUP BY run_id, user_id
"""

PER_USER_METRICS = f"SELECT * FROM {user_metrics(CLEAN_RUN_LISTS, 'test_heldout')}"

RANKING_METRICS = " UNION ALL ".join(
    f"SELECT run_id, '{group}' AS split, * EXCLUDE (run_id) FROM {run_metrics(f'{group}_heldout')}"
    for group in ("validation", "test")
)

BEST_RUN = f"""
    SELECT run_id, v.ndcg_at_k AS validation_ndcg, v.num_eval_users AS validation_users,
           t.ndcg_at_k AS test_ndcg, t.num_eval_users AS test_users
    FROM {run_metrics("validation_heldout")} v JOIN {run_metrics("test_heldout")} t USING (run_id)
    ORDER BY round(v.ndcg_at_k, 9) DESC, run_id LIMIT 1
"""

METRICS_AT_CUTOFFS = " UNION ALL ".join(
    f"SELECT run_id, {k} AS k, * EXCLUDE (run_id) FROM {run_metrics('test_heldout', k)}"
    for k in (5, 10, 20, 50, 100)
)

METRICS_BY_HISTORY_SIZE = f"""
    SELECT run_id, {power_of_two_bucket("n_books")} AS history_from, count(*) AS num_eval_users,
           avg(ndcg_at_k) AS ndcg_at_k, avg(recall_at_k) AS recall_at_k
    FROM ({PER_USER_METRICS})
    LEFT JOIN (SELECT user_id, count(DISTINCT book_id) AS n_books FROM test_observed GROUP BY ALL) USING (user_id)
    GROUP BY ALL
"""

PAIRED_RUN_COMPARISON = f"""
    WITH scores AS ({PER_USER_METRICS})
    SELECT run_a, run_b, count(*) AS n_users, avg(gain) AS mean_diff,
           stddev_samp(gain) / sqrt(count(*)) AS std_error,
           count(*) FILTER (gain > 1e-9) AS n_better, count(*) FILTER (gain < -1e-9) AS n_worse
    FROM (
        SELECT a.run_id AS run_a, b.run_id AS run_b, b.ndcg_at_k - a.ndcg_at_k AS gain
        FROM scores a JOIN scores b ON a.user_id = b.user_id AND a.run_id < b.run_id
    )
    GROUP BY run_a, run_b
"""

LIST_COVERAGE = f"""
    WITH lists AS ({CLEAN_RUN_LISTS}), catalogue AS {readers("train")},
    shared AS (
        SELECT run_id, count(*) AS n_shared FROM lists a JOIN lists b USING (run_id, book_id)
        WHERE a.user_id != b.user_id GROUP BY run_id
    )
    SELECT run_id, count(DISTINCT user_id) AS n_users, count(DISTINCT book_id) AS n_books,
           count(DISTINCT book_id) FILTER (n_readers > 0) / (SELECT nullif(count(*), 0) FROM catalogue)
               AS catalogue_coverage,
           avg(coalesce(n_readers, 0)) AS mean_readers,
           coalesce(max(n_shared), 0) / nullif(n_users * (n_users - 1), 0) AS mean_shared_books
    FROM lists LEFT JOIN catalogue USING (book_id) LEFT JOIN shared USING (run_id) GROUP BY run_id
"""

RECALL_BY_BOOK_POPULARITY = f"""
    SELECT run_id, {power_of_two_bucket("n_readers")} AS readers_from, count(*) AS n_relevant, count(place) AS n_hits,
           count(place) / count(*) AS hit_share
    FROM (SELECT DISTINCT run_id, user_id FROM run_lists)
    JOIN {relevant("test_heldout")} USING (user_id)
    LEFT JOIN ({CLEAN_RUN_LISTS}) USING (run_id, user_id, book_id)
    LEFT JOIN {readers("train")} USING (book_id)
    GROUP BY ALL
"""

LIST_AUDIT = """
    WITH entries AS (
        SELECT run_id, user_id, book_id, rank_order, count(*) AS copies FROM run_lists GROUP BY ALL
    ),
    seen AS (
        SELECT user_id, book_id, true AS is_seen FROM validation_observed
        UNION SELECT user_id, book_id, true FROM test_observed
    ),
    lists AS (
        SELECT run_id, count(*) AS n, sum(copies - 1) AS repeats, count(DISTINCT book_id) AS n_books,
               list(rank_order::BIGINT ORDER BY rank_order) AS ranks, count(is_seen) AS n_seen
        FROM entries LEFT JOIN seen USING (user_id, book_id) GROUP BY run_id, user_id
    )
    SELECT run_id, count(*) AS n_users, sum(repeats)::BIGINT AS n_repeated_rows,
           count(*) FILTER (n < 100) AS n_short, count(*) FILTER (n > 100) AS n_long,
           count(*) FILTER (ranks != range(1, n + 1)) AS n_bad_ranks,
           count(*) FILTER (n_books < n) AS n_book_twice, count(*) FILTER (n_seen > 0) AS n_with_seen
    FROM lists GROUP BY run_id
"""

FIRST_USERS_REPORT = """
    SELECT row_number() OVER (ORDER BY run_id, user_id, rank_order, book_id, predicted_rating NULLS FIRST)::INT
               AS line_no, *
    FROM (
        SELECT DISTINCT run_id, user_id, book_id, predicted_rating, rank_order
        FROM (FROM run_lists QUALIFY dense_rank() OVER (PARTITION BY run_id ORDER BY user_id) <= 20)
        WHERE rank_order <= 100
    )
"""

CANDIDATE_DEPTH_SWEEP = " UNION ALL ".join(f"""
    SELECT {depth} AS depth, count(*) AS n_users, count(*) FILTER (n < 100) AS n_short_lists,
           avg(n) AS mean_list_length, coalesce(sum(hits), 0)::BIGINT AS n_hits
    FROM (
        SELECT count(rank_order) AS n, count(is_hit) AS hits
        FROM candidate_lists
        LEFT JOIN {top_k_unseen(top_k_per_user(f"({CLEAN_CANDIDATE_SCORES})", depth), "test_observed")} USING (user_id)
        LEFT JOIN (SELECT *, true AS is_hit FROM {relevant("test_heldout")}) USING (user_id, book_id)
        GROUP BY user_id
    )
    """ for depth in (100, 200, 500))

SAVED_MODEL_METRICS = f"""
    SELECT {MEAN_METRICS} FROM {user_metrics(as_single_run(f"({SAVED_MODEL_RECOMMENDATIONS})"), "test_heldout")}
"""

HELDOUT_BOOK_RANKS = f"""
    WITH wanted AS {relevant("test_heldout")},
    users AS (FROM {vectors("user_factors")} SEMI JOIN wanted USING (user_id)),
    books AS {vectors("book_factors")},
    places AS (
        SELECT user_id, book_id, count(*) OVER (PARTITION BY user_id) AS n_unseen,
               row_number() OVER (PARTITION BY user_id ORDER BY score DESC, book_id) AS rank_order,
               rank() OVER (PARTITION BY user_id ORDER BY score DESC) - 1
                   + (count(*) OVER (PARTITION BY user_id, score) - 1) / 2 AS n_ahead
        FROM (SELECT user_id, book_id, {DOT_PRODUCT} AS score FROM users u, books b)
        ANTI JOIN test_observed USING (user_id, book_id)
    )
    SELECT user_id, book_id,
           CASE WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
                WHEN book_id NOT IN (SELECT book_id FROM books) THEN 'unknown_book'
                WHEN rank_order IS NULL THEN 'seen' ELSE 'ranked' END AS status,
           n_unseen, rank_order, n_ahead / nullif(n_unseen - 1, 0) AS share_ahead
    FROM wanted LEFT JOIN places USING (user_id, book_id)
"""
