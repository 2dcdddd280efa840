"""DuckDB SQL fragments shared by the reference queries. Helpers build SQL from the given names or subqueries."""

HAS_IDS = "user_id IS NOT NULL AND book_id IS NOT NULL"
IS_RATED = "rating BETWEEN 1 AND 5"

MEAN_METRICS = """
    coalesce(avg(average_precision), 0) AS mean_ap,
    coalesce(avg(ndcg_at_k), 0) AS ndcg_at_k,
    coalesce(avg(precision_at_k), 0) AS precision_at_k,
    coalesce(avg(recall_at_k), 0) AS recall_at_k,
    count(n_true) AS num_eval_users
"""

FINAL_TRAINING_ROWS = (
    "(FROM train UNION ALL FROM validation_observed UNION ALL FROM test_observed)"
)

CLEAN_RUN_LISTS = """
    SELECT run_id, user_id, book_id,
           row_number() OVER (PARTITION BY run_id, user_id ORDER BY min(rank_order), book_id) AS place
    FROM run_lists GROUP BY run_id, user_id, book_id QUALIFY place <= 100
"""

CLEAN_CANDIDATE_SCORES = """
    SELECT user_id, entry.book_id AS book_id, max(entry.rating) AS predicted_rating
    FROM (SELECT user_id, unnest(recommendations) AS entry FROM candidate_lists)
    WHERE entry.book_id IS NOT NULL AND NOT isnan(entry.rating) GROUP BY ALL
"""

DOT_PRODUCT = "list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[])"


def vectors(table: str) -> str:
    """Select the rows of a factor table whose vector has exactly ten values, all finite."""
    finite = "list_filter(features, lambda x: isfinite(x))"
    return f"(SELECT * REPLACE ({finite} AS features) FROM {table} WHERE len(features) = 10 AND len({finite}) = 10)"


def pair_feedback(table: str) -> str:
    """Aggregate the read and reviewed flags and the highest valid rating per user-book pair."""
    return f"""(
        SELECT user_id, book_id,
               coalesce(bool_or(is_read = 1), false) AS was_read,
               coalesce(bool_or(is_reviewed = 1), false) AS was_reviewed,
               max(rating) FILTER ({IS_RATED}) AS rating
        FROM {table} WHERE {HAS_IDS} GROUP BY ALL
    )"""


def max_ratings(table: str) -> str:
    """Select the highest valid rating for each rated user-book pair."""
    return f"(SELECT user_id, book_id, max(rating) AS rating FROM {table} WHERE {HAS_IDS} AND {IS_RATED} GROUP BY ALL)"


def combined_strength(table: str) -> str:
    """Combine the read, review and rating signals into one strength per pair, keeping only positive strengths."""
    return f"""
        SELECT user_id, book_id, was_read::INT + was_reviewed::INT + coalesce(rating / 5, 0) AS strength
        FROM {pair_feedback(table)} WHERE strength > 0
    """


def relevant(table: str) -> str:
    """Select the distinct user-book pairs with a row that is marked read and rated from 4 to 5."""
    return f"(SELECT DISTINCT user_id, book_id FROM {table} WHERE {HAS_IDS} AND is_read = 1 AND rating BETWEEN 4 AND 5)"


def readers(table: str) -> str:
    """Count distinct readers per book, omitting books with none."""
    return f"""(
        SELECT book_id, count(DISTINCT user_id) AS n_readers FROM {table}
        WHERE {HAS_IDS} AND is_read = 1 GROUP BY book_id
    )"""


def power_of_two_bucket(count_expr: str) -> str:
    """Round a count down to a power of two, or to 0 if it is not positive."""
    return f"CASE WHEN {count_expr} > 0 THEN pow(2, floor(log2({count_expr})))::BIGINT ELSE 0 END"


def top_k_per_user(scores: str, k: int) -> str:
    """Select each user's top-k books by score, with their rank."""
    return f"""(
        SELECT user_id, book_id, predicted_rating,
               row_number() OVER best::INT AS rank_order
        FROM {scores}
        WINDOW best AS (PARTITION BY user_id ORDER BY predicted_rating DESC, book_id)
        QUALIFY row_number() OVER best <= {k}
    )"""


def top_k_unseen(scores: str, seen: str) -> str:
    """Select each user's top 100 books by score, excluding the user-book pairs in ``seen``."""
    return top_k_per_user(
        f"(FROM {scores} ANTI JOIN {seen} USING (user_id, book_id))", 100
    )


def popularity_lists(training: str, observed: str) -> str:
    """Select the popularity baseline's recommendations for the users in ``observed``."""
    scores = f"""(
        SELECT user_id, book_id, n_readers::DOUBLE AS predicted_rating
        FROM (SELECT DISTINCT user_id FROM {observed} WHERE {HAS_IDS}),
             (FROM {readers(training)} ORDER BY n_readers DESC, book_id LIMIT 500)
    )"""
    return top_k_unseen(scores, observed)


def saved_model_candidates(observed: str) -> str:
    """Select the saved model's top 500 books for each user in ``observed`` by brute-force scoring."""
    scores = f"""(
        SELECT user_id, book_id, {DOT_PRODUCT}::FLOAT AS predicted_rating
        FROM (FROM {vectors("user_factors")} SEMI JOIN {observed} USING (user_id)) u, {vectors("book_factors")} b
    )"""
    return top_k_per_user(scores, 500)


def as_single_run(recommendations: str) -> str:
    """Convert ranked recommendations to a single run with the schema of ``CLEAN_RUN_LISTS``."""
    return f"SELECT 0 AS run_id, user_id, book_id, rank_order AS place FROM {recommendations}"


def user_metrics(recommendations: str, ground_truth: str, k: int = 100) -> str:
    """Compute precision, recall, AP and NDCG at k per run for each user with a relevant row in ``ground_truth``."""
    return f"""(
        WITH listed AS (FROM ({recommendations}) WHERE place <= {k}),
        wanted AS {relevant(ground_truth)},
        hits AS (
            SELECT *, row_number() OVER (PARTITION BY run_id, user_id ORDER BY place) AS nth
            FROM listed SEMI JOIN wanted USING (user_id, book_id)
        )
        SELECT run_id, user_id, n_true, count(place) AS n_hits,
               count(place) / {k} AS precision_at_k,
               count(place) / n_true AS recall_at_k,
               coalesce(sum(nth / place), 0) / n_true AS average_precision,
               coalesce(sum(1 / log2(place + 1)), 0)
                   / list_sum(list_transform(range(least(n_true, {k})), lambda i: 1 / log2(i + 2))) AS ndcg_at_k
        FROM (SELECT DISTINCT run_id, user_id FROM listed)
        JOIN (SELECT user_id, count(*) AS n_true FROM wanted GROUP BY user_id) USING (user_id)
        LEFT JOIN hits USING (run_id, user_id)
        GROUP BY run_id, user_id, n_true
    )"""


def run_metrics(ground_truth: str, k: int = 100) -> str:
    """Compute each stored run's mean ranking metrics against ``ground_truth``."""
    return f"""(
        SELECT run_id, {MEAN_METRICS}
        FROM (SELECT DISTINCT run_id FROM run_lists) LEFT JOIN {user_metrics(CLEAN_RUN_LISTS, ground_truth, k)} USING (run_id)
        GROUP BY run_id
    )"""
