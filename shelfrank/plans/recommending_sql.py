"""DuckDB reference queries for the exact recommendation jobs."""

from shelfrank.plans.shared_sql import (
    DOT_PRODUCT,
    FINAL_TRAINING_ROWS,
    HAS_IDS,
    CLEAN_CANDIDATE_SCORES,
    pair_feedback,
    popularity_lists,
    readers,
    saved_model_candidates,
    top_k_unseen,
    vectors,
)

POPULAR_BOOKS = f"""
    SELECT row_number() OVER (ORDER BY n_readers DESC, book_id)::INT AS rank_order, book_id, n_readers
    FROM {readers("interactions")} QUALIFY rank_order <= 500
"""

POPULARITY_RECOMMENDATIONS = (
    f"SELECT * FROM {popularity_lists(FINAL_TRAINING_ROWS, 'test_observed')}"
)

FLAT_CANDIDATES = """
    SELECT user_id, place::INT AS list_position, entry.book_id AS book_id, entry.rating AS predicted_rating
    FROM (
        SELECT user_id, generate_subscripts(recommendations, 1) AS place, unnest(recommendations) AS entry
        FROM candidate_lists
    )
"""

TOP_UNSEEN_CANDIDATES = (
    f"SELECT * FROM {top_k_unseen(f'({CLEAN_CANDIDATE_SCORES})', 'test_observed')}"
)

SAVED_MODEL_CANDIDATES = f"""
    SELECT user_id,
           list({{'book_id': book_id, 'rating': predicted_rating}} ORDER BY rank_order) AS recommendations
    FROM {saved_model_candidates("validation_observed")} GROUP BY user_id
"""

SAVED_MODEL_RECOMMENDATIONS = f"""
    SELECT * FROM {top_k_unseen(saved_model_candidates("test_observed"), "test_observed")}
"""

KNOWN_PAIR_PREDICTIONS = f"""
    SELECT user_id, book_id, rating::FLOAT AS rating, {DOT_PRODUCT}::FLOAT AS predicted_rating
    FROM {pair_feedback("interactions")}
    JOIN {vectors("user_factors")} u USING (user_id) JOIN {vectors("book_factors")} b USING (book_id)
"""

SIMILAR_BOOKS = f"""
    WITH books AS (
        SELECT *, sqrt(list_dot_product(features::DOUBLE[], features::DOUBLE[])) AS length
        FROM {vectors("book_factors")}
    )
    SELECT u.book_id, b.book_id AS similar_book_id, ({DOT_PRODUCT} / (u.length * b.length))::FLOAT AS similarity,
           row_number() OVER (PARTITION BY u.book_id ORDER BY similarity DESC, b.book_id)::INT AS rank_order
    FROM books u JOIN books b ON u.book_id != b.book_id
    WHERE u.length > 0 AND b.length > 0 QUALIFY rank_order <= 20
"""

COREAD_RECOMMENDATIONS = f"""
    WITH reads AS (
        SELECT DISTINCT user_id, book_id, n_readers FROM {FINAL_TRAINING_ROWS}
        JOIN {readers(FINAL_TRAINING_ROWS)} USING (book_id) WHERE {HAS_IDS} AND is_read = 1 AND n_readers >= 5
    ),
    neighbours AS (
        SELECT a.book_id, b.book_id AS neighbour_id, count(*) / sqrt(a.n_readers * b.n_readers) AS similarity
        FROM reads a JOIN reads b ON a.user_id = b.user_id AND a.book_id != b.book_id
        GROUP BY a.book_id, b.book_id, a.n_readers, b.n_readers HAVING count(*) >= 5
        QUALIFY row_number() OVER (PARTITION BY a.book_id ORDER BY round(similarity, 9) DESC, b.book_id) <= 100
    ),
    scores AS (
        SELECT user_id, neighbour_id AS book_id, sum(similarity) AS predicted_rating
        FROM (SELECT DISTINCT user_id, book_id FROM test_observed WHERE {HAS_IDS} AND is_read = 1)
        JOIN neighbours USING (book_id) GROUP BY user_id, neighbour_id
    )
    SELECT *,
           row_number() OVER (PARTITION BY user_id ORDER BY round(predicted_rating, 9) DESC, book_id)::INT AS rank_order
    FROM scores ANTI JOIN test_observed USING (user_id, book_id) QUALIFY rank_order <= 100
"""
