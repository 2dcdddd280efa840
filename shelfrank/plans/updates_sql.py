"""DuckDB reference queries for the update jobs."""

from shelfrank.plans.shared_sql import CLEAN_CANDIDATE_SCORES, max_ratings, top_k_unseen

MERGED_CLEAN_RATINGS = f"""
    SELECT user_id, book_id, greatest(loaded.rating, offered.rating)::FLOAT AS rating,
           CASE WHEN loaded.rating IS NULL THEN 'inserted'
                WHEN offered.rating > loaded.rating THEN 'updated'
                ELSE 'unchanged' END AS merge_action
    FROM {max_ratings("interactions")} loaded
    FULL JOIN {max_ratings("interaction_events")} offered USING (user_id, book_id)
"""

REFRESHED_RECOMMENDATIONS = f"""
    WITH scores AS ({CLEAN_CANDIDATE_SCORES}),
    all_seen AS (
        SELECT user_id, book_id FROM test_observed UNION ALL SELECT user_id, book_id FROM interaction_events
    ),
    stale AS (FROM {top_k_unseen("scores", "test_observed")} SEMI JOIN interaction_events USING (user_id, book_id))
    SELECT *, user_id IN (SELECT user_id FROM stale) AS refreshed FROM {top_k_unseen("scores", "all_seen")}
"""
