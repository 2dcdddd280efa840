"""DuckDB reference queries that compute each streaming job's final result from the complete input."""

from shelfrank.plans.ingest_sql import PARSED_LINES
from shelfrank.plans.shared_sql import (
    DOT_PRODUCT,
    HAS_IDS,
    IS_RATED,
    combined_strength,
    run_metrics,
    vectors,
)

_COLUMNS = "user_id, book_id, is_read, rating, is_reviewed"
_EVENTS = f"""(
    SELECT DISTINCT event_id, {_COLUMNS}, make_timestamp(epoch_us(event_time)) AS event_time
    FROM interaction_events WHERE {HAS_IDS}
)"""

INGESTED_LINES_BY_FILE = (
    f"SELECT file_name, {_COLUMNS} FROM {PARSED_LINES} WHERE status = 'good'"
)

LATEST_INTERACTIONS = f"""
    SELECT user_id, book_id, event_id, is_read, rating, is_reviewed, event_time FROM {_EVENTS}
    QUALIFY row_number() OVER (PARTITION BY user_id, book_id ORDER BY event_time DESC, event_id DESC) = 1
"""

CURRENT_COMBINED_SIGNAL = combined_strength(
    f"(SELECT {_COLUMNS} FROM interactions UNION ALL SELECT {_COLUMNS} FROM interaction_events)"
)

ELIGIBILITY_TIMES = f"""
    SELECT user_id, count(*) AS n_reads, list(event_time ORDER BY event_time)[5] AS eligible_at
    FROM {_EVENTS} WHERE is_read = 1 GROUP BY user_id HAVING n_reads >= 5
"""

WEEKLY_POPULAR_BOOKS = f"""
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY n_readers DESC, book_id)::INT AS rank_order,
           book_id, n_readers
    FROM (
        SELECT date_trunc('week', event_time)::DATE AS week_start, book_id, count(DISTINCT user_id) AS n_readers
        FROM {_EVENTS} WHERE is_read = 1 GROUP BY ALL
    )
    QUALIFY rank_order <= 100
"""

DAILY_RATING_ERROR = f"""
    SELECT event_day, count(*) AS n_rated, count(miss) AS n_scored,
           sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
    FROM (
        SELECT event_time::DATE AS event_day, {DOT_PRODUCT} - rating AS miss
        FROM {_EVENTS}
        LEFT JOIN {vectors("user_factors")} u USING (user_id)
        LEFT JOIN {vectors("book_factors")} b USING (book_id)
        WHERE {IS_RATED}
    )
    GROUP BY event_day
"""

RANKING_METRICS_ON_EVENTS = f"SELECT * FROM {run_metrics('interaction_events')}"
