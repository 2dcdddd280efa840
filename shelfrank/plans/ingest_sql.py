"""DuckDB reference queries for the CSV ingestion jobs."""

PARSED_LINES = r"""(
    WITH cut AS (
        SELECT *, regexp_replace(line, '\r$', '') AS text,
               list_transform(string_split(text, ','),
                              lambda f: regexp_replace(trim(f, ' '), '(?s)^"(.*)"$', '\1')) AS f
        FROM interaction_lines
    ),
    typed AS (
        SELECT *,
               try_cast(regexp_extract(f[1], '^-?[0-9]+$') AS BIGINT) AS user_id,
               try_cast(regexp_extract(f[2], '^-?[0-9]+$') AS BIGINT) AS book_id,
               try_cast(regexp_extract(f[3], '^-?[0-9]+$') AS INT) AS is_read,
               try_cast(regexp_extract(f[4], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS rating,
               try_cast(regexp_extract(f[5], '^-?[0-9]+$') AS INT) AS is_reviewed
        FROM cut
    )
    SELECT *, CASE
        WHEN trim(text, ' ') = '' OR f[1] = 'user_id' THEN 'skipped'
        WHEN len(f) = 5 AND (f[1] = '' OR user_id IS NOT NULL) AND (f[2] = '' OR book_id IS NOT NULL)
             AND (f[3] = '' OR is_read IS NOT NULL) AND (f[4] = '' OR isfinite(rating))
             AND (f[5] = '' OR is_reviewed IS NOT NULL) THEN 'good'
        ELSE 'rejected' END AS status
    FROM typed
)"""

INGESTED_INTERACTIONS = f"""
    SELECT user_id, book_id, is_read, rating, is_reviewed FROM {PARSED_LINES} WHERE status = 'good'
"""

CSV_FILE_REPORT = f"""
    SELECT file_name, count(*) AS n_lines,
           count(*) FILTER (status = 'good') AS n_good,
           count(*) FILTER (status = 'skipped') AS n_skipped,
           count(*) FILTER (status = 'rejected') AS n_rejected,
           min(line_id) FILTER (status = 'rejected') AS first_rejected_line_id
    FROM {PARSED_LINES} GROUP BY file_name
"""
