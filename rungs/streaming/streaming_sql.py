"""Reference SQL for the streaming queries' final results (DuckDB)."""

STREAM_RATING_COUNTS_SQL = """
SELECT load_id, chapter, count(*) AS rows,
       count(*) FILTER (WHERE level IS NULL) AS null_levels,
       count(*) FILTER (WHERE level < 0 OR level > 5) AS out_of_range
FROM capability_stage GROUP BY load_id, chapter"""

STREAM_REQUEST_DISPATCH_SQL = """
WITH r AS (SELECT * FROM load_requests WHERE action = 'RESULTADO_EXPERTISE'),
m AS (SELECT load_id, count(*) AS requests, max(requested_at) AS last_at FROM r GROUP BY load_id)
SELECT m.load_id, m.requests, m.last_at AS last_requested_at,
       (SELECT min(requested_by) FROM r WHERE r.load_id = m.load_id AND r.requested_at = m.last_at)
         AS last_requested_by
FROM m"""
