"""DuckDB reference queries for the streaming monitors' results once all input has been processed."""

from offermill.plans.terms_sql import LOG_CTES, to_utc

STREAM_LOG_WINDOWS = f"""
WITH {LOG_CTES}
SELECT date_trunc('hour', ts) AS window_start, real_estate_type,
    count(*) FILTER (status = 'Fetch raw') AS fetch_raw,
    count(*) FILTER (status = 'Already exist') AS already_exist,
    count(*) FILTER (status = 'Fail') AS fail, fail / count(*) AS fail_rate
FROM outcome WHERE ts IS NOT NULL GROUP BY window_start, real_estate_type
"""

STREAM_FETCH_HEALTH = f"""
WITH capture AS (
    SELECT 'result' AS endpoint, * FROM result_captures
    UNION ALL SELECT 'detail', * FROM detail_captures
    UNION ALL SELECT 'api_list', * FROM api_list_captures
    UNION ALL SELECT 'api_ad', * FROM api_ad_captures
),
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, {to_utc("fetched_at")})
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM capture
)
SELECT endpoint, window_start, count(*) AS fetches, count(*) - count(body) AS timeouts,
    count(body) FILTER (status IN (403, 429)) AS blocked,
    count(body) FILTER (status IS NULL OR status NOT IN (200, 403, 429)) AS other_errors,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM windowed GROUP BY ALL
"""

STREAM_WORKER_SESSIONS = f"""
WITH {LOG_CTES},
timed AS (
    SELECT log_id, log_line.ts, status,
        log_line.ts > lag(log_line.ts) OVER (PARTITION BY log_id ORDER BY log_line.ts)
            + INTERVAL 600 SECOND AS starts_session
    FROM log_line LEFT JOIN log_record USING (log_id, line_no) WHERE log_line.ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts_session) OVER (PARTITION BY log_id ORDER BY ts) AS session_no FROM timed
)
SELECT log_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_lines,
    count(*) FILTER (status = 'Fetch raw') AS fetched
FROM numbered GROUP BY log_id, session_no
"""
