"""DuckDB reference query for the retry report."""

RETRY_YIELD = """
WITH capture AS (
    SELECT 'result' AS endpoint, * FROM result_captures
    UNION ALL SELECT 'detail', * FROM detail_captures
    UNION ALL SELECT 'api_list', * FROM api_list_captures
    UNION ALL SELECT 'api_ad', * FROM api_ad_captures
),
attempt AS (
    SELECT *, CASE WHEN body IS NULL THEN 'timeout' WHEN status IN (403, 429) THEN 'blocked'
        WHEN status IS DISTINCT FROM 200 THEN 'other_error' END AS fault
    FROM capture
),
retry AS (
    SELECT endpoint, fault, lag(fault) OVER page AS failure,
        (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER page)) / 1e6 AS seconds
    FROM attempt WINDOW page AS (PARTITION BY endpoint, url ORDER BY fetched_at, capture_id)
)
SELECT endpoint, failure,
    CASE WHEN seconds <= 60 THEN 'minute' WHEN seconds <= 3600 THEN 'hour'
        WHEN seconds <= 86400 THEN 'day' ELSE 'longer' END AS waited_up_to,
    count(*) AS retries, count(*) - count(fault) AS recovered, (count(*) - count(fault)) / count(*) AS recovery_rate
FROM retry WHERE failure IS NOT NULL GROUP BY ALL
"""
