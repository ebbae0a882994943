"""DuckDB reference queries for the log reports."""

from offermill.plans.terms_sql import LOG_CTES

LOG_SCAN = "SELECT log_id, line_no, line FROM log_lines WHERE line <> ''"

LOG_RECORDS = f"WITH {LOG_CTES} SELECT * FROM log_record"

RUN_DURATION = f"""
WITH {LOG_CTES},
run AS (
    SELECT log_id, first(ts ORDER BY line_no) AS started_at, last(ts ORDER BY line_no) AS ended_at,
        date_diff('second', started_at, ended_at) AS seconds
    FROM log_line WHERE line <> '' GROUP BY log_id
)
SELECT log_id, started_at, ended_at,
    printf('%.2f', (seconds % 86400 + 86400) % 86400 / 3600)::DOUBLE AS hours,
    printf('%.2f', seconds / 3600)::DOUBLE AS elapsed_hours
FROM run
"""

STATUS_COUNTS = f"WITH {LOG_CTES} SELECT log_id, status, real_estate_type, count(*) AS n FROM outcome GROUP BY ALL"

STATUS_PIVOT = f"""
SELECT log_id, real_estate_type,
    max(n) FILTER (status = 'Fetch raw') AS fetch_raw,
    max(n) FILTER (status = 'Already exist') AS already_exist,
    max(n) FILTER (status = 'Fail') AS fail
FROM ({STATUS_COUNTS}) GROUP BY ALL
"""

CRAWL_REPORT = f"""
SELECT counts.*, hours, elapsed_hours FROM ({STATUS_PIVOT}) AS counts JOIN ({RUN_DURATION}) USING (log_id)
"""

LOG_FAILURE_STREAKS = f"""
WITH {LOG_CTES},
numbered AS (
    SELECT *, max(line_no) OVER (PARTITION BY log_id) AS final_line,
        row_number() OVER (PARTITION BY log_id ORDER BY line_no)
            - row_number() OVER (PARTITION BY log_id, status ORDER BY line_no) AS streak
    FROM outcome
)
SELECT log_id, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS failures,
    first(ts ORDER BY line_no) AS started_at, last(ts ORDER BY line_no) AS ended_at,
    max(line_no) < max(final_line) AS recovered
FROM numbered WHERE status = 'Fail' GROUP BY log_id, streak HAVING count(*) >= 3
"""

LOG_STORE_RECONCILE = f"""
WITH {LOG_CTES}
SELECT detail AS url,
    count(*) FILTER (status = 'Fetch raw') AS fetched,
    count(*) FILTER (status = 'Already exist') AS skipped,
    count(*) FILTER (status = 'Fail') AS failed,
    count(DISTINCT log_id) AS logs, max(ts) AS last_logged_at,
    CASE WHEN bool_and(status = 'Fail') THEN 'never_stored' ELSE 'lost_write' END AS finding
FROM outcome WHERE detail <> '' AND detail NOT IN (SELECT url FROM listing_store) GROUP BY detail
"""
