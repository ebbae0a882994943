"""DuckDB reference query for the price changes table once all records have been processed."""

from offermill.plans.terms_sql import LISTING_CTES

STREAM_PRICE_CHANGES = f"""
WITH {LISTING_CTES}
SELECT record_id, url, stored_at, lag(price) OVER earlier AS old_price, price AS new_price,
    CASE WHEN price < old_price THEN 'cut' ELSE 'rise' END AS direction,
    price < min(price) OVER earlier AS is_new_low
FROM listing WHERE price > 0 AND isfinite(price)
WINDOW earlier AS (
    PARTITION BY url ORDER BY stored_at, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY price <> old_price
"""
