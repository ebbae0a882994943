"""DuckDB reference queries for the listing store maintenance jobs."""

from offermill.plans.terms_sql import LISTING_CTES, parse_decimal

LISTING_STORE_COMPACT = f"""
WITH {LISTING_CTES}
SELECT url, published_date, record_id, real_estate_type, published_on, price, area,
    {parse_decimal("price_per_m2")} AS price_per_m2_million, copies
FROM listing_version
"""

LISTING_CURRENT_UPSERT = f"""
WITH {LISTING_CTES},
target AS (
    SELECT * FROM listing WHERE stored_at < (SELECT date_trunc('month', max(stored_at)) FROM listing)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY stored_at DESC, record_id DESC) = 1
)
SELECT url, merged.record_id, merged.stored_at, merged.published_date, merged.price, merged.area,
    CASE WHEN target.record_id IS NULL THEN 'inserted'
        WHEN target.record_id = merged.record_id THEN 'kept' ELSE 'updated' END AS action,
    CASE WHEN target.record_id <> merged.record_id THEN target.price END AS previous_price
FROM latest_listing AS merged LEFT JOIN target USING (url)
"""

LISTING_VERSION_HISTORY = f"""
WITH {LISTING_CTES}
SELECT url, (row_number() OVER history)::INT AS version_no, published_date, stored_at AS valid_from,
    lead(stored_at) OVER history AS valid_to, valid_to IS NULL AS is_current, price,
    price - lag(price) OVER history AS price_change
FROM listing_version WINDOW history AS (PARTITION BY url ORDER BY stored_at, record_id)
"""

LISTING_STORE_QUALITY = f"""
WITH {LISTING_CTES},
checked AS (
    SELECT real_estate_type, date_trunc('month', stored_at)::DATE AS stored_month,
        record_id NOT IN (SELECT record_id FROM listing_version) AS repeated_version,
        published_date IS NULL AS missing_date,
        published_date IS NOT NULL AND published_on IS NULL AS bad_date,
        unit IS NULL AS not_priced,
        price_per_m2 IS NOT NULL AND {parse_decimal("price_per_m2")} IS NULL AS bad_unit_price,
        district IS NULL OR province IS NULL AS no_district,
        phone_key IS NULL AS no_phone
    FROM listing
)
SELECT real_estate_type, stored_month, check_name, count(*) AS records, count(*) FILTER (fails) AS violations
FROM checked UNPIVOT (fails FOR check_name IN (
    repeated_version, missing_date, bad_date, not_priced, bad_unit_price, no_district, no_phone
))
GROUP BY ALL
"""

PRICE_CONSISTENCY_AUDIT = f"""
WITH {LISTING_CTES},
rated AS (SELECT *, {parse_decimal("price_per_m2")} AS stated, unit / stated AS ratio FROM listing)
SELECT record_id, url, stated, ratio,
    CASE WHEN ratio BETWEEN 900 AND 1100 THEN 'area_thousands' ELSE 'other' END AS cause,
    CASE WHEN ratio BETWEEN 900 AND 1100 THEN 1000 * area END AS repaired_area
FROM rated WHERE stated > 0 AND ratio NOT BETWEEN 0.9 AND 1.1
"""
