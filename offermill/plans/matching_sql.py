"""DuckDB reference queries that define the expected output of the matching jobs by comparing all pairs."""

from offermill.plans.terms_sql import LISTING_CTES, OFFER_CTES

PRICE_OUTLIERS = f"""
WITH {LISTING_CTES}
SELECT url, unit AS unit_price, median(unit) OVER market AS median_unit, count(*) OVER market AS peers,
    CASE WHEN unit > 4 * median_unit THEN 'high' WHEN unit < median_unit / 4 THEN 'low' END AS direction
FROM latest_listing WHERE unit IS NOT NULL AND province IS NOT NULL AND district IS NOT NULL
WINDOW market AS (PARTITION BY real_estate_type, province, district)
QUALIFY peers >= 10 AND direction IS NOT NULL
"""

COMPARABLE_LISTINGS = f"""
WITH {LISTING_CTES},
pair AS (
    SELECT subject.url, other.record_id, other.url AS comparable_url,
        round(abs(subject.area - other.area), 6) AS area_gap,
        other.price / other.area * subject.area AS implied_price
    FROM latest_listing AS subject JOIN latest_listing AS other USING (real_estate_type, province, district)
    WHERE subject.price IS NULL AND subject.area > 0 AND isfinite(subject.area) AND other.unit IS NOT NULL
)
SELECT url, (row_number() OVER (PARTITION BY url ORDER BY area_gap, record_id DESC))::INT AS place,
    comparable_url, area_gap, implied_price
FROM pair QUALIFY place <= 5
"""

CROSS_SITE_MATCHES = f"""
WITH {OFFER_CTES},
pair AS (
    SELECT posted.offer_id::BIGINT AS list_id, listed.offer_id AS url,
        round(abs(posted.area - listed.area), 6) AS gap, posted.price / listed.price AS price_ratio
    FROM offer AS posted JOIN offer AS listed USING (phone_key, province, district, ward)
    WHERE posted.site = 'ad' AND listed.site = 'listing' AND gap <= 0.5
        AND coalesce(posted.bedrooms = listed.bedrooms, true)
)
SELECT list_id, url, count(*) OVER (PARTITION BY list_id) AS candidates, price_ratio
FROM pair QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY gap, url) = 1
"""
