"""DuckDB reference queries that define the expected output of the market reports."""

from offermill.plans.terms_sql import LISTING_CTES, OFFER_CTES

UNIFIED_OFFERS = f"WITH {OFFER_CTES} SELECT * FROM offer"

DISTRICT_PRICE_ROLLUP = f"""
WITH {LISTING_CTES}
SELECT (3 - bit_count(grouping(real_estate_type, province, district)))::INT AS depth,
    real_estate_type, province, district, count(*) AS listings, count(unit) AS priced,
    median(price) FILTER (unit IS NOT NULL) AS median_price,
    quantile_cont(unit, 0.25) AS p25_unit, median(unit) AS median_unit, quantile_cont(unit, 0.75) AS p75_unit
FROM latest_listing GROUP BY ROLLUP (real_estate_type, province, district) HAVING count(*) > 0
"""

MONTHLY_PRICE_TREND = f"""
WITH {LISTING_CTES},
dated AS (
    SELECT *, published_on > min(published_on) OVER (PARTITION BY url) AS is_repost
    FROM listing_version WHERE published_on IS NOT NULL
),
monthly AS (
    SELECT real_estate_type, province, date_trunc('month', published_on)::DATE AS published_month,
        count(*) AS versions, count(*) FILTER (is_repost) AS reposts, median(unit) AS median_unit
    FROM dated GROUP BY ALL
)
SELECT this.*, this.median_unit / month_ago.median_unit AS month_ratio,
    this.median_unit / year_ago.median_unit AS year_ratio
FROM monthly AS this
LEFT JOIN monthly AS month_ago ON month_ago.real_estate_type = this.real_estate_type
    AND month_ago.province IS NOT DISTINCT FROM this.province
    AND month_ago.published_month = this.published_month - INTERVAL 1 MONTH
LEFT JOIN monthly AS year_ago ON year_ago.real_estate_type = this.real_estate_type
    AND year_ago.province IS NOT DISTINCT FROM this.province
    AND year_ago.published_month = this.published_month - INTERVAL 12 MONTH
"""

ACTIVE_SUPPLY_DAILY = f"""
WITH {LISTING_CTES},
active AS (
    SELECT DISTINCT url, published_on + unnest(range(30))::INT AS market_day
    FROM listing WHERE published_on IS NOT NULL
),
paused AS (
    SELECT *, market_day - lag(market_day) OVER (PARTITION BY url ORDER BY market_day) AS pause FROM active
)
SELECT real_estate_type, market_day, count(*) AS active,
    count(*) FILTER (pause IS DISTINCT FROM 1) AS entered, count(*) FILTER (pause > 1) AS returned
FROM paused JOIN latest_listing USING (url)
WHERE market_day <= (SELECT max(published_on) FROM listing) GROUP BY ALL
"""

PROJECT_SUMMARY = f"""
WITH {LISTING_CTES},
home AS (
    SELECT project, province FROM latest_listing WHERE province IS NOT NULL GROUP BY project, province
    QUALIFY row_number() OVER (PARTITION BY project ORDER BY count(*) DESC, province) = 1
),
profile AS (
    SELECT project, count(*) AS listings, count(DISTINCT phone_key) AS phones, median(unit) AS median_unit,
        median(area) FILTER (unit IS NOT NULL) AS median_area
    FROM latest_listing WHERE project IS NOT NULL GROUP BY project
)
SELECT project, province, listings, phones, median_unit, median_area,
    (rank() OVER (PARTITION BY province ORDER BY listings DESC))::INT AS supply_rank
FROM profile LEFT JOIN home USING (project)
"""

PUBLISHER_PROFILE = f"""
WITH {LISTING_CTES},
posted AS (
    SELECT *, nullif(trim(published_by, ' '), '') AS name,
        count(*) OVER (PARTITION BY phone_key, name) AS under_name,
        count(*) OVER (PARTITION BY phone_key, published_on) AS on_day
    FROM listing_version WHERE phone_key IS NOT NULL
)
SELECT phone_key, first(name ORDER BY under_name DESC, name) FILTER (name IS NOT NULL) AS usual_name,
    count(*) AS versions, count(DISTINCT url) AS listings, count(DISTINCT real_estate_type) AS categories,
    count(DISTINCT (province, district)) FILTER (province IS NOT NULL AND district IS NOT NULL) AS districts,
    min(published_on) AS first_day, max(published_on) AS last_day,
    max(on_day) FILTER (published_on IS NOT NULL) AS peak_versions
FROM posted GROUP BY phone_key
"""
