"""DuckDB reference query for the contents of the store indexes."""

STORE_INDEX = """
SELECT 'listing' AS site, url AS offer_id, published_date AS offer_version FROM listing_store
UNION
SELECT 'ad', list_id::VARCHAR, list_time::VARCHAR FROM ad_store
"""
