"""DuckDB SQL equivalent of the ``ad_flatten`` job."""

from offermill.plans.terms_sql import AD_CTES

AD_FLATTEN = f"WITH {AD_CTES} SELECT * EXCLUDE (stored_at) FROM ad"
