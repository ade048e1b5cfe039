"""DuckDB reference SQL for the domain feature table, computed in a single batch from the full logs."""

from linksieve.queries.observations_sql import DNS_FEATURES, WHOIS_FEATURES

UPSERT_DOMAIN_FEATURES = f"""
WITH seen AS (
    SELECT lower(domain) AS domain, min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
    FROM (SELECT domain, observed_at FROM dns_records UNION ALL SELECT domain, observed_at FROM whois_records)
    GROUP BY 1
)
SELECT domain, coalesce(COLUMNS('^dns_'), 0), domain_age_days, time_to_expiration, last_observed_at,
       CASE WHEN first_observed_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' THEN 'inserted'
            WHEN last_observed_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM seen LEFT JOIN ({DNS_FEATURES}) USING (domain) LEFT JOIN ({WHOIS_FEATURES}) USING (domain)
"""
