"""DuckDB reference SQL for the probe history query, written for clarity rather than speed."""

PROBE_HISTORY = """
WITH logged AS (
    SELECT 'http' AS kind, url AS target, observed_at, error_kind, status FROM http_responses
    UNION ALL BY NAME SELECT 'tls' AS kind, lower(host) || ':' || port AS target, * FROM tls_handshakes
    UNION ALL BY NAME SELECT 'dns' AS kind, lower(domain) AS target, * FROM dns_records
    UNION ALL BY NAME SELECT 'whois' AS kind, lower(domain) AS target, * FROM whois_records
), attempts AS (
    SELECT kind, target, observed_at,
           coalesce(bool_or(error_kind IN ('timeout', 'connection') OR status IN (429, 502, 503, 504)), false) AS failed
    FROM logged GROUP BY ALL
)
SELECT kind, target, count(*) AS attempts, count(*) FILTER (failed) AS failed_attempts,
       max(observed_at) AS last_observed_at, max(observed_at) FILTER (NOT failed) AS last_settled_at,
       count(*) FILTER (failed_ever_since) AS failures_in_a_row
FROM (
    SELECT *, bool_and(failed) OVER (PARTITION BY kind, target ORDER BY observed_at DESC) AS failed_ever_since
    FROM attempts
)
GROUP BY ALL
"""
