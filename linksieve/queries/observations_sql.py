"""DuckDB reference SQL for the observation queries expressible in SQL, written for clarity rather than speed."""

from linksieve.queries.cleaning_sql import TRIM_REGEX_ARGS

LATEST_FETCHES = """
SELECT * FROM http_responses QUALIFY row_number() OVER (PARTITION BY url ORDER BY observed_at DESC, fetch_id DESC) = 1
"""


def _days_between_sql(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::INT"


def _has_header_sql(name: str, condition: str = "true") -> str:
    matching_headers = (
        f"list_filter(headers, lambda h: lower(h.name) = '{name}' AND {condition})"
    )
    return f"coalesce(error_kind IS NULL AND len({matching_headers}) > 0, false)::INT"


def _dns_columns_sql(
    name: str, qname: str, rtype: str, rdata_substring: str = ""
) -> str:
    condition = f"lower(qname) = {qname} AND upper(rtype) = '{rtype}' AND contains(lower(rdata), '{rdata_substring}')"
    count_expr = f"count(DISTINCT rdata) FILTER ({condition})"
    return f"({count_expr} > 0)::INT AS dns_{name}_presence, {count_expr}::INT AS dns_{name}_count"


RESPONSE_FEATURES = rf"""
SELECT url,
       CASE WHEN error_kind IS NULL THEN coalesce(len(hops), 0) ELSE 0 END::INT AS redirect_count,
       coalesce(error_kind IS NULL
                AND final_url <> CASE WHEN regexp_matches(url, '(?i)^https?://') THEN url ELSE 'http://' || url END,
                false)::INT AS final_url_diff,
       CASE WHEN error_kind IS NULL THEN elapsed_s END AS response_time,
       CASE WHEN error_kind IS NULL THEN try_cast(regexp_extract(regexp_replace(
           list_filter(headers, lambda h: lower(h.name) = 'content-length')[1].value, {TRIM_REGEX_ARGS}), '^[+-]?\d+$') AS BIGINT)
       END AS content_length
FROM ({LATEST_FETCHES})
"""

HEADER_FEATURES = f"""
SELECT url,
       {_has_header_sql("x-xss-protection")} AS has_xss_protection,
       {_has_header_sql("content-security-policy")} AS has_csp,
       {_has_header_sql("strict-transport-security")} AS has_hsts,
       {_has_header_sql("x-frame-options")} AS has_x_frame_options,
       {_has_header_sql("x-content-type-options")} AS has_x_content_type_options,
       {_has_header_sql("referrer-policy")} AS has_referrer_policy,
       {_has_header_sql("feature-policy")} AS has_feature_policy,
       {_has_header_sql("set-cookie")} AS has_cookie,
       {_has_header_sql("set-cookie", "h.value ILIKE '%httponly%'")} AS has_http_only_cookie,
       {_has_header_sql("set-cookie", "h.value ILIKE '%secure%'")} AS has_secure_cookie
FROM ({LATEST_FETCHES})
"""

DNS_FEATURES = f"""
SELECT domain,
       {_dns_columns_sql("a", "domain", "A")},
       {_dns_columns_sql("mx", "domain", "MX")},
       {_dns_columns_sql("txt", "domain", "TXT")},
       {_dns_columns_sql("ns", "domain", "NS")},
       {_dns_columns_sql("spf", "domain", "TXT", "v=spf1")},
       {_dns_columns_sql("dkim", "'default._domainkey.' || domain", "TXT")},
       {_dns_columns_sql("dmarc", "'_dmarc.' || domain", "TXT", "v=dmarc1")},
       {_dns_columns_sql("cname", "domain", "CNAME")}
FROM (
    SELECT * REPLACE (lower(domain) AS domain) FROM dns_records
    QUALIFY observed_at = max(observed_at) OVER (PARTITION BY lower(domain))
)
GROUP BY domain
"""

WHOIS_FEATURES = f"""
SELECT lower(domain) AS domain,
       CASE WHEN list_min(creation_dates) <= observed_at THEN {_days_between_sql("list_min(creation_dates)", "observed_at")}
       END AS domain_age_days,
       {_days_between_sql("observed_at", "list_min(expiration_dates)")} AS time_to_expiration
FROM whois_records
QUALIFY row_number() OVER (PARTITION BY lower(domain) ORDER BY observed_at DESC, lookup_id DESC) = 1
"""
