"""Schema definitions for all input tables."""

NAME_VALUE_PAIRS_TYPE = "array<struct<name: string, value: string>>"
REDIRECT_HOPS_TYPE = "array<struct<url: string, status: int, location: string>>"

TABLE_SCHEMAS = {
    "primary_feed": "line_no bigint, url string, label string, note string, reported_at timestamp",
    "secondary_feed": "line_no bigint, url string, url_type string, reported_at timestamp",
    "url_lists": (
        "entry_id bigint, file_path string, modified_at timestamp, url string, label int, listed_status string"
    ),
    "upload_lines": "line_id bigint, file_name string, raw_line binary",
    "http_responses": (
        f"fetch_id bigint, url string, final_url string, status int, hops {REDIRECT_HOPS_TYPE}, headers {NAME_VALUE_PAIRS_TYPE}, body string,"
        " elapsed_s double, error_kind string, error_detail string, observed_at timestamp"
    ),
    "dns_records": "domain string, qname string, rtype string, rdata string, observed_at timestamp",
    "tls_handshakes": (
        f"handshake_id bigint, host string, port int, not_after string, issuer {NAME_VALUE_PAIRS_TYPE}, subject {NAME_VALUE_PAIRS_TYPE},"
        " error_kind string, error_detail string, observed_at timestamp"
    ),
    "whois_records": (
        "lookup_id bigint, domain string, creation_dates array<timestamp>, expiration_dates array<timestamp>,"
        " observed_at timestamp"
    ),
    "pages": "page_id bigint, url string, html string",
    "scored_samples": (
        "sample_id bigint, domain string, fold int, label int, forest_prob double, svm_prob double, boosted_prob double"
    ),
    "sample_attributions": "sample_id bigint, model string, feature string, feature_value double, phi double",
    "suffix_rules": "rule_text string, section string",
    "watchlists": "kind string, entry string",
}
