"""Reference feature extraction for individual observations, using the standard library's HTML parser for pages."""

import re
from datetime import UTC, datetime
from html.parser import HTMLParser

from tests.brute_force.urls import fetch_url, parse


class _PageParser(HTMLParser):
    def __init__(self, source):
        super().__init__()
        self.tags = []
        self.texts = [""]
        self.title = None
        self.in_title = False
        self.feed(source)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.tags.append((tag, dict(reversed(attrs))))
        self.texts.append("")
        if tag == "title" and self.title is None:
            self.title, self.in_title = "", True

    def handle_endtag(self, tag):
        self.texts.append("")
        self.in_title &= tag != "title"

    def handle_comment(self, data):
        self.texts += [data, ""]

    def handle_data(self, data):
        self.texts[-1] += data
        if self.in_title:
            self.title += data

    def values(self, tag, attribute):
        return [
            attributes[attribute] or ""
            for name, attributes in self.tags
            if name == tag and attribute in attributes
        ]

    def count(self, tag):
        return sum(name == tag for name, _ in self.tags)


def page(source, links_need_href=True, submit_tags=("input", "button")):
    parsed = _PageParser(source or "")
    counts = {
        "num_iframes": parsed.count("iframe"),
        "num_scripts": parsed.count("script"),
        "num_images": parsed.count("img"),
        "num_a_tags": parsed.count("a"),
        "num_links": (
            len(parsed.values("a", "href")) if links_need_href else parsed.count("a")
        ),
        "title_length": len((parsed.title or "").strip()),
    }
    flags = {
        "has_title": parsed.title,
        "has_iframe": counts["num_iframes"],
        "has_javascript": counts["num_scripts"],
        "has_image": counts["num_images"],
        "has_link": counts["num_links"],
        "has_favicon": any(
            "icon" in rel.lower() for rel in parsed.values("link", "rel")
        ),
        "has_text_input": "text" in parsed.values("input", "type"),
        "has_password_input": "password" in parsed.values("input", "type"),
        "has_button": parsed.count("button"),
        "has_submit": any(
            "submit" in parsed.values(tag, "type") for tag in submit_tags
        ),
        "has_error": any(
            phrase in text.lower()
            for text in parsed.texts
            for phrase in ("error", "not found", "404")
        ),
    }
    return counts | {name: int(bool(value)) for name, value in flags.items()}


def header_values(fetch, name):
    headers = (fetch["headers"] or []) if fetch["error_kind"] is None else []
    return [
        header["value"] or ""
        for header in headers
        if header and (header["name"] or "").lower() == name
    ]


def first_header(fetch, name):
    return next(iter(header_values(fetch, name)), "")


def any_status_body(fetch):
    return fetch["body"] if "text/html" in first_header(fetch, "content-type") else None


def fetch_features(fetch, legacy=False):
    succeeded = fetch["error_kind"] is None
    is_html_page = "text/html" in first_header(fetch, "content-type").lower()
    is_html_page &= fetch["status"] in range(200, 201 if legacy else 300)
    content_length = first_header(fetch, "content-length").strip()
    cookies = "\n".join(header_values(fetch, "set-cookie"))
    header_by_feature = {
        "has_xss_protection": "x-xss-protection",
        "has_csp": "content-security-policy",
        "has_hsts": "strict-transport-security",
        "has_x_frame_options": "x-frame-options",
        "has_x_content_type_options": "x-content-type-options",
        "has_referrer_policy": "referrer-policy",
        "has_feature_policy": "feature-policy",
        "has_cookie": "set-cookie",
    }
    return {
        **page(fetch["body"] if is_html_page else None, links_need_href=not legacy),
        **{
            feature: int(bool(header_values(fetch, name)))
            for feature, name in header_by_feature.items()
        },
        "has_http_only_cookie": int(
            "HttpOnly" in cookies if legacy else "httponly" in cookies.lower()
        ),
        "has_secure_cookie": int(
            "Secure" in cookies if legacy else "secure" in cookies.lower()
        ),
        "redirect_count": len(fetch["hops"] or []) if succeeded else 0,
        "final_url_diff": int(
            succeeded and fetch["final_url"] not in (None, fetch_url(fetch["url"]))
        ),
        "response_time": fetch["elapsed_s"] if succeeded else None,
        "content_length": (
            int(content_length)
            if re.fullmatch("[+-]?[0-9]+", content_length)
            and -(2**63) <= int(content_length) < 2**63
            else None
        ),
    }


def redirects(fetch, rules):
    origin_domain = rules.address_domain(fetch["url"].strip())
    cross_domain_hops = 0
    for hop in fetch["hops"] or []:
        if (
            fetch["error_kind"] is None
            and hop
            and hop["status"] in range(300, 400)
            and hop["location"]
        ):
            target_url = hop["location"].strip()
            parsed = parse(fetch_url(target_url))
            if parsed and not parsed.netloc:
                target_url = hop["url"] and hop["url"].strip()
            cross_domain_hops += origin_domain is not None and rules.address_domain(
                target_url
            ) not in (None, origin_domain)
    return {
        "origin_domain": origin_domain,
        "outside_hops": cross_domain_hops,
        "has_redirect": min(cross_domain_hops, 1),
    }


def status(url, fetch, rules):
    defaults = {"http_status": 0, "is_active": 0, "has_redirect": 0}
    if url is not None and not url.strip():
        return defaults | {"error": "Invalid URL format"}
    if fetch is None:
        return defaults | {"error": "Not processed"}
    status_code = fetch["status"] or 0
    error_detail = fetch["error_detail"] or ""
    status_by_error_kind = {
        None: {
            "http_status": status_code,
            "is_active": 1,
            "has_redirect": redirects(fetch, rules)["has_redirect"],
            "error": "",
        },
        "http": {
            "http_status": status_code,
            "is_active": 1,
            "error": f"HTTP Error: {status_code} {error_detail}",
        },
        "too_many_redirects": {"is_active": 1, "error": "Too Many Redirects"},
        "timeout": {"error": "Timeout"},
        "certificate": {"error": f"SSL Certificate Error: {error_detail}"},
        "connection": {"error": f"Connection Error: {error_detail}"},
    }
    return defaults | status_by_error_kind.get(
        fetch["error_kind"], {"error": f"Unexpected Error: {error_detail}"}
    )


def legacy_status(fetch, rules):
    defaults = {"http_status": 0, "is_active": 0, "has_redirect": 0, "final_url": None}
    if fetch is None:
        return defaults
    hops = fetch["hops"] or []
    cross_domain_flags = [
        hop is not None
        and hop["status"] in (301, 302, 303, 307, 308)
        and hop["location"] is not None
        and rules.address_domain(hop["location"]) != rules.address_domain(fetch["url"])
        for hop in hops
    ]
    if cross_domain_flags and cross_domain_flags[0]:
        return {
            "http_status": hops[0]["status"],
            "is_active": 1,
            "has_redirect": 1,
            "final_url": hops[0]["location"],
        }
    if fetch["error_kind"] is None:
        return defaults | {
            "http_status": fetch["status"] or 0,
            "is_active": 1,
            "has_redirect": int(any(cross_domain_flags)),
        }
    return defaults | {"is_active": int(fetch["error_kind"] == "http")}


def tls(handshake, legacy=False):
    error_kind = handshake["error_kind"]
    features = dict.fromkeys(
        ("has_ssl", "has_mismatched_ssl", "has_expired_ssl", "has_self_signed_ssl"), 0
    )
    features |= {
        "ssl_expiry_days": None,
        "has_ssl_errors": int(
            error_kind == "verification" if legacy else error_kind is not None
        ),
    }
    if error_kind == "verification":
        message = (handshake["error_detail"] or "").lower()
        return features | {
            "has_ssl": 1,
            "has_mismatched_ssl": int("hostname mismatch" in message),
            "has_expired_ssl": int("certificate has expired" in message),
            "has_self_signed_ssl": int("self-signed" in message),
        }
    if all(handshake[name] is None for name in ("not_after", "issuer", "subject")):
        return features
    try:
        expiry = datetime.strptime(
            handshake["not_after"] or "", "%b %d %H:%M:%S %Y GMT"
        ).replace(tzinfo=UTC)
        days_to_expiry = (expiry - handshake["observed_at"]).days
        features |= {
            "ssl_expiry_days": days_to_expiry,
            "has_expired_ssl": int(days_to_expiry < 0),
        }
    except ValueError:
        pass
    issuer, subject = (
        {
            attribute["name"]: attribute["value"]
            for attribute in handshake[field] or []
            if attribute
        }
        for field in ("issuer", "subject")
    )
    return features | {"has_ssl": 1, "has_self_signed_ssl": int(issuer == subject)}


def whois(record, negative_ages=False, first_listed=False):
    def select_date(dates):
        return (
            next(iter(dates or []), None)
            if first_listed
            else min(filter(None, dates or []), default=None)
        )

    created_at = select_date(record["creation_dates"])
    expires_at = select_date(record["expiration_dates"])
    observed_at = record["observed_at"]
    return {
        "domain_age_days": (
            (observed_at - created_at).days
            if created_at and (negative_ages or created_at <= observed_at)
            else None
        ),
        "time_to_expiration": (expires_at - observed_at).days if expires_at else None,
    }


def dns(domain, records, own_policies=False):
    latest_observed_at = max(
        (record["observed_at"] for record in records), default=None
    )

    def count_answers(rtype, prefix="", marker=""):
        lookup_key = (latest_observed_at, prefix + domain, rtype)
        answers = {
            r["rdata"]
            for r in records
            if (r["observed_at"], r["qname"].lower(), r["rtype"].lower()) == lookup_key
        }
        return sum(marker in rdata.lower() for rdata in answers - {None})

    counts = {
        rtype: count_answers(rtype) for rtype in ("a", "mx", "txt", "ns", "cname")
    } | {
        "spf": count_answers("txt", marker="v=spf1"),
        "dkim": (
            count_answers("txt", marker="v=dkim1")
            if own_policies
            else count_answers("txt", "default._domainkey.")
        ),
        "dmarc": count_answers("txt", "" if own_policies else "_dmarc.", "v=dmarc1"),
    }
    features = {f"dns_{name}_count": count for name, count in counts.items()}
    return features | {
        f"dns_{name}_presence": min(count, 1) for name, count in counts.items()
    }
