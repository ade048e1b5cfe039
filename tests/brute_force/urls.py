"""Reference implementation of URL parsing and lexical features, computed one URL at a time."""

import ipaddress
import math
import re
from collections import Counter
from urllib.parse import urlparse

IPV4_PATTERN = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
PERCENT_ESCAPE_PATTERN = "%[0-9a-fA-F]{2}"


def fetch_url(url):
    return url if url.lower().startswith(("http://", "https://")) else "http://" + url


def parse(full_url):
    try:
        return urlparse(full_url)
    except ValueError:
        return None


def components(url):
    full_url = url if url.startswith(("http://", "https://")) else "http://" + url
    parsed = parse(full_url)
    names = ("scheme", "netloc", "hostname", "path", "query", "fragment")
    return {"full_url": full_url} | {
        name: parsed and (getattr(parsed, name) or "") for name in names
    }


def host_without_port(url):
    """Return the netloc up to its first colon, or None if the URL is unparsable."""
    parsed = parse(fetch_url(url))
    return parsed and parsed.netloc.split(":")[0]


def contains_any_word(text, words):
    return int(any(word in text.lower() for word in words.split()))


def safe_ratio(numerator, denominator):
    return numerator / denominator if denominator else 0.0


def count_digits(text):
    return sum(map(str.isdigit, text))


def entropy(text):
    return (
        sum(
            count / len(text) * math.log2(len(text) / count)
            for count in Counter(text).values()
        )
        + 0.0
    )


class UrlRules:
    """URL parsing and feature extraction that depend on the public suffix rules or the watchlists."""

    def __init__(self, suffix_rules, watchlists):
        self.rules_by_last_label = {}
        for row in suffix_rules:
            if row["section"] == "icann":
                self.rules_by_last_label.setdefault(
                    row["rule_text"].split(".")[-1], []
                ).append(row["rule_text"])
        self.lists = {kind: set() for kind in ("tld", "legacy_tld", "shortener")}
        for row in watchlists:
            self.lists.setdefault(row["kind"], set()).add(row["entry"])

    def split(self, netloc):
        if netloc is None:
            return dict.fromkeys(("subdomain", "domain", "suffix", "registered_domain"))
        host = (
            re.match(r"(\[[^\]]*\]|[^:])*", netloc.split("@")[-1])[0]
            .strip()
            .rstrip(".")
        )
        labels = [host] if self._is_address(host) else host.split(".")
        suffix_start = len(labels) - self._suffix_length(
            [label.lower() for label in labels]
        )
        domain = labels[suffix_start - 1] if suffix_start else ""
        suffix = ".".join(labels[suffix_start:])
        return {
            "subdomain": ".".join(labels[: max(suffix_start - 1, 0)]),
            "domain": domain,
            "suffix": suffix,
            "registered_domain": f"{domain}.{suffix}" if domain and suffix else None,
        }

    def address_domain(self, url):
        return (
            None
            if url is None
            else self.split(host_without_port(url))["registered_domain"]
        )

    def route(self, url):
        parsed = parse(fetch_url(url)) if url.strip() else None
        domain_key = (
            parsed
            and (
                self.split(parsed.netloc)["registered_domain"] or host_without_port(url)
            ).lower()
            or None
        )
        should_probe = domain_key is not None and not re.fullmatch(
            IPV4_PATTERN, domain_key
        )
        route = {
            "fetch_url": fetch_url(url),
            "domain_key": domain_key,
            "probe_domain": int(should_probe),
        }
        if not should_probe or parsed.scheme != "https":
            return route | {"tls_host": None, "tls_port": None}
        port = re.search(r":([0-9]+)\Z", parsed.netloc)
        port = int(port[1]) if port and 1 <= int(port[1]) <= 65535 else 443
        return route | {"tls_host": host_without_port(url).lower(), "tls_port": port}

    def v2(self, url):
        parts = components(url)
        parts = {
            name: value or ""
            for name, value in (parts | self.split(parts["netloc"])).items()
        }
        url = parts["url"] = parts["full_url"]
        parts["tld"], path, netloc = parts["suffix"], parts["path"], parts["netloc"]
        char_names = "dot hyphen underline slash question equal at and exclamation space tilde comma plus asterisk"
        char_names += " hashtag dollar percent"
        features = {
            f"count_{name}": url.count(char)
            for name, char in zip(char_names.split(), ".-_/?=@&! ~,+*#$%")
        }
        for name in ("url", "hostname", "path", "query", "domain", "subdomain", "tld"):
            features[f"{name}_length"] = len(parts[name])
        for name in ("url", "hostname", "path", "query", "domain"):
            features[f"entropy_{name}"] = entropy(parts[name])
        for name in ("hostname", "path", "query"):
            features[f"ratio_digits_{name}"] = safe_ratio(
                count_digits(parts[name]), len(parts[name])
            )
        char_classes = "".join(
            "d" if char.isdigit() else "l" if char.isalpha() else "s" for char in url
        )
        for name in ("digits", "letters", "special_chars"):
            features[f"count_{name}"] = char_classes.count(name[0])
            features[f"ratio_{name}_url"] = char_classes.count(name[0]) / len(url)
        for name in ("path", "domain", "hostname"):
            lengths = [
                len(token)
                for token in re.findall(
                    "[^-_./]+" if name == "path" else "[^-_.]+", parts[name]
                )
            ]
            features[f"num_{name}_tokens"] = len(lengths)
            features[f"avg_{name}_token_length"] = safe_ratio(
                sum(lengths), len(lengths)
            )
            features[f"max_{name}_token_length"] = max(lengths, default=0)
        for name, char in (("slash", "/"), ("dot", ".")):
            features[f"first_{name}_index"], features[f"last_{name}_index"] = url.find(
                char
            ), url.rfind(char)
        flags = {
            "has_ip_address": re.fullmatch(IPV4_PATTERN, parts["hostname"]),
            "has_https": parts["scheme"] == "https",
            "has_suspicious_tld": parts["suffix"] in self.lists["tld"],
            "is_shortened": parts["registered_domain"] in self.lists["shortener"],
            "has_at_symbol": "@" in url,
            "has_double_slash_in_path": "//" in path,
            "has_sensitive_words": contains_any_word(
                url,
                "login signin password account update secure verify banking ebay paypal admin cmd shell script",
            ),
            "has_hex_encoding": re.search(PERCENT_ESCAPE_PATTERN, url),
            "has_port_in_url": ":" in netloc
            and netloc.split(":")[-1] not in ("80", "443"),
            "has_query": parts["query"],
            "has_fragment": parts["fragment"],
        }
        return (
            features
            | _as_flags(flags)
            | {
                "count_encoded_chars": len(re.findall(PERCENT_ESCAPE_PATTERN, url)),
                "count_subdomains": _count_segments(parts["subdomain"], "."),
                "count_path_levels": path.removeprefix("/").count("/"),
                "count_query_params": _count_segments(parts["query"], "&"),
                "first_digit_index": char_classes.find("d"),
                "first_letter_index": char_classes.find("l"),
            }
        )

    def v1(self, url):
        """Return the v1 features, or only the URL length if the URL is unparsable."""
        parsed = parse(fetch_url(url))
        host = host_without_port(url)
        if parsed is None:
            return {"full_url_length": len(url)}
        subdomain, domain, suffix, _ = self.split(host).values()
        flags = {
            "has_subdomain": subdomain,
            "has_www": contains_any_word(subdomain, "www"),
            "is_ip": re.fullmatch(IPV4_PATTERN, domain),
            "contains_ip_address": re.search("https?://" + IPV4_PATTERN, url),
            "suspicious_tld": suffix in self.lists["tld"],
            "shortened": self.shorteners_in(host.lower()),
            "has_login": contains_any_word(url, "login signin auth"),
            "has_register": contains_any_word(url, "register signup"),
            "has_http": url[:7].lower() == "http://",
            "has_https": url[:8].lower() == "https://",
            "has_port": ":" in parsed.netloc,
            "has_double_slash_redirect": any(
                line.count("//") > 1 for line in url.split("\n")
            ),
            "starts_with_https_token": contains_any_word(host, "http- https-"),
            "has_unicode_characters": not url.isascii(),
            "is_url_encoded": re.search(PERCENT_ESCAPE_PATTERN, url),
            "has_hex": re.search(PERCENT_ESCAPE_PATTERN, url),
            "long_url": len(url) > 75,
            "long_domain_name": len(domain) > 20,
            "has_multiple_tlds": "." in suffix,
            "hyphen_in_domain": "-" in domain,
            "contains_keyword_mismatch": any(
                contains_any_word(
                    segment.rpartition("-")[0], "paypal apple bank amazon"
                )
                for segment in re.split("[./]", url)
            ),
            "contains_suspicious_words": contains_any_word(
                url, "free bonus urgent win click confirm"
            ),
            "has_repeated_chars": any(
                char.isascii() and char.isalnum() and char * 3 in url
                for char in set(url)
            ),
            "has_number_sequence": "dddd"
            in "".join("d" if char.isdecimal() else " " for char in url),
            "has_sensitive_keywords": contains_any_word(
                url, "password account secure verify bank payment login signin update"
            ),
        }
        return (
            v1_character_features(url)
            | _as_flags(flags)
            | {
                "full_url_length": len(url),
                "domain_length": len(domain),
                "subdomain_count": _count_segments(subdomain, "."),
                "num_subdomains": sum(
                    label not in ("", "www") for label in subdomain.split(".")
                ),
                "path_length": len(parsed.path),
                "query_length": len(parsed.query),
            }
        )

    def v0(self, url):
        """Return a superset of the v0 features, or an empty dict if the URL is unparsable."""
        host = host_without_port(url)
        if host is None:
            return {}
        features, parts = self.v1(url), self.split(host)
        flags = {
            f"has_{name[4:]}": count
            for name, count in features.items()
            if name.startswith("num_")
        } | {
            "has_subdomain": parts["subdomain"].lower() not in ("", "www"),
            "has_www": contains_any_word(host, "www"),
            "suspicious_tld": parts["suffix"] in self.lists["legacy_tld"],
            "shortened": contains_any_word(url, "bit.ly goo.gl tinyurl t.co"),
        }
        return (
            features
            | _as_flags(flags)
            | {"num_dots": features["num_dot"], "num_hyphens": features["num_hyphen"]}
        )

    def shorteners_in(self, host):
        return sorted(entry for entry in self.lists["shortener"] if entry in host)

    @staticmethod
    def _is_address(host):
        try:
            return (host[:1], host[-1:]) == ("[", "]") or bool(
                ipaddress.IPv4Address(host).packed
            )
        except ValueError:
            return False

    def _suffix_length(self, labels):
        match_lengths, exception_lengths = [0], []
        for rule in self.rules_by_last_label.get(labels[-1], []):
            rule_labels = rule.lstrip("!").split(".")
            if len(rule_labels) <= len(labels) and all(
                rule_label in ("*", label)
                for rule_label, label in zip(rule_labels, labels[-len(rule_labels) :])
            ):
                (exception_lengths if rule[0] == "!" else match_lengths).append(
                    len(rule_labels)
                )
        return max(exception_lengths) - 1 if exception_lengths else max(match_lengths)


def v1_character_features(url):
    char_names = "at tilde underscore percent hash dollar colon dot hyphen slash question equal ampersand"
    num_letters = sum(map(str.isalpha, url))
    num_vowels = sum(map(url.lower().count, "aeiou"))
    return {
        f"num_{name}": url.count(char)
        for name, char in zip(char_names.split(), "@~_%#$:.-/?=&")
    } | {
        "num_digits": count_digits(url),
        "num_letters": num_letters,
        "num_vowels": num_vowels,
        "num_consonants": num_letters - num_vowels,
        "digit_ratio": safe_ratio(count_digits(url), len(url)),
        "letter_ratio": safe_ratio(num_letters, len(url)),
    }


def _as_flags(conditions):
    return {name: int(bool(condition)) for name, condition in conditions.items()}


def _count_segments(text, separator):
    return len(text.split(separator)) if text else 0
