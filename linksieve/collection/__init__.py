"""Distributed HTTP, DNS, TLS and WHOIS collection using caller-supplied clients."""
