"""Interfaces for the caller-supplied collection clients.

A client is a picklable callable, either thread-safe or ``async``. It runs in a child process of its task, where all
async calls share one event loop. Clients signal failure by raising: ``TimeoutError``, ``OSError`` and ``ssl`` errors
are classified automatically, and :class:`RequestFailed` can specify any other error kind.
"""

from __future__ import annotations

import ssl
from collections.abc import Awaitable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple, Protocol, TypeVar

from linksieve.errors import InputError

# Retryable outcomes: the target was unreachable or overloaded.
TRANSIENT_FAILURES = {
    "error_kind": ("timeout", "connection"),
    "status": (429, 502, 503, 504),
}

NameValuePairs = Sequence[tuple[str, str]]
Content = TypeVar("Content")
MaybeAwaitable = Content | Awaitable[Content]


@dataclass(frozen=True)
class Limits:
    """Concurrency, rate and timeout limits for collection.

    ``in_flight`` applies per worker, while ``per_host`` and ``per_registry`` are cluster-wide. ``per_host`` limits
    concurrent page fetches or TLS handshakes per host. ``per_registry``, if set, limits concurrent WHOIS lookups per
    top-level domain, since they all hit the same server. Each concurrency slot is a lane that waits ``pause_s`` after
    every request, so a host receives at most ``per_host`` requests in any ``pause_s`` interval.

    ``give_up_after`` is a circuit breaker: after that many consecutive transient failures, a lane skips its remaining
    requests in the current commit. No rows are written for those targets, so the next run picks them up.

    A call that exceeds ``timeout_s`` is terminated and recorded as a timeout. Results are committed roughly every
    ``requests_per_task`` requests per task, which bounds the work lost on interruption. Each commit includes roughly
    ``requests_per_lane`` sequential requests per lane, which bounds how long a large or hung host can delay it.
    """

    in_flight: int = 100
    per_host: int = 20
    timeout_s: float = 10.0
    max_body_bytes: int = 5 * 1024 * 1024
    requests_per_task: int = 50_000
    requests_per_lane: int = 1_000
    per_registry: int | None = None
    pause_s: float = 0.0
    give_up_after: int | None = None

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            allows_zero = name in ("pause_s", "max_body_bytes")
            if value is not None and not (value >= 0 if allows_zero else value > 0):
                raise InputError(
                    f"{name} must be {'at least' if allows_zero else 'above'} 0, not {value}"
                )


class HttpResponse(NamedTuple):
    """The final response of a fetch. ``hops`` holds ``(url, status, location)`` for each preceding redirect.

    ``elapsed_s`` is the time until the headers were received; if omitted, the duration of the whole call is used.
    """

    status: int | None
    body: bytes | str | None = None
    headers: NameValuePairs | None = ()
    hops: Sequence[tuple[str, int, str | None]] | None = ()
    final_url: str | None = None
    elapsed_s: float | None = None


class Certificate(NamedTuple):
    """A server certificate; ``not_after`` has the format 'Jun  5 12:00:00 2025 GMT'."""

    not_after: str | None
    issuer: NameValuePairs | None
    subject: NameValuePairs | None


class WhoisRecord(NamedTuple):
    """The dates of a WHOIS record. Naive datetimes are interpreted as UTC."""

    creation_dates: Sequence[datetime] | None
    expiration_dates: Sequence[datetime] | None


class HttpClient(Protocol):
    def __call__(
        self, url: str, timeout_s: float, max_body_bytes: int
    ) -> MaybeAwaitable[HttpResponse]:
        """GET the URL, following redirects, without verifying certificates."""


class DnsClient(Protocol):
    def __call__(
        self, qname: str, rtype: str, timeout_s: float
    ) -> MaybeAwaitable[Sequence[str]]:
        """Resolve one DNS query and return its records as text, or an empty sequence if there are none."""


class TlsClient(Protocol):
    def __call__(
        self, host: str, port: int, timeout_s: float
    ) -> MaybeAwaitable[Certificate]:
        """Perform a TLS handshake and return the verified certificate."""


class WhoisClient(Protocol):
    def __call__(self, domain: str, timeout_s: float) -> MaybeAwaitable[WhoisRecord]:
        """Look up a registered domain."""


class RequestFailed(Exception):
    """A request failure with an explicit error kind, such as 'too_many_redirects', and any partial response."""

    def __init__(
        self,
        error_kind: str,
        detail: str = "",
        partial_answer: HttpResponse | Certificate | None = None,
    ):
        super().__init__(detail)
        self.error_kind = error_kind
        self.partial_answer = partial_answer


def describe_failure(
    error: BaseException | None, handshake: bool = False
) -> dict[str, str | None]:
    """Map an exception to the ``error_kind`` and ``error_detail`` log columns; both are null if ``error`` is None."""
    if error is None:
        return {"error_kind": None, "error_detail": None}
    known_kinds = (
        (TimeoutError, "timeout"),
        (ssl.SSLCertVerificationError, "verification" if handshake else "certificate"),
        (ssl.SSLError, "protocol" if handshake else "connection"),
        (OSError, "connection"),
    )
    matching_kinds = (
        kind for error_type, kind in known_kinds if isinstance(error, error_type)
    )
    if kind := getattr(error, "error_kind", None) or next(matching_kinds, None):
        return {"error_kind": kind, "error_detail": str(error) or None}
    return {
        "error_kind": "unexpected",
        "error_detail": f"{type(error).__name__} - {error}",
    }
