"""User-facing errors for missing or invalid job inputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class InputError(ValueError):
    """Raised when a job's input is missing or incomplete."""


class ListNotFoundError(InputError):
    """Raised when a job finds no matching list file."""


def require_columns(
    columns: Sequence[str], required: Iterable[str], input_name: str
) -> None:
    """Raise :class:`InputError` if any required column is missing. Names are case-sensitive."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise InputError(
            f"{input_name} has no column {', '.join(map(repr, missing))}; found {list(columns)}"
        )
