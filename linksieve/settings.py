"""Dataset-specific settings."""

from __future__ import annotations

import tomllib
from importlib.resources import files
from pathlib import Path

from linksieve.errors import InputError


def read_label_words(path: str | None = None) -> dict[str, int]:
    """Read the lowercase word-to-label mapping from a local TOML file, defaulting to the packaged one."""
    file = Path(path) if path else files("linksieve") / "label_words.toml"
    try:
        label_mapping = tomllib.loads(file.read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise InputError(f"Cannot read the label words in {file}: {error}") from error
    if not label_mapping or any(
        type(label) is not int for label in label_mapping.values()
    ):
        raise InputError(f"{file} must give a whole number for each label word")
    return {word.lower(): label for word, label in label_mapping.items()}
