"""CLI entry point for ``python -m linksieve`` and ``spark-submit``."""

from linksieve.cli import main

raise SystemExit(main())
