"""CLI entry point for ``python -m barograph`` and ``spark-submit``."""

from barograph.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
