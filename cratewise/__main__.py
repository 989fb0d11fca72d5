"""CLI entry point for ``python -m cratewise`` and ``spark-submit``."""

from cratewise.cli import main

if __name__ == "__main__":
    main()
