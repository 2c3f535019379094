"""CLI entry point for ``python -m tailback`` and ``spark-submit``."""

from tailback.cli import main

if __name__ == "__main__":
    main()
