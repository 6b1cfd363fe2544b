"""CLI entry point for ``python -m dropmart`` and ``spark-submit``."""

from dropmart.cli import main

if __name__ == "__main__":
    main()
