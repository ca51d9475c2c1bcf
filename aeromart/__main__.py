"""CLI entry point for ``python -m aeromart`` and ``spark-submit``."""

from aeromart.cli import main

if __name__ == "__main__":
    main()
