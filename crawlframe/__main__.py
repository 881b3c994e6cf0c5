"""CLI entry point for ``python -m crawlframe`` and ``spark-submit``."""

from crawlframe.cli import main

if __name__ == "__main__":
    main()
