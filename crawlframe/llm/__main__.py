"""CLI entry point for the corpus queries: ``python -m crawlframe.llm <query> <data_dir> [options]``."""

from crawlframe.cli import main
from crawlframe.llm import queries

if __name__ == "__main__":
    main(functions={name: getattr(queries, name) for name in queries.__all__})
