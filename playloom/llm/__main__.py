"""Corpus CLI entry point for ``python -m playloom.llm`` and ``spark-submit``."""

from playloom.llm.cli import main

if __name__ == "__main__":
    main()
