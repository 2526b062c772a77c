"""Entry point for ``python -m playloom`` and ``spark-submit``."""

import sys

from playloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
