"""CLI entry point for ``python -m curbflow`` and ``spark-submit``."""

import sys

from curbflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
