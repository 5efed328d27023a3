"""CLI entry point for ``python -m siftmill`` and ``spark-submit``."""

import sys

from siftmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
