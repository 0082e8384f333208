"""CLI entry point for ``python -m playmill`` and ``spark-submit``."""

import sys

from playmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
