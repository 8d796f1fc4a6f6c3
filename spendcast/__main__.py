"""Entry point for ``python -m spendcast`` and ``spark-submit``."""

import sys

from spendcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
