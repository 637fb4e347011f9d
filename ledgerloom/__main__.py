"""Entry point for ``python -m ledgerloom`` and ``spark-submit``."""

import sys

from ledgerloom.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
