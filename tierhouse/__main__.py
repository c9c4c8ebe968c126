"""Entry point for ``python -m tierhouse`` and ``spark-submit``."""

import sys

from tierhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
