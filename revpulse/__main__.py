"""Entry point for ``python -m revpulse`` and ``spark-submit``."""

import sys

from revpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
