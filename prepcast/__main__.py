"""CLI entry point for ``python -m prepcast`` and ``spark-submit``."""

import sys

from prepcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
