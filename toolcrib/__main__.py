"""Entry point for ``python -m toolcrib`` and ``spark-submit``."""

import sys

from toolcrib.cli import main

if __name__ == "__main__":
    sys.exit(main())
