"""Entry point for ``python -m tallygrid`` and ``spark-submit``."""

import sys

from tallygrid.cli import main

if __name__ == "__main__":
    sys.exit(main())
