"""Entry point for ``python -m heliofleet`` and ``spark-submit``."""

import sys

from heliofleet.cli import main

if __name__ == "__main__":
    sys.exit(main())
