"""Entry point for ``python -m molclaim`` and for spark-submit."""

import sys

from molclaim.cli import main

if __name__ == "__main__":
    sys.exit(main())
