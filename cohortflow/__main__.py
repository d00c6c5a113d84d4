"""CLI entry point. Run ``python -m cohortflow`` or pass this file to spark-submit."""

import sys

from cohortflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
