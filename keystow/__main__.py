"""CLI entry point for ``python -m keystow`` and spark-submit."""

import sys

from keystow.cli import main

if __name__ == "__main__":
    sys.exit(main())
