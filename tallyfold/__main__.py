"""CLI entry point. Run with `python -m tallyfold`, or pass this file to `spark-submit`."""

import sys

from tallyfold.cli import main

if __name__ == "__main__":
    sys.exit(main())
