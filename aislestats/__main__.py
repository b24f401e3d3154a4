"""Entry point for ``python -m aislestats JOB DATA_DIR``."""

import sys

from aislestats.cli import main

if __name__ == "__main__":
    sys.exit(main())
