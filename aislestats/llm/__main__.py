"""Entry point for ``python -m aislestats.llm JOB DATA_DIR``."""

import sys

from aislestats.cli import main
from aislestats.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
