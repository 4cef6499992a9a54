"""Run ``python -m tallymill --help`` for the list of jobs."""

import sys

from tallymill.cli import main

if __name__ == "__main__":
    sys.exit(main())
