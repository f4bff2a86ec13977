"""CLI entry point for ``python -m matchlake`` or ``spark-submit matchlake/__main__.py``."""

import sys

from matchlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
