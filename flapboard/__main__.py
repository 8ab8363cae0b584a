"""Entry point for ``python -m flapboard``, also usable as a ``spark-submit`` application file."""

import sys

from flapboard.cli import main

if __name__ == "__main__":
    sys.exit(main())
