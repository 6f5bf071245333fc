"""Entry point for ``python -m tradegrain`` and for ``spark-submit``."""

import sys

from tradegrain.cli import main

if __name__ == "__main__":
    sys.exit(main())
