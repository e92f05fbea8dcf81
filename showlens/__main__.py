"""Entry point for ``python -m showlens`` and ``spark-submit showlens/__main__.py``."""

import sys

from showlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
