"""Entry point for ``python -m pacehouse`` and ``spark-submit pacehouse/__main__.py``."""

import sys

from pacehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
