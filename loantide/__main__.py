"""Entry point for ``python -m loantide``."""

import sys

from loantide.cli import main

if __name__ == "__main__":
    sys.exit(main())
