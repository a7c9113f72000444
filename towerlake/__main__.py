"""Entry point for ``python -m towerlake``."""

import sys

from towerlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
