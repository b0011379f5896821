"""Entry point for `python -m parcelmart` and for `spark-submit`."""

import sys

from parcelmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
