"""Entry point for `python -m parcelmart.llm` and for `spark-submit`."""

import sys

from parcelmart.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
