"""Entry point for `python -m clickloom` and `spark-submit`."""

import sys

from clickloom.cli import main

sys.exit(main())
