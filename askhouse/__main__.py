"""CLI entry point for ``python -m askhouse`` and ``spark-submit``."""

import sys

from askhouse.cli import main

sys.exit(main())
