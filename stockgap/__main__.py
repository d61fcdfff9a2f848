"""Entry point for ``python -m stockgap`` and ``spark-submit``."""

import sys

from stockgap.cli import main

sys.exit(main())
