"""Entry point for ``python -m pickcast`` and spark-submit."""

import sys

from pickcast.cli import main

sys.exit(main())
