"""CLI entry point for ``python -m wardledger`` and spark-submit."""

import sys

from wardledger.cli import main

sys.exit(main())
