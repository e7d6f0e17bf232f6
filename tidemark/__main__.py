"""CLI entry point: ``python -m tidemark --help``."""

import sys

from tidemark.cli import main

sys.exit(main())
