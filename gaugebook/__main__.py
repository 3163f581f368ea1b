"""Entry point for ``python -m gaugebook``."""

import sys

from gaugebook.cli import main

sys.exit(main())
