"""Entry point for ``python -m closebook``."""

import sys

from closebook.cli import main

sys.exit(main())
