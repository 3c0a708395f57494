"""CLI entry point for `python -m tillhouse`."""

import sys

from tillhouse.cli import main

sys.exit(main())
