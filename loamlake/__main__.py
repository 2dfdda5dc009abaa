"""CLI entry point for `python -m loamlake` and `spark-submit loamlake/__main__.py`."""

import sys

from loamlake.cli import main

sys.exit(main())
