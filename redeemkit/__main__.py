"""``python -m redeemkit <job> <tables_dir> [...]``: the command-line runner."""

import sys

from redeemkit.cli import main

sys.exit(main())
