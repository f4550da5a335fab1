"""``python -m flightlens``: see :mod:`flightlens.cli`."""

import sys

from flightlens.cli import run

sys.exit(run())
