"""``python -m paramjoin``: see :mod:`paramjoin.cli`."""

import sys

from paramjoin.cli import main

sys.exit(main())
