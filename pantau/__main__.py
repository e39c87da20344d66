"""``python -m pantau``: see ``pantau.cli``."""

import sys

from pantau.cli import main

sys.exit(main())
