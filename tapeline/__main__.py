"""``python -m tapeline``: see ``tapeline.cli``."""

import sys

from tapeline.cli import main

sys.exit(main())
