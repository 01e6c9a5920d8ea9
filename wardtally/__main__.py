"""Entry point of ``python -m wardtally``."""

import sys

from wardtally.cli import main

sys.exit(main())
