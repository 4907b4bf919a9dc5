"""``python -m loomwork`` runs the standalone job entry points."""

import sys

from loomwork.cli import main

sys.exit(main())
