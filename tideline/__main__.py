"""``python -m tideline JOB TABLES_DIR OUTPUT_DIR``: see ``tideline.plans.cli``."""

import sys

from tideline.plans.cli import main

sys.exit(main())
