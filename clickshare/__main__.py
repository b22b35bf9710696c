"""``python -m clickshare JOB ...``: the same command line as ``clickshare.plans.cli``."""

import sys

from clickshare.plans.cli import main

sys.exit(main())
