"""Run a layer job: ``python -m indicia <command> ...`` (see indicia.cli)."""

import sys

from indicia.cli import main

sys.exit(main())
