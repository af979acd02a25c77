"""Run a job from the command line: `python -m dayloom --help`."""

import sys

from dayloom.cli import main

sys.exit(main())
