"""Run the CLI with `python -m pigeonhole`, or pass this file to spark-submit."""

import sys

from pigeonhole.cli.main import main

sys.exit(main())
