"""``python -m crashlens config.yaml``: run the config-driven batch job."""

import sys

from crashlens.job import main

sys.exit(main())
