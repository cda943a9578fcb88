"""spark-submit entry point: run the ten crash analyses from a YAML config.

    spark-submit --master "local[*]" --py-files dist/crashlens.zip crash_job.py conf/crash_job.yaml
"""

import sys

from crashlens.job import main

if __name__ == "__main__":
    sys.exit(main())
