"""Script for spark-submit: ``run_job.py audit`` or ``run_job.py publish <text folder>``."""

import sys

from stayaudit.jobs import main

if __name__ == "__main__":
    main(sys.argv[1:])
