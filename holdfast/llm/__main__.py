"""Run a corpus job with ``python -m holdfast.llm JOB DATA_DIR``."""

import sys

from holdfast import cli
from holdfast.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(offered=cli.discover_jobs([jobs])))
