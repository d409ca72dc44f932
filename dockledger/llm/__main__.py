"""CLI entry point for the corpus jobs."""

import sys

from dockledger.cli import get_module_jobs, main
from dockledger.llm import jobs

sys.exit(main(jobs=get_module_jobs(jobs).values()))
