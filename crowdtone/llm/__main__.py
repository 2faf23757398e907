"""Command-line entry point: ``python -m crowdtone.llm JOB --data FOLDER [options]``."""

from crowdtone.catalog import discover_jobs
from crowdtone.cli import main
from crowdtone.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
