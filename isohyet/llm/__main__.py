"""CLI entry point for the corpus jobs: ``python -m isohyet.llm``."""

from isohyet.cli import discover_jobs, main
from isohyet.llm import jobs

JOBS = discover_jobs(jobs)

if __name__ == "__main__":
    main(jobs=JOBS)
