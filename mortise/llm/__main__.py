"""Run a corpus job: ``python -m mortise.llm --help``."""

from mortise.cli import main
from mortise.jobs import get_module_jobs
from mortise.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
