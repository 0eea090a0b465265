"""Run a corpus job from the command line: ``python -m fieldbench.llm JOB --data DIR [--output DIR] [options]``."""

from fieldbench import cli
from fieldbench.llm import jobs

if __name__ == "__main__":
    cli.main(available=cli.discover_jobs([jobs]))
