"""Entry point for corpus jobs: `python -m modelyard.llm JOB DATA_DIR [--output-dir DIR]`."""

from modelyard.cli import main
from modelyard.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
