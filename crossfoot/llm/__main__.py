"""Run a corpus job: ``python -m crossfoot.llm JOB --data FOLDER --output FOLDER``."""

from crossfoot.__main__ import main
from crossfoot.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
