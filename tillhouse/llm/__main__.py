"""``python -m tillhouse.llm JOB --landing CORPUS`` runs one of the corpus jobs."""

from tillhouse.cli import main
from tillhouse.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
