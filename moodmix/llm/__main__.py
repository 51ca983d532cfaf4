"""CLI entry point for the corpus jobs: ``python -m moodmix.llm <job> --input <folder>``."""

from moodmix.cli import main
from moodmix.llm.jobs import JOBS, MODEL_JOBS
from moodmix.llm.staging import STAGING_SETTINGS

if __name__ == "__main__":
    jobs = {job.__name__: job for job in (*JOBS, *MODEL_JOBS)}
    main(jobs=jobs, program="moodmix.llm", settings=STAGING_SETTINGS)
