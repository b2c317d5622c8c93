"""Entry point for ``python -m millrace.llm``."""

from millrace.cli import main
from millrace.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, name="millrace.llm")
