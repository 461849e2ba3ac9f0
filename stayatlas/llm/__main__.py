"""CLI entry point for the corpus jobs: ``python -m stayatlas.llm JOB DATA_DIR [options]``."""

from stayatlas import llm
from stayatlas.cli import main

if __name__ == "__main__":
    main(packages=[llm])
