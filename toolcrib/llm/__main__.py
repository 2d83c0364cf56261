"""Command-line entry point for the corpus jobs: ``python -m toolcrib.llm JOB --source FOLDER``."""

import sys

from toolcrib.cli import main
from toolcrib.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
