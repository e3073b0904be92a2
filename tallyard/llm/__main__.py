"""CLI entry point for the corpus reports: ``python -m tallyard.llm COMMAND FOLDER [options]``."""

import sys

from tallyard.cli import main

if __name__ == "__main__":
    main(["llm", *sys.argv[1:]], offered=["llm"])
