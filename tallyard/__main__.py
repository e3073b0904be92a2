"""CLI entry point for ``python -m tallyard`` and ``spark-submit tallyard/__main__.py``."""

from tallyard.cli import main

if __name__ == "__main__":
    main()
