"""CLI entry point for the corpus reports: ``python -m reportflow.llm REPORT --input DIR --output DIR``."""

from reportflow.cli import main
from reportflow.llm import queries

REPORTS = {name: getattr(queries, name) for name in queries.__all__}

if __name__ == "__main__":
    main(jobs=REPORTS)
