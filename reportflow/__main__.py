"""Entry point for ``python -m reportflow`` and ``spark-submit``."""

from reportflow.cli import main

if __name__ == "__main__":
    main()
