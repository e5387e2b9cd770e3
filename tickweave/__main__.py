"""Entry point for ``python -m tickweave`` and ``spark-submit``."""

from tickweave.cli import main

if __name__ == "__main__":
    main()
