"""CLI entry point for ``python -m yieldframe`` and ``spark-submit``."""

from yieldframe.cli import main

if __name__ == "__main__":
    main()
