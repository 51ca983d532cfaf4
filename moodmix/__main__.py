"""CLI entry point for ``python -m moodmix`` and ``spark-submit``."""

from moodmix.cli import main

if __name__ == "__main__":
    main()
