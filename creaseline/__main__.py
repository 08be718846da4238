"""CLI entry point for ``python -m creaseline`` and ``spark-submit``."""

from creaseline.cli import main

if __name__ == "__main__":
    main()
