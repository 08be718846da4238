"""CLI entry point for ``python -m creaseline.llm`` and ``spark-submit``."""

from creaseline.llm.cli import main

if __name__ == "__main__":
    main()
