"""CLI entry point for ``python -m pagehop`` and ``spark-submit``."""

from pagehop.cli import main

if __name__ == "__main__":
    main()
