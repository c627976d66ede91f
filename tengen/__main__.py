"""CLI entry point for ``python -m tengen`` and ``spark-submit``."""

from tengen.cli import main

if __name__ == "__main__":
    main()
