"""CLI entry point for ``python -m tengen.llm`` and ``spark-submit``."""

from tengen.llm.cli import main

if __name__ == "__main__":
    main()
