"""CLI entry point for ``python -m hustings.llm`` and ``spark-submit``."""

from hustings.llm.cli import main

main()
