"""Command-line entry point for the corpus operators: ``python -m tidemark.llm --help``."""

from tidemark.llm.cli import main

main()
